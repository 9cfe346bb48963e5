"""Opening hours jobs for the POIs near each site."""

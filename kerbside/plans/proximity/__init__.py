"""Proximity analysis between sites and POIs, buildings or other sites."""

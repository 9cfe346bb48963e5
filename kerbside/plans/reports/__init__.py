"""Reports by region, operator and brand."""

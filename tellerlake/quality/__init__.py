"""Data quality checks and audits for every layer, from the landing zone to the star schema."""

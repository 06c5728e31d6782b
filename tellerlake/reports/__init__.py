"""Reports built on the star schema and its underlying snapshot history."""

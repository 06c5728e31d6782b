"""Read landing files and input tables, and write tables to the warehouse."""

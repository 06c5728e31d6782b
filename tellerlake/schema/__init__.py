"""Schema definitions for extract fields and the tables derived from them."""

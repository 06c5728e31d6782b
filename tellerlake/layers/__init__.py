"""Warehouse layers: raw documents (bronze), typed rows (silver) and the star schema (gold)."""

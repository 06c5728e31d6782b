"""Skew-resistant DataFrame operators shared by the layers and reports."""

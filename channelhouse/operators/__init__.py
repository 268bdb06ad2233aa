"""Skew-resistant DataFrame operators for data in which one key holds a large share of the rows."""

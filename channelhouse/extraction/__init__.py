"""Parse landed API responses into flat, typed records. This package does not persist any data."""

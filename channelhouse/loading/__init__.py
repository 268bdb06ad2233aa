"""Transform and validate lake records for the warehouse. This package does not persist tables."""

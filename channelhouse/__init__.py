"""Video-channel analytics on PySpark.

Raw API responses are ingested into an append-only lake, which is loaded into a four-table
warehouse with key validation. Reports, analyses and models read from the warehouse or the lake.
"""

"""Readers and writers for input tables, landed responses, the lake and the warehouse."""

"""Analyses beyond the standard reports: channels, videos, growth, tags, comments and audiences."""

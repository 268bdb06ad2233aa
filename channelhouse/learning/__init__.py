"""Unsupervised models, and predictive models trained on older data and applied to newer data."""

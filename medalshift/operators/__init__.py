"""DataFrame transformations, configured through arguments and independent of specific paths or tables."""

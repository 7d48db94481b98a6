"""DataFrame-to-DataFrame transformations. They only write intermediate tables."""

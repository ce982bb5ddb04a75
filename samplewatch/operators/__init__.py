"""DataFrame transformations. These never modify stored tables."""

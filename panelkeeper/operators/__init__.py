"""DataFrame transformations. Nothing in this package writes to a warehouse."""

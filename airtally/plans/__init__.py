"""DataFrame transformations that build the mart from raw audit files."""

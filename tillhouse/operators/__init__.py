"""DataFrame transformations that build the star schema from source files."""

"""General-purpose DataFrame transformations that handle key skew."""

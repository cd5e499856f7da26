"""Device metadata captured by browsers."""

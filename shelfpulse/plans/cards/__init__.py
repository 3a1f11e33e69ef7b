"""Product cards and their photos."""

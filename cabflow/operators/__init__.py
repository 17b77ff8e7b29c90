"""operators of cabflow."""

"""streaming of cabflow."""

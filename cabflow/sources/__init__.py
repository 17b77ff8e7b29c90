"""sources of cabflow."""

"""functions of cabflow."""

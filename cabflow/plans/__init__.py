"""plans of cabflow."""

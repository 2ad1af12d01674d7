"""See the package docstring of tomeflow."""

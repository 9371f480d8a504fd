"""DataFrame transformations: the core weather operators and their shared utilities."""

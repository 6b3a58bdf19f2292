"""DataFrame operators: payment job transformations and their join and ordering utilities."""

"""DataFrame operators: tokenize, count, weight, search and compare."""

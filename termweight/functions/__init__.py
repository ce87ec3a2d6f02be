"""Column expressions: the token rule, trimming, file names and weights."""

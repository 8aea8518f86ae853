"""DataFrame operators: ranking, scoring, similarity, factorization, metrics."""

"""DataFrame transformations that count, match, score and rank phrases."""

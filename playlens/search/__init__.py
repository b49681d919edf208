"""Top-k search between two tables of vectors, for recommendations and image retrieval."""

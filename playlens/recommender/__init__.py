"""Training, evaluation and serving for the matrix-factorisation song recommender."""

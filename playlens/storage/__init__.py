"""Storage for intermediate results and incrementally updated tables."""

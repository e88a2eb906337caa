"""Models trained on order and purchase history. Each uses only the data available as of its cutoff."""

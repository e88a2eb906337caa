"""What-if analyses for stock placement."""

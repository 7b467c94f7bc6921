"""Models trained on trades and quotes."""

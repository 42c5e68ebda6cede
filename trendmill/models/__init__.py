"""Models trained on price history, and cross-symbol analyses."""

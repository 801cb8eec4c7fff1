"""Models trained on lakehouse data and evaluated on held-out data."""

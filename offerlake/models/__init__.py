"""Models trained on current offers. Each is saved to the lake along with its metrics on held-out data."""

"""Machine learning models. Each is deterministic and evaluated on held-out years."""

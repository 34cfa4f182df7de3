"""I/O layer: schema definitions, file readers and writers, shared scratch storage and keyed tables."""

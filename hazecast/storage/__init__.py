"""Storage layer: scratch space, CSV exports and atomically replaced tables."""

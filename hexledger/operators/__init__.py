"""DataFrame operators of the lending book: spatial, signals, hotspots, loans, metrics."""

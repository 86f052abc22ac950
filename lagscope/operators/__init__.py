"""DataFrame operators: timing, lag runs, as-of pairing and comparison."""

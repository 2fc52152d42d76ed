"""DataFrame-to-DataFrame operators, each keyed by match."""

"""DataFrame-to-DataFrame operators: structure repair, conformance, quality, star schema, metrics, monitoring."""

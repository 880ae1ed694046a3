"""DataFrame-to-DataFrame steps: halves, estimation, ordering, contexts and analyses."""

"""DataFrame-to-DataFrame steps of the report."""

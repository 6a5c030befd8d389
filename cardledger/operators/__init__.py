"""DataFrame-to-DataFrame steps of the import and the reports."""

"""DataFrame-to-DataFrame operators for the three job families."""

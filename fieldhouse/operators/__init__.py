"""DataFrame-to-DataFrame operators: quality, team efficiency, costs, governance."""

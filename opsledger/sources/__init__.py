"""Input tables, the sales export reader and the output table store."""

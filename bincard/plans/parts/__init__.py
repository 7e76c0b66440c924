"""Component stock as of a run date: balances, vendors, the full stock position and published job outputs."""

"""DataFrame transformations: the stock ledger and everything derived from it."""

"""Statistical models and planning optimizers built on ledger data."""

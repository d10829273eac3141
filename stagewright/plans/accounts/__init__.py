"""Jobs that process the account snapshot and its parent-child hierarchy."""

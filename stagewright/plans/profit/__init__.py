"""Jobs that process monthly profit-and-loss (P&L) data per account."""

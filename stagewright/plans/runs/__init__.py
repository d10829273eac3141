"""Entry points that run several jobs in order for one run date."""

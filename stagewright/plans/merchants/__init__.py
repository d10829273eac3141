"""Jobs that aggregate accounts by merchant or relationship manager."""

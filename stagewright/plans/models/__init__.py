"""Jobs that train a small model on warehouse data and use it to score every record."""

"""Jobs that load, categorise, check and summarise fee lines."""

"""Jobs that transfer data between the warehouse and external systems."""

"""Generic DataFrame transformations that are independent of the business tables."""

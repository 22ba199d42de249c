"""Generic DataFrame transformations that are independent of the dealership schema."""

"""DataFrame transformations that are independent of any storage location."""

"""Jobs that update tables incrementally from new loads instead of rebuilding them."""

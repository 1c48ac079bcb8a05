"""Training-data operators: scoring, tokenising, near-duplicate removal, packing and search."""

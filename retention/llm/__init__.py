"""Training-data operators: cleaning, filtering, deduplicating and packing text corpora."""

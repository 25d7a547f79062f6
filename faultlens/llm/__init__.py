"""Training-data operators: cleaning, deduplication, scoring and encoding of large text corpora."""

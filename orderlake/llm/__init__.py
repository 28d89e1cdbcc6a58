"""Text corpus preparation for language model training: filter, deduplicate, score, mix, pack."""

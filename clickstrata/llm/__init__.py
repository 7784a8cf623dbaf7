"""Text corpus preparation for LLM training: filter, deduplicate, redact, mix and write."""

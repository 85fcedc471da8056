"""Structured Streaming jobs: each keeps its progress in a checkpoint folder, so a stopped
query restarts where it left off, and writes every micro-batch idempotently by batch id."""

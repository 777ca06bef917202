"""Structured Streaming jobs: fresh embeddings, index upserts and chat answered as turns arrive."""

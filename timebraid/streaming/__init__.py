"""Named, resumable Structured Streaming jobs, and utilities for replaying retained logs through them."""

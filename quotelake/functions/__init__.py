"""Column-level building blocks: time keys, payload decoding, exact means."""

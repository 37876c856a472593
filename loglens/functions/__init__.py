"""Column expressions for times, tokens, line layouts, shard names and deterministic random values."""

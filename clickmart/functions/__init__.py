"""Column expressions. Nothing here reads, writes or shuffles data."""

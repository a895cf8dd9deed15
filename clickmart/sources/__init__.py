"""Readers and writers: input tables, JSON Lines, landing zones and warehouse tables."""

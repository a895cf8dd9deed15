"""Restartable batch jobs that chain operators and write warehouse tables."""

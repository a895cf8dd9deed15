"""Brute-force, stdlib-only reference implementations of jobs that cannot be expressed in SQL."""

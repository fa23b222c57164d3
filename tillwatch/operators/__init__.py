"""Reusable distributed operators that take column names and work on any DataFrame with a flat schema."""

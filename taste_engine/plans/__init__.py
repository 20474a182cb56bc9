"""Runnable jobs: read a folder of tables, run operators, store results."""

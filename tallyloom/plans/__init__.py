"""Execution utilities: scratch tables, size-aware joins and partitioning."""

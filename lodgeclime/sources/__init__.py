"""Readers and writers for CSV files, day partitions, stored tables and shared scratch space."""

"""Readers and writers for input tables, delivered files, stages and incremental tables."""

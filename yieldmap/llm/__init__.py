"""Text preprocessing for language model training: scoring, filtering, deduplication, mixing and encoding.

Nothing else in the library depends on this package. ``queries`` applies each operator to the tables
in a data directory.
"""

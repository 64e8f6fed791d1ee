"""Structured Streaming jobs for the rentals topic and incoming listings.

Only ``expiring`` uses a watermark; all other jobs accept arbitrarily late records. Each job resumes from its
checkpoint and writes every batch exactly once.
"""

"""Column expressions. They trigger no action, never fail on dirty text and also work on streams."""

"""Structured Streaming jobs that incrementally update tables during live games.

Each job produces the same final table regardless of duplicates, arrival order and micro-batch boundaries, and
restarts without losing or duplicating rows. Only the classification of rows as late depends on when they arrive.
"""

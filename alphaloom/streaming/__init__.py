"""Streaming jobs that incrementally update stored results as input files arrive.

These streams accept arbitrarily late data, so they use no watermark. Regardless of batching,
arrival order or restarts, each produces the same final result as the batch operator on all rows.
"""

"""Structured Streaming jobs that update results incrementally as source files arrive.

Each job stores its checkpoint and tables under one root directory, can be stopped and resumed at any time, and
produces the same result regardless of row order, batching or delays. Late rows are never dropped by a watermark.
"""

"""Structured Streaming jobs over incoming lines.

Files arrive months late and none may be dropped, so a watermark could never evict state. These
jobs therefore keep their state in Parquet tables, which need no executor memory and can be read
by other jobs, and they process every micro-batch idempotently.
"""

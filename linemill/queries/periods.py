"""Cutoff timestamps used by the built-in queries to split the school year."""

from datetime import datetime, timezone

MIDYEAR = datetime(2024, 7, 1, tzinfo=timezone.utc)
LAST_QUARTER = datetime(2024, 10, 1, tzinfo=timezone.utc)

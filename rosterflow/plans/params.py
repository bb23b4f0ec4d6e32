"""Default parameters of the jobs."""

from datetime import datetime, timezone

# Fixed clock used when a job is not given ``now``, so reruns are repeatable.
DEFAULT_NOW = datetime(2027, 1, 1, 0, 0, 0, tzinfo=timezone.utc)
DEFAULT_ZONE = "UTC"
SEARCH_LIMIT = 50
SAMPLE_ROWS = 5

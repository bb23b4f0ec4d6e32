"""Date and relative-time labels, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MINUTE_US = 60 * 1_000_000
_HOUR_US = 60 * _MINUTE_US


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_label(d="event_date", missing: str | None = "No date set") -> Column:
    """A DATE as 'Mar 5, 2025' with no zone shift; ``missing`` when null."""
    label = F.date_format(_col(d), "MMM d, yyyy")
    return F.coalesce(label, F.lit(missing)) if missing is not None else label


def local_time(ts, zone: str) -> Column:
    """Wall-clock time of an instant in ``zone``, as a timestamp without zone."""
    return F.convert_timezone(None, F.lit(zone), _col(ts))


def relative_time(ts, now, zone: str = "UTC", style: str = "participant") -> Column:
    """How long ago ``ts`` was, as the desk shows it.

    Under a minute or in the future: 'Just now'; under an hour: '1 min ago' or
    'N mins ago'; on the same local date: '09:07 AM'; otherwise 'Mar 5, 09:07 AM'
    (style 'participant') or 'Mar 5, 2025' (style 'event').
    """
    ts = _col(ts)
    now_c = F.lit(now).cast("timestamp") if not isinstance(now, Column) else now
    d_us = F.unix_micros(now_c) - F.unix_micros(ts)
    minutes = F.floor(d_us / F.lit(_MINUTE_US)).cast("long")
    local_ts = local_time(ts, zone)
    same_day = F.to_date(local_ts) == F.to_date(local_time(now_c, zone))
    older = "MMM d, hh:mm a" if style == "participant" else "MMM d, yyyy"
    return (
        F.when(ts.isNull(), F.lit(None).cast("string"))
        .when(d_us < _MINUTE_US, F.lit("Just now"))
        .when(d_us < _HOUR_US,
              F.when(minutes == 1, F.lit("1 min ago"))
              .otherwise(F.concat(minutes.cast("string"), F.lit(" mins ago"))))
        .when(same_day, F.date_format(local_ts, "hh:mm a"))
        .otherwise(F.date_format(local_ts, older))
    )

"""Scalar Column expressions, all built from native Spark functions."""

from rosterflow.functions.text import (
    area_label,
    contact_label,
    count_label,
    display_name,
    escape_html,
    first_name,
    first_present,
    initials,
    is_blank,
    nz,
    placeholder_email,
    search_term,
    unicode_trim,
)
from rosterflow.functions.time import date_label, relative_time

"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<job>.sql`` file beside the job modules states what the job returns, in
SQL over the tables registered as views under their names.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """The reference SQL of one job."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def all_reference_sql() -> dict[str, str]:
    """Reference SQL of every job that has one, by job name."""
    out = {}
    for fn in sorted(os.listdir(_HERE)):
        if fn.endswith(".sql"):
            out[fn[:-4]] = reference_sql(fn[:-4])
    return out

"""Reference SQL for the jobs, gathered by job name for the DuckDB checks in tests.

Each constant lives beside its operator as ``<JOB_NAME>_SQL``; this module
only collects them.  The SQL runs over views named after the landed tables.
"""

from __future__ import annotations

from courtline.operators import (cleaning_sql, features_sql, markets_sql, reports_sql, slate_sql,
                                 tracking_sql)
from courtline.plans import jobs_sql
from courtline.sources import events_sql, folders_sql
from courtline.streaming import feeds_sql


def _collect(*modules) -> dict[str, str]:
    out: dict[str, str] = {}
    for mod in modules:
        for name, value in vars(mod).items():
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                out[name[:-4].lower()] = value
    return out


ORACLES: dict[str, str] = _collect(cleaning_sql, features_sql, slate_sql, markets_sql, tracking_sql, reports_sql,
                                     feeds_sql, folders_sql, events_sql, jobs_sql)

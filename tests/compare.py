"""Order-insensitive comparison of a Spark result with a DuckDB result.

Rows are compared as multisets.  Floating-point values are compared with a
small tolerance, since the two engines sum in different orders; timestamps are
compared as UTC wall-clock values; arrays compare element by element.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

VIEW_TABLES = ("teams", "league_schedule", "players", "player_games", "team_games", "injury_reports",
               "odds_payloads", "projection_ledger", "model_boards", "player_predictions", "pages",
               "published_edges", "ledger_snapshots", "ledger_changes", "scoreboard_games")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with one view per landed table (UTC session)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def diff(got: tuple[list[str], list[tuple]], want: tuple[list[str], list[tuple]], tol: float = 1e-6,
         ordered: bool = False) -> str | None:
    """None when equal, else a short description of the first differences."""
    gcols, grows = got
    wcols, wrows = want
    if [c.lower() for c in gcols] != [c.lower() for c in wcols]:
        return f"columns differ: {gcols} vs {wcols}"
    g = [tuple(_norm(v, 9) for v in r) for r in grows]
    w = [tuple(_norm(v, 9) for v in r) for r in wrows]
    if len(g) != len(w):
        extra = list((Counter(_round(r) for r in g) - Counter(_round(r) for r in w)).elements())[:3]
        missing = list((Counter(_round(r) for r in w) - Counter(_round(r) for r in g)).elements())[:3]
        return f"row count {len(g)} vs {len(w)}; extra {extra}; missing {missing}"
    if not ordered:
        key = lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 4))
                              for x in r)
        g, w = sorted(g, key=lambda r: repr(key(r))), sorted(w, key=lambda r: repr(key(r)))
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b, tol)]
    if bad and not ordered:
        # Sorting can misalign rows whose floats differ in the last digits; retry as multisets.
        cg, cw = Counter(_round(r) for r in g), Counter(_round(r) for r in w)
        if cg == cw:
            return None
        return f"{sum((cg - cw).values())} rows differ; e.g. got {list((cg - cw).elements())[:2]} " \
               f"want {list((cw - cg).elements())[:2]}"
    if bad:
        return f"{len(bad)} rows differ; first: got {bad[0][0]} want {bad[0][1]}"
    return None


def _round(r):
    return tuple(round(x, 5) if isinstance(x, float) else x for x in r)

"""Sketch-based reports stay within their stated error of the exact answer."""

import math

from compare import duck
from courtline.plans import jobs
from courtline.operators.cleaning_sql import CLEAN_LOG_CTE


def test_points_quantiles_within_rank_tolerance(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {r["playerteamName"]: r for r in jobs.approx_points_quantiles(spark, folder).collect()}
    values = {}
    for team, pts in duck(folder).sql(f"WITH {CLEAN_LOG_CTE} SELECT playerteamName, points FROM log "
                                      "WHERE points IS NOT NULL AND playerteamName IS NOT NULL").fetchall():
        values.setdefault(team, []).append(pts)
    assert set(got) == set(values)
    for team, pts in values.items():
        pts.sort()
        n = len(pts)
        assert got[team]["n"] == n
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            exact_rank = math.ceil(q * n)
            lo = pts[max(0, math.floor(exact_rank - 0.01 * n) - 1)]
            hi = pts[min(n - 1, math.ceil(exact_rank + 0.01 * n) - 1)]
            assert lo <= got[team][col] <= hi, (team, col)


def test_distinct_opponents_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r["opponentteamName"]: r["players"] for r in jobs.approx_distinct_opponents(spark, folder).collect()}
    exact = dict(duck(folder).sql(f"WITH {CLEAN_LOG_CTE} SELECT opponentteamName, count(DISTINCT personId) FROM log "
                                  "WHERE opponentteamName IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for team, n in exact.items():
        assert abs(got[team] - n) <= 0.05 * n

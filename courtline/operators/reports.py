"""Accuracy reports, board views and prediction maintenance.

Ledger and board tables are keyed by date; every report here is a grouped
aggregate (partial aggregation before the shuffle) or a keyed ``max_by``.
Orderings that pick "the first" row always carry a complete tie-break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.columns import clamp_zero, full_name, hhmm_time, round_half_even, round_half_up
from courtline.functions.ranking import number_rows

STAT_PAIRS = (("PTS", "pts"), ("REB", "reb"), ("AST", "ast"))


def _mae(actual: str, proj: str):
    return F.avg(F.abs(F.col(actual) - F.col(proj)))


def daily_error_report(ledger: DataFrame) -> DataFrame:
    """Per game date, both models' mean absolute errors on settled rows."""
    settled = ledger.filter(F.col("Actual_PTS").isNotNull())
    return settled.groupBy("Game_Date").agg(
        *[_mae(f"Actual_{s}", f"Proj_{s}").alias(f"lstm_dist_{x}") for s, x in STAT_PAIRS],
        *[_mae(f"Actual_{s}", f"XGB_{s}").alias(f"xgb_dist_{x}") for s, x in STAT_PAIRS])


def overall_mae(ledger: DataFrame) -> DataFrame:
    """Both models' mean absolute errors over all settled rows."""
    settled = ledger.filter(F.col("Actual_PTS").isNotNull())
    return settled.agg(*[_mae(f"Actual_{s}", f"Proj_{s}").alias(f"lstm_{x}") for s, x in STAT_PAIRS],
                       *[_mae(f"Actual_{s}", f"XGB_{s}").alias(f"xgb_{x}") for s, x in STAT_PAIRS])


def projection_bias(ledger: DataFrame) -> DataFrame:
    """Mean signed points error per date and overall (the row with a null date), in one rollup."""
    err = F.col("Actual_PTS") - F.col("Proj_PTS")
    return ledger.rollup("Game_Date").agg(F.avg(err).alias("bias"), F.count(err).alias("n"))


def mean_of_daily_errors(daily: DataFrame) -> DataFrame:
    """Unweighted mean of the non-null daily errors, half away from zero at 2 decimals."""
    cols = [c for c in daily.columns if c != "Game_Date"]
    return daily.agg(*[round_half_up(F.avg(c), 2).alias(c) for c in cols])


def close_projections(ledger: DataFrame, tolerance: float = 3.0) -> DataFrame:
    """Settled rows whose points projection landed within ``tolerance``; zeros excluded."""
    a, p = F.col("Actual_PTS"), F.col("Proj_PTS")
    keep = a.isNotNull() & p.isNotNull() & (a != 0) & (p != 0) & (F.abs(a - p) <= tolerance)
    return ledger.filter(keep).select("Game_Date", "Name", "Team", "Opp", "Proj_PTS", "Actual_PTS",
                                      (a - p).alias("error"))


def current_predictions(predictions: DataFrame) -> DataFrame:
    """Per model and player the latest run's row (ties: larger predictionId)."""
    cols = predictions.columns
    return (predictions.groupBy("model", "personId")
            .agg(F.max_by(F.struct(*cols), F.struct("createdAt", "predictionId")).alias("r"))
            .select("r.*"))


def upsert(current: DataFrame, updates: DataFrame, keys) -> DataFrame:
    """One row per key of both tables: the one with the newest ``createdAt``, ``updates`` winning ties."""
    both = current.withColumn("is_update", F.lit(0)).unionByName(updates.withColumn("is_update", F.lit(1)))
    newest = F.max_by(F.struct(*current.columns), F.struct("createdAt", "is_update"))
    return both.groupBy(*keys).agg(newest.alias("r")).select("r.*")


def blend_predictions(current: DataFrame, with_parts: bool = False) -> DataFrame:
    """Inverse-error weighted blend of each player's linear and forest predictions.

    An error that is null or not positive counts as 0.001.  ``with_parts`` adds both models' own points."""
    def side(model, tag):
        return current.filter(F.col("model") == model).select(
            "personId", "firstName", "lastName", "Date", F.col("predictedPoints").alias(f"p_{tag}"),
            F.col("MSE").alias(f"MSE_{tag}"))
    lr, rf = side("linear", "lr"), side("forest", "rf")
    j = lr.join(rf, ["personId", "firstName", "lastName", "Date"])
    m_l = F.when(F.col("MSE_lr") > 0, F.col("MSE_lr")).otherwise(F.lit(0.001))
    m_f = F.when(F.col("MSE_rf") > 0, F.col("MSE_rf")).otherwise(F.lit(0.001))
    blended = (F.col("p_lr") / m_l + F.col("p_rf") / m_f) / (1 / m_l + 1 / m_f)
    parts = [F.col("p_lr").alias("linear_points"), F.col("p_rf").alias("forest_points")] if with_parts else []
    return j.select("personId", "firstName", "lastName", "Date", *parts,
                    round_half_even(blended, 2).alias("predictedPoints"), "MSE_lr", "MSE_rf")


def reliable_players(current: DataFrame, min_points: float = 10.0) -> DataFrame:
    """Linear-model players above ``min_points`` whose error is below the mean error.

    The exact median runs over one row per player (bounded by the roster)."""
    lin = current.filter(F.col("model") == "linear")
    stats = lin.filter(F.col("MSE").isNotNull()).agg(F.avg("MSE").alias("m"), F.median("MSE").alias("md"))
    mean_mse, median_mse = stats.select("m").scalar(), stats.select("md").scalar()
    return (lin.filter((F.col("predictedPoints") > min_points) & (F.col("MSE") < mean_mse))
            .select("personId", "predictedPoints", "MSE", (F.col("MSE") < median_mse).alias("below_median"),
                    mean_mse.alias("mean_mse"), median_mse.alias("median_mse")))


def top_projected_players(current: DataFrame, k_points: int = 10, k_mse: int = 20,
                          min_points: float = 10.0) -> DataFrame:
    """Two leaderboards: top predicted points, and lowest error above ``min_points``.

    Each is a top-k (``TakeOrderedAndProject`` per board), so only k rows per
    partition reach the final sort."""
    lin = current.filter(F.col("model") == "linear").select("personId", "predictedPoints", "MSE")
    pts = lin.orderBy(F.desc("predictedPoints"), F.asc("personId")).limit(k_points)
    mse = (lin.filter((F.col("predictedPoints") > min_points) & F.col("MSE").isNotNull())
           .orderBy(F.asc("MSE"), F.asc("personId")).limit(k_mse))
    w_pts = Window.orderBy(F.desc("predictedPoints"), F.asc("personId"))
    w_mse = Window.orderBy(F.asc("MSE"), F.asc("personId"))
    return (pts.select(F.lit("points").alias("board"), F.row_number().over(w_pts).alias("rank"), "*")
            .unionByName(mse.select(F.lit("mse").alias("board"), F.row_number().over(w_mse).alias("rank"), "*")))


def dedupe_board(boards: DataFrame) -> DataFrame:
    """One row per model, name, team and date: earliest game time, then highest
    PRA, then latest createdAt, then smallest opponent."""
    order = F.struct(F.col("Game_Time"), -F.col("Total_PRA"), -F.unix_micros("createdAt"), F.col("Opp"))
    return boards.groupBy("model", "Name", "Team", "Game_Date").agg(
        F.min_by(F.struct("Opp", "Game_Time", "Total_PRA", "Proj_PTS", "Proj_REB", "Proj_AST", "createdAt"),
                 order).alias("r")).select("model", "Name", "Team", "Game_Date", "r.*")


def order_slate(boards: DataFrame, k: int = 15, model: str = "lstm") -> DataFrame:
    """Top ``k`` of the latest board: earliest start first (live status text after
    every time), highest PRA within a time, then name."""
    d = dedupe_board(boards.filter(F.col("model") == model))
    d = d.filter(F.col("Game_Date") == d.agg(F.max("Game_Date")).scalar())
    t = hhmm_time("Game_Time")
    order = [F.col("_t").asc_nulls_last(), F.desc("Total_PRA"), F.asc("Name")]
    top = d.withColumn("_t", t).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "Name", "Team", "Opp", "Game_Time", "Total_PRA")


def sort_board(boards: DataFrame, column: str = "Proj_PTS", descending: bool = True) -> DataFrame:
    """The latest day's board sorted like the website: null numbers as 0, text by
    case- and accent-insensitive Unicode collation; ties by name, then createdAt."""
    day = boards.filter(F.col("Game_Date") == boards.agg(F.max("Game_Date")).scalar())
    dtype = dict(day.dtypes)[column]
    if dtype in ("double", "float", "int", "bigint", "smallint", "tinyint") or dtype.startswith("decimal"):
        key = F.coalesce(F.col(column).cast("double"), F.lit(0.0))
    else:
        key = F.collate(F.col(column), "UNICODE_CI_AI")
    key = key.desc() if descending else key.asc()
    rows = day.orderBy(key, F.collate(F.col("Name"), "UNICODE_CI_AI").asc(), F.asc("createdAt"))
    return number_rows(rows.select("model", "Name", "Proj_PTS", "Total_PRA"), "rank")


def search_board(boards: DataFrame, term: str = "an") -> DataFrame:
    """Rows whose name contains ``term`` as a literal, case-insensitive substring."""
    return boards.filter(F.col("Name").isNotNull() & F.lower("Name").contains(F.lower(F.lit(term)))).select(
        "model", "Name", "Game_Date", "Total_PRA", "createdAt")


def finalize_projections(raw: DataFrame, stats=("PTS", "REB", "AST"), prefix: str = "raw_",
                         keep_zeros: bool = False) -> DataFrame:
    """Board numbers from raw model outputs: clamp at 0 (NaN and null as 0), sum
    PRA before rounding, round half to even at 2 decimals, drop all-zero rows
    (unless ``keep_zeros``)."""
    clamped = {s: clamp_zero(F.col(f"{prefix}{s}")) for s in stats}
    pra = clamped[stats[0]] + clamped[stats[1]] + clamped[stats[2]]
    out = raw.select(*[c for c in raw.columns if not c.startswith(prefix)],
                     *[round_half_even(clamped[s], 2).alias(s) for s in stats],
                     round_half_even(pra, 2).alias("PRA"))
    if keep_zeros:
        return out
    return out.filter(~((F.col(stats[0]) == 0) & (F.col(stats[1]) == 0) & (F.col(stats[2]) == 0)))


def approx_points_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of points per team.

    ``percentile_approx`` keeps a mergeable sketch per team and map task, so a
    team that holds a large share of rows never gathers its values in one
    place; relative rank error is at most ``1 / accuracy``."""
    rows = log.filter(F.col("points").isNotNull() & F.col("playerteamName").isNotNull())
    q = F.percentile_approx("points", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = rows.groupBy("playerteamName").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("playerteamName", "n", *[F.col("_q")[i].alias(n) for i, n in
                                                enumerate(("q25", "q50", "q75", "q90"))])


def approx_distinct_opponents(log: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ count of distinct players faced by each opponent team."""
    return (log.filter(F.col("opponentteamName").isNotNull()).groupBy("opponentteamName")
            .agg(F.approx_count_distinct("personId", rsd).alias("players")))


def insight_leaderboards(boards: DataFrame, current: DataFrame, edges: DataFrame, k: int = 20,
                         min_points: float = 10.0) -> DataFrame:
    """Three ranked boards of the daily review: highest projected totals (``pra``), soonest games of
    players above ``min_points`` (``soonest``) and all line edges by signed difference (``edges``)."""
    day = dedupe_board(boards.filter(F.col("model") == "lstm"))
    day = day.filter(F.col("Game_Date") == day.agg(F.max("Game_Date")).scalar())
    soon = current.filter((F.col("model") == "linear") & (F.col("predictedPoints") > min_points))
    ranked = {
        "pra": day.orderBy(F.desc("Total_PRA"), "Name", "Team").limit(k).select(
            F.col("Name").alias("name"), F.col("Total_PRA").alias("value")),
        "soonest": soon.orderBy("Date", F.asc_nulls_last("MSE"), "personId").limit(k).select(
            full_name("firstName", "lastName").alias("name"), F.col("predictedPoints").alias("value")),
        "edges": edges.orderBy(F.desc("difference"), "player", "bookmaker").select(
            F.col("player").alias("name"), F.col("difference").alias("value")),
    }
    parts = [number_rows(rows, "rank").select(F.lit(board).alias("board"), "rank", "name", "value")
             for board, rows in ranked.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])

"""Per-player time-series features over the clean log.

Every window here is ``Window.partitionBy("personId").orderBy("gameDate",
"gameId")`` (or its reverse), so all of them share the single exchange by
player that the clean log already has; ``(personId, gameId)`` is unique, which
gives each frame a total order.  Windows count games, not days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.columns import full_name, season_end_year

SEQUENCE_FEATURES = ("points", "reboundsTotal", "assists", "numMinutes", "fieldGoalsAttempted",
                     "opp_off", "opp_def", "opp_pace", "home")
LAG_STATS = (("points", "points"), ("reboundsTotal", "rebounds"), ("assists", "assists"),
             ("numMinutes", "minutes"), ("fieldGoalsAttempted", "fga"))
CONTEXT = ("home", "opp_off", "opp_def", "opp_net", "opp_pace")
ROLLING = (("points", "avg_points"), ("reboundsTotal", "avg_rebounds"), ("assists", "avg_assists"),
           ("numMinutes", "avg_minutes"), ("fieldGoalsAttempted", "avg_fga"))

def w_player():
    """Per-player window in game order."""
    return Window.partitionBy("personId").orderBy("gameDate", "gameId")


def w_player_desc():
    """Per-player window, newest game first."""
    return Window.partitionBy("personId").orderBy(F.desc("gameDate"), F.desc("gameId"))


def w_player_all():
    """Whole-partition window per player."""
    return Window.partitionBy("personId")


def _exact(fraction: float) -> F.Column:
    """A fraction as an exact decimal, so ``ceil(0.2 * 15)`` is 3, not 4."""
    return F.lit(str(fraction)).cast("decimal(12,9)")


def lag_feature_names(lags=(1, 2, 3)) -> list[str]:
    return [f"{short}_{k}" for _, short in LAG_STATS for k in lags]


def latest_date(log: DataFrame):
    """Scalar subquery: the latest game date of the log."""
    return log.agg(F.max("gameDate")).scalar()


def training_horizon(log: DataFrame, years: int = 5) -> DataFrame:
    """Rows on or after the latest date minus ``years`` calendar years (month-end clamped)."""
    return log.filter(F.col("gameDate") >= F.add_months(latest_date(log), -12 * years))


def target_date(log: DataFrame) -> DataFrame:
    """One row: the day after the latest game."""
    return log.agg(F.date_add(F.max("gameDate"), 1).alias("target"))


def recently_active(log: DataFrame, days: int = 30) -> DataFrame:
    """Players whose latest game is within ``days`` of the log's latest date, inclusive."""
    per_player = log.groupBy("personId").agg(F.max("gameDate").alias("last_game"))
    latest = per_player.agg(F.max("last_game")).scalar()
    return per_player.filter(F.col("last_game") >= F.date_sub(latest, days))


def eligible_players(log: DataFrame, n: int = 10, min_minutes: float = 5.0) -> DataFrame:
    """Players with at least ``n`` games whose last-``n`` minutes mean is not below
    ``min_minutes``; the mean skips nulls and an all-null mean passes."""
    recent = last_n_rows(log.select("personId", "gameDate", "gameId", "numMinutes"), n).groupBy("personId").agg(
        F.avg("numMinutes").alias("last10_minutes"))
    agg = log.groupBy("personId").agg(F.count(F.lit(1)).alias("games")).join(recent, "personId")
    return agg.filter((F.col("games") >= n)
                      & ~F.coalesce(F.col("last10_minutes") < F.lit(min_minutes), F.lit(False)))


def latest_team(log: DataFrame) -> DataFrame:
    """Last non-null team and the name on the latest row of each player."""
    order = F.struct("gameDate", "gameId")
    return log.groupBy("personId").agg(
        F.max_by("playerteamName", F.when(F.col("playerteamName").isNotNull(), order)).alias("team"),
        F.max_by(full_name("firstName", "lastName"), order).alias("name"),
    )


def last_row_team(log: DataFrame) -> DataFrame:
    """Team on each player's latest row, even when it is null."""
    return log.groupBy("personId").agg(
        F.max_by("playerteamName", F.struct("gameDate", "gameId")).alias("team"))


def lag_features(log: DataFrame, lags=(1, 2, 3), keep_date: bool = False) -> DataFrame:
    """Previous ``lags`` games' box stats plus the row's own context; rows
    lacking any value are dropped after lagging."""
    lagged = [F.lag(src, k).over(w_player()).alias(f"{short}_{k}") for src, short in LAG_STATS for k in lags]
    df = log.select("personId", "gameId", "gameDate", F.col("points").alias("target"), *lagged,
                    F.col("home").cast("int").alias("home"), "opp_off", "opp_def", "opp_net", "opp_pace",
                    "firstName", "lastName")
    df = df.na.drop(subset=["target", *lag_feature_names(lags), *CONTEXT])
    cols = ["personId", "gameId", "target", *lag_feature_names(lags), *CONTEXT]
    if keep_date:
        cols += ["gameDate", "firstName", "lastName"]
    return df.select(*cols)


def rolling_means(log: DataFrame, n: int = 5, keep_date: bool = False) -> DataFrame:
    """Mean of the previous ``n`` games (current excluded), kept only when all
    ``n`` earlier values of every stat are present."""
    frame = w_player().rowsBetween(-n, -1)
    cols = []
    complete = F.lit(True)
    for src, out in ROLLING:
        cols.append(F.avg(src).over(frame).alias(out))
        cols.append(F.count(src).over(frame).alias(f"_n_{out}"))
    df = log.select("personId", "gameId", "gameDate", *cols)
    for _, out in ROLLING:
        complete = complete & (F.col(f"_n_{out}") == n)
    out_cols = ["personId", "gameId", *[o for _, o in ROLLING]] + (["gameDate"] if keep_date else [])
    return df.filter(complete).select(*out_cols)


def feature_vector(cols=SEQUENCE_FEATURES):
    return F.array(*[F.col(c).cast("double") for c in cols])


def training_sequences(log: DataFrame, n: int = 10, years: int = 5, keep_date: bool = False) -> DataFrame:
    """Every run of ``n`` complete rows, labelled with the next row's points,
    rebounds and assists; gaps left by incomplete rows are not filled."""
    rows = training_horizon(log, years).na.drop(subset=list(SEQUENCE_FEATURES))
    frame = w_player().rowsBetween(-n, -1)
    df = rows.select("personId", "gameId", "gameDate",
                     F.collect_list(feature_vector()).over(frame).alias("seq"),
                     F.col("points").alias("y_pts"), F.col("reboundsTotal").alias("y_reb"),
                     F.col("assists").alias("y_ast"))
    df = df.filter(F.size("seq") == n)
    cols = ["personId", "gameId", "seq", "y_pts", "y_reb", "y_ast"] + (["gameDate"] if keep_date else [])
    return df.select(*cols)


def last_n_rows(log: DataFrame, n: int) -> DataFrame:
    """Each player's newest ``n`` rows with ``_rn`` = 1 for the newest.

    ``row_number() <= n`` is planned as a window group limit, so only ``n``
    rows per player survive each sort."""
    return log.withColumn("_rn", F.row_number().over(w_player_desc())).filter(F.col("_rn") <= n)


def latest_sequence(log: DataFrame, eligible: DataFrame, n: int = 10) -> DataFrame:
    """Each eligible player's last ``n`` rows, oldest first, unscaled; nulls stay."""
    rows = last_n_rows(log.join(eligible.select("personId"), "personId", "left_semi"), n)
    seq = (rows.groupBy("personId")
           .agg(F.sort_array(F.collect_list(F.struct(F.col("_rn") * -1, feature_vector().alias("v")))).alias("_s")))
    seq = seq.select("personId", F.transform("_s", lambda s: s["v"]).alias("seq"))
    return seq.select("personId", "seq",
                      F.forall("seq", lambda step: F.forall(step, lambda x: x.isNotNull())).alias("complete"))


def opponent_form(log: DataFrame, n: int = 10) -> DataFrame:
    """Mean pace, defence and offence over the last ``n`` player rows against each opponent code.

    One opponent can hold a large share of rows; ``row_number() <= n`` is
    planned with a partial window group limit before the exchange, so each map
    task forwards at most ``n`` rows per code and the hot code stays small."""
    w = Window.partitionBy("opp_code").orderBy(F.desc("gameDate"), F.desc("gameId"), F.desc("personId"))
    top = (log.filter(F.col("opp_code").isNotNull())
           .select("opp_code", "opp_pace", "opp_def", "opp_off", F.row_number().over(w).alias("_rn"))
           .filter(F.col("_rn") <= n))
    return top.groupBy("opp_code").agg(F.avg("opp_pace").alias("pace"), F.avg("opp_def").alias("def"),
                                       F.avg("opp_off").alias("off"))


def player_roles(log: DataFrame) -> DataFrame:
    """Centre, forward or guard from career rebound and assist means, one-hot encoded."""
    means = log.groupBy("personId").agg(F.avg("reboundsTotal").alias("_reb"), F.avg("assists").alias("_ast"))
    role = (F.when(F.col("_reb").isNull(), "F").when(F.col("_reb") > 6.5, "C")
            .when(F.col("_ast") > 4.5, "G").otherwise("F"))
    return means.select("personId", role.alias("role")).select(
        "personId", "role", *[(F.col("role") == r).cast("int").alias(f"role_{r}") for r in ("C", "F", "G")])


def chronological_split(rows: DataFrame, test: float = 0.2, min_rows: int = 5, floor: float = 0.3) -> DataFrame:
    """Per player, the last ``ceil(test * n)`` rows are test; training rows get
    recency weights from ``floor`` (oldest) to 1 (newest).  ``rows`` needs
    ``gameDate`` and ``gameId``; players with fewer than ``min_rows`` are left out."""
    n = F.count(F.lit(1)).over(w_player_all())
    df = rows.select("*", F.row_number().over(w_player()).alias("_i"), n.alias("_n"))
    df = df.filter(F.col("_n") >= min_rows)
    n_test = F.ceil(F.col("_n") * _exact(test)).cast("long")
    t = F.col("_n") - n_test
    is_test = F.col("_i") > t
    weight = F.when(is_test, F.lit(None).cast("double")).when(t == 1, F.lit(1.0)).otherwise(
        F.lit(floor) + F.lit(1.0 - floor) * (F.col("_i") - 1) / (t - 1))
    return df.withColumn("is_test", is_test).withColumn("weight", weight).drop("_i", "_n")


def key_ranges(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Add ``_b``, which rises with ``key`` and splits the rows into about equal ranges, cut at approximate quantiles."""
    shares = [n / buckets for n in range(1, buckets)]
    cuts = rows.agg(F.percentile_approx(key, shares, 100 * buckets)).scalar()
    return rows.withColumn("_cuts", cuts).withColumn("_b", F.size(F.filter("_cuts", lambda cut: cut < F.col(key)))).drop("_cuts")


def running_offsets(counts: DataFrame, key: str, count: str, buckets: int = 256) -> DataFrame:
    """Exclusive running sum of ``count`` in ``key`` order, without a window over all rows.

    Keys are cut at their approximate quantiles into at most ``buckets`` ranges of about equal
    size, wherever single keys may lie.  A window over the
    bucket totals (one row per bucket) gives each bucket its starting offset,
    and a window partitioned by bucket gives each key its offset inside the
    bucket; the two add up to the global running sum."""
    keyed = key_ranges(counts, key, buckets)
    starts = keyed.groupBy("_b").agg(F.sum(count).alias("_bt")).select(
        "_b", F.coalesce(F.sum("_bt").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(0)).alias("_bstart"))
    inside = F.coalesce(F.sum(count).over(Window.partitionBy("_b").orderBy(key)
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (keyed.withColumn("_inside", inside).join(F.broadcast(starts), "_b")
            .select(key, (F.col("_bstart") + F.col("_inside")).alias("_off")))


def positional_split(samples: DataFrame, train: float = 0.8) -> DataFrame:
    """First ``floor(train * N)`` samples in player-then-time order are training.

    A sample's global position is its player's offset (a running sum of the
    per-player counts, see ``running_offsets``) plus its row number within the
    player, so no window ever spans all samples or all players."""
    counts = samples.groupBy("personId").agg(F.count(F.lit(1)).alias("_c"))
    total = counts.agg(F.sum("_c")).scalar()
    offsets = running_offsets(counts, "personId", "_c")
    df = samples.withColumn("_i", F.row_number().over(w_player())).join(offsets, "personId")
    pos = F.col("_off") + F.col("_i") - 1
    return df.withColumn("is_train", pos < F.floor(total * _exact(train))).drop("_i", "_off")


def standardize_stats(sequences: DataFrame, features=SEQUENCE_FEATURES) -> DataFrame:
    """Population mean and deviation of each feature over every step of every
    sequence; a zero deviation becomes 1.  One global aggregate with partial
    aggregation, then one row per feature."""
    steps = sequences.select(F.explode("seq").alias("v"))
    aggs = []
    for i, _ in enumerate(features):
        aggs += [F.avg(F.col("v")[i]).alias(f"m{i}"), F.stddev_pop(F.col("v")[i]).alias(f"s{i}")]
    row = steps.agg(*aggs)
    parts = ", ".join(f"{i}, '{f}', m{i}, s{i}" for i, f in enumerate(features))
    stacked = row.select(F.expr(f"stack({len(features)}, {parts}) as (position, feature, mean, scale)"))
    return stacked.select(F.col("position").cast("int"), "feature", "mean",
                          F.when(F.col("scale") == 0, F.lit(1.0)).otherwise(F.col("scale")).alias("scale"))


def standardize(df: DataFrame, columns, by=None) -> tuple[DataFrame, DataFrame]:
    """Z-score ``columns`` with population statistics, globally or per ``by`` key."""
    keys = [by] if isinstance(by, str) else list(by or [])
    stats = df.groupBy(*keys).agg(*[F.avg(c).alias(f"{c}__mean") for c in columns],
                                  *[F.stddev_pop(c).alias(f"{c}__scale") for c in columns])
    for c in columns:
        stats = stats.withColumn(f"{c}__scale", F.when(F.col(f"{c}__scale") == 0, 1.0).otherwise(
            F.col(f"{c}__scale")))
    if keys:
        # One statistics row per key grows with the keys, so the join strategy
        # is left to adaptive execution rather than forced to a broadcast.
        joined = df.join(stats, keys)
        mean = {c: F.col(f"{c}__mean") for c in columns}
        scale = {c: F.col(f"{c}__scale") for c in columns}
    else:
        joined = df
        mean = {c: stats.select(f"{c}__mean").scalar() for c in columns}
        scale = {c: stats.select(f"{c}__scale").scalar() for c in columns}
    out = joined.select(*[c for c in df.columns if c not in columns],
                        *[((F.col(c) - mean[c]) / scale[c]).alias(c) for c in columns])
    return out, stats


def scale_sequences(sequences: DataFrame, stats_rows: list) -> DataFrame:
    """Apply stored scaler rows ``[(position, mean, scale), ...]`` to every step of ``seq``."""
    means = F.array(*[F.lit(float(r["mean"])) for r in sorted(stats_rows, key=lambda r: r["position"])])
    scales = F.array(*[F.lit(float(r["scale"])) for r in sorted(stats_rows, key=lambda r: r["position"])])
    return sequences.withColumn("seq", F.transform(
        "seq", lambda step: F.zip_with(F.zip_with(step, means, lambda x, m: x - m), scales, lambda d, s: d / s)))


def label_over_under(lag_rows: DataFrame, lines: DataFrame, min_rows: int = 10) -> DataFrame:
    """Label each past game 1 when points strictly beat the player's current line.

    ``lag_rows`` carries first and last names; ``lines`` is ``(player_key, line)``."""
    keyed = lag_rows.withColumn("player_key", F.lower(full_name("firstName", "lastName")))
    joined = keyed.join(lines, "player_key")
    joined = joined.withColumn("_n", F.count(F.lit(1)).over(w_player_all())).filter(F.col("_n") >= min_rows)
    return joined.withColumn("label", (F.col("target") > F.col("line")).cast("int")).drop("_n")


def season_player_stats(log: DataFrame) -> DataFrame:
    """Season totals per player with true shooting, turnover and usage rates.

    Usage compares a player with everyone on the same side of the same games.  A side is
    told by game and venue, so a missing team name does no harm, and holds one
    roster at most, so its window stays small."""
    sums = {"minutes": "numMinutes", "points": "points", "fga": "fieldGoalsAttempted", "fta": "freeThrowsAttempted",
            "tov": "turnovers"}
    side = Window.partitionBy("gameId", "home")
    rows = log.select("personId", season_end_year(F.col("gameDate")).alias("season"), "gameId", "home",
                      *[F.coalesce(c, F.lit(0.0)).alias(n) for n, c in sums.items()])
    rows = rows.select("*", *[F.sum(n).over(side).alias(f"side_{n}") for n in sums if n != "points"])
    totals = rows.groupBy("personId", "season").agg(
        F.count_if(F.col("minutes") > 0).alias("games"), *[F.sum(n).alias(n) for n in sums],
        *[F.sum(f"side_{n}").alias(f"side_{n}") for n in sums if n != "points"])
    tsa, side_tsa = (F.col(f"{s}fga") + 0.44 * F.col(f"{s}fta") for s in ("", "side_"))
    used, side_used = tsa + F.col("tov"), side_tsa + F.col("side_tov")
    return totals.select(
        "personId", "season", "games", *sums, F.try_divide("points", 2 * tsa).alias("ts_pct"),
        F.try_divide(100 * F.col("tov"), used).alias("tov_pct"),
        F.try_divide(100 * used * F.col("side_minutes") / 5, F.col("minutes") * side_used).alias("usg_pct"))


def stratified_holdout(rows: DataFrame, groups=("personId",), label: str = "label", share: float = 0.2, key: str = "gameId",
                       seed: int = 42) -> DataFrame:
    """Add ``is_test``: a random ``share`` of each group's rows (rounded up), with its labels (0 and 1) in proportion.

    Rows are ranked by a seeded hash of ``key`` within their label, and each label gives its
    quota, to the nearest whole row.  So the same rows are drawn on every run and every cluster."""
    everyone = Window.partitionBy(*groups)
    drawn = F.row_number().over(Window.partitionBy(*groups, label).orderBy(F.xxhash64(F.lit(seed), key), key))
    counted = rows.withColumns({"_rows": F.count(F.lit(1)).over(everyone), "_ones": F.sum(label).over(everyone)})
    total = F.ceil(F.col("_rows") * _exact(share))
    ones = F.round(total * F.col("_ones") / F.col("_rows"))
    quota = F.when(F.col(label) == 1, ones).otherwise(total - ones)
    return counted.withColumn("is_test", drawn <= quota).drop("_rows", "_ones")


def player_splits(log: DataFrame, recent: int = 10) -> DataFrame:
    """Each player's averages over the career, the last ``recent`` games, and by season, venue and opponent; games without minutes are left out.

    All splits come from one exchange by player: every row is counted once in each split that it has a value for."""
    latest = Window.partitionBy("personId").orderBy(F.desc("gameDate"), F.desc("gameId"))
    values = {"career": F.lit("all"), "last10": F.when(F.col("_place") <= recent, "all"),
              "season": season_end_year(F.col("gameDate")).cast("string"),
              "venue": F.when(F.col("home") == 1, "home").when(F.col("home") == 0, "away"), "opponent": F.col("opponentteamName")}
    split = F.inline(F.array(*[F.struct(F.lit(name).alias("split"), value.alias("value")) for name, value in values.items()]))
    rows = log.filter(F.col("numMinutes") > 0).withColumn("_place", F.row_number().over(latest))
    stats = {"minutes": "numMinutes", "points": "points", "rebounds": "reboundsTotal", "assists": "assists"}
    return (rows.select("personId", *stats.values(), split).filter(F.col("value").isNotNull()).groupBy("personId", "split", "value")
            .agg(F.count(F.lit(1)).alias("games"), *[F.avg(column).alias(name) for name, column in stats.items()]))


def teammate_absence(log: DataFrame) -> DataFrame:
    """How a player's scoring differs between a season's games with and without each teammate.

    Players meet only within one team's side of one game, some fifteen rows, so no team or player makes a large group.  Each
    player's row carries the ids of that side to the player's own group, where the pairs are made and added up, so no pair
    is ever shuffled.  What happened without a teammate is the player's total, which is that of the pair with oneself, less
    what happened with that teammate."""
    player = ["season", "team", "personId"]
    rows = log.filter((F.col("numMinutes") > 0) & F.col("playerteamName").isNotNull()).select(
        season_end_year(F.col("gameDate")).alias("season"), F.col("playerteamName").alias("team"), "gameId", "personId", "points")
    sides = rows.groupBy("season", "team", "gameId").agg(F.collect_list(F.struct("personId", "points")).alias("side"))
    games = sides.select("season", "team", F.col("side.personId").alias("mates"), F.inline("side")).repartition(*player)
    sums = {"games": F.count(F.lit(1)), "scored": F.count("points"), "total": F.sum("points")}
    together = games.select(*player, "points", F.explode("mates").alias("mateId")).groupBy(*player, "mateId").agg(
        *[value.alias(f"{name}_with") for name, value in sums.items()])
    own = F.col("personId") == F.col("mateId")
    both = together.select("*", *[F.max(F.when(own, F.col(f"{name}_with"))).over(Window.partitionBy(*player)).alias(name) for name in sums]).filter(~own)
    apart = F.try_divide(F.coalesce("total", F.lit(0.0)) - F.coalesce("total_with", F.lit(0.0)), F.col("scored") - F.col("scored_with"))
    return both.select("season", "team", "personId", "mateId", "games_with", (F.col("games") - F.col("games_with")).alias("games_without"),
                       F.try_divide("total_with", "scored_with").alias("points_with"), apart.alias("points_without")).withColumn(
        "difference", F.col("points_without") - F.col("points_with"))

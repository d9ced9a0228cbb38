"""Cleaning and enrichment of the raw box-score log.

The clean log is the table every projection job reads: one current row per
player and game, dated, with excluded game types removed and the opponent's
ratings attached.  The raw log is dirty by design -- whole-row repeats,
corrections loaded later with a newer ``recordedAt``, late rows, several date
formats -- so every step here is keyed and order-independent.

Scale notes.  Deduplication is a hash aggregate on ``(personId, gameId)``:
partial aggregation collapses repeats before the shuffle and no single key can
hold more than a handful of versions, so a hot team or player never lands in
one task.  Ratings are reduced to one row per three-letter code before the
join; that table has at most 26**3 rows, a proven bound that makes the
broadcast safe at any log size.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from courtline.functions.columns import excluded_type, log_date, team_code

RATING_COLUMNS = ("eOffRating", "eDefRating", "eNetRating", "ePace")
OPP_COLUMNS = ("opp_off", "opp_def", "opp_net", "opp_pace")
EXCLUDED_TYPES = ("PRESEASON", "ALL-STAR GAME")

CLEAN_LOG_COLUMNS = (
    "personId", "gameId", "firstName", "lastName", "gameDate", "gameType", "team_code", "opp_code",
    "home", "numMinutes", "points", "reboundsTotal", "assists", "fieldGoalsAttempted",
    *OPP_COLUMNS,
)


def dated_games(games: DataFrame, excluded=EXCLUDED_TYPES) -> DataFrame:
    """Rows with a usable ``gameDate`` and an allowed game type (a null type is kept)."""
    return (games.withColumn("gameDate", log_date("gameDateTimeEst"))
            .filter(F.col("gameDate").isNotNull() & ~excluded_type("gameType", excluded)))


def clean_game_log(games: DataFrame, excluded=EXCLUDED_TYPES) -> DataFrame:
    """Filter step only: bag of usable rows, repeats kept."""
    return dated_games(games, excluded).select(
        "personId", "gameId", "gameDate", "gameType", "points", "recordedAt")


def filled_count(cols) -> F.Column:
    """Number of non-null values among ``cols``."""
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).isNotNull().cast("int")
    return total


def version_rank(df: DataFrame) -> F.Column:
    """Sort key of the versions of one box-score row, smallest first: latest
    load, then more points (a null counts as least), then the fuller row (a
    repeat that lost its team name loses to the full copy), then the column
    values themselves in schema order, nulls last.  The order is total, so the
    chosen version never depends on partitioning or arrival order."""
    parts = [-F.unix_micros(F.col("recordedAt")), F.col("points").isNull(), -F.col("points"),
             -filled_count(df.columns)]
    for c in df.columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def row_hash(df: DataFrame) -> F.Column:
    """64-bit hash of a whole row that tells a null from a value in another column."""
    return F.xxhash64(*[part for c in df.columns for part in (F.col(c).isNull(), F.col(c))])


def latest_rows(df: DataFrame, keys=("personId", "gameId"), with_versions: bool = False) -> DataFrame:
    """One row per key: the best version by ``version_rank``.

    ``row_number() = 1`` over the key is planned as a window group limit:
    only the winning row of each key leaves the sort, and hash partitioning
    on the key's first column (the player) already satisfies the window, so
    it adds no exchange.  ``versions`` (the number of distinct rows of the
    key) comes from the same window.
    """
    cols = df.columns
    w = Window.partitionBy(*keys).orderBy(version_rank(df))
    out = df.withColumn("_rn", F.row_number().over(w))
    if with_versions:
        out = out.withColumn("versions", F.size(F.collect_set(F.struct(*[F.col(c) for c in cols])).over(
            Window.partitionBy(*keys))).cast("long"))
    return out.filter(F.col("_rn") == 1).drop("_rn")


def latest_box_scores(games: DataFrame) -> DataFrame:
    """Current version of each player-game with the number of distinct versions seen."""
    return latest_rows(games, with_versions=True).select(
        "personId", "gameId", "points", "reboundsTotal", "assists", "numMinutes", "recordedAt", "versions")


def team_ratings(team_games: DataFrame) -> DataFrame:
    """Mean offence, defence, net rating and pace per three-letter team code.

    Teams whose names share a prefix are merged, as the code is the key.
    """
    return (team_games.filter(F.col("teamName").isNotNull())
            .groupBy(team_code("teamName").alias("code"))
            .agg(F.avg("eOffRating").alias("off"), F.avg("eDefRating").alias("def"),
                 F.avg("eNetRating").alias("net"), F.avg("ePace").alias("pace"),
                 F.count(F.lit(1)).alias("games")))


def attach_ratings(log: DataFrame, ratings: DataFrame, code_col: str = "opp_code",
                   impute: bool = True) -> DataFrame:
    """Many-to-one left join of ratings onto ``log`` by ``code_col``.

    Fails when ``ratings`` repeats a code.  Missing ratings take the mean of
    that column over the log rows that matched (a row-weighted league mean,
    not a mean over teams); ``imputed`` marks rows that were filled.
    """
    dup = ratings.groupBy("code").count().select(F.max("count")).scalar()
    r = ratings.select(F.col("code").alias("_code"), *[F.col(s).alias(o) for s, o in
                                                        zip(("off", "def", "net", "pace"), OPP_COLUMNS)])
    joined = (log.join(F.broadcast(r), log[code_col] == r["_code"], "left")
              .withColumn("_hit", F.col("_code").isNotNull())
              .withColumn("_guard", F.when(dup > 1, F.raise_error(F.lit("ratings repeat a team code")))))
    if not impute:
        return joined.drop("_code", "_hit", "_guard").withColumn("imputed", F.lit(False))
    means = joined.agg(*[F.avg(c).alias(c) for c in OPP_COLUMNS])
    filled = joined.select(
        *[c for c in joined.columns if c not in OPP_COLUMNS and not c.startswith("_")],
        *[F.coalesce(F.col(c), means.select(c).scalar()).alias(c) for c in OPP_COLUMNS],
        _any_null(OPP_COLUMNS).alias("imputed"),
        F.col("_guard"),
    )
    return filled.filter(F.col("_guard").isNull()).drop("_guard")


def _any_null(cols) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def clean_log(games: DataFrame, team_games: DataFrame | None = None, excluded=EXCLUDED_TYPES) -> DataFrame:
    """The enriched clean log: filters, one current row per player-game, team and
    opponent codes, and opponent ratings when ``team_games`` is given.

    All raw columns are carried along; ``CLEAN_LOG_COLUMNS`` is the published subset.
    """
    # One exchange by player serves both the per-key deduplication (hash
    # partitioning on personId satisfies clustering on personId, gameId) and
    # every per-player window downstream.  A player's rows are bounded by a
    # career, so no partition grows with the number of players.
    log = latest_rows(dated_games(games, excluded).repartition("personId"))
    log = log.withColumn("team_code", team_code("playerteamName")).withColumn(
        "opp_code", team_code("opponentteamName"))
    if team_games is not None:
        log = attach_ratings(log, team_ratings(team_games))
    return log


def build_clean_game_log(games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Published columns of the enriched clean log."""
    return clean_log(games, team_games).select(*CLEAN_LOG_COLUMNS)


def observe_games(games: DataFrame, excluded=EXCLUDED_TYPES):
    """Wrap the raw box scores with counts of the rows that cleaning drops, as ``observe_clean_log`` does for its result."""
    obs, dated = Observation("raw_games"), log_date("gameDateTimeEst").isNotNull()
    observed = games.observe(obs, F.count(F.lit(1)).alias("raw_rows"), F.count_if(~dated).alias("dropped_by_date"),
                             F.count_if(dated & excluded_type("gameType", excluded)).alias("dropped_by_type"))
    return observed, lambda: obs.get


def dropped_rows(raw: dict, clean: dict) -> dict:
    """Both counts as one report; what neither date nor type dropped was a repeat."""
    repeats = raw["raw_rows"] - raw["dropped_by_date"] - raw["dropped_by_type"] - clean["clean_rows"]
    return {**raw, "dropped_as_repeats": repeats, **clean}


def observe_clean_log(log: DataFrame):
    """Wrap the clean log with data-quality counts gathered in the same pass
    as its write (``DataFrame.observe``); returns the wrapped plan and a
    function that reads the counts once the write has finished."""
    obs = Observation("clean_log")
    observed = log.observe(obs, F.count(F.lit(1)).alias("clean_rows"),
                           F.count_if(F.col("playerteamName").isNull()).alias("null_team"),
                           F.count_if(F.col("imputed")).alias("imputed_rating"))
    return observed, lambda: obs.get


def coverage_report(games: DataFrame, team_games: DataFrame, excluded=EXCLUDED_TYPES) -> DataFrame:
    """Row counts around each cleaning step, as ``(measure, n)`` rows."""
    dated = games.withColumn("gameDate", log_date("gameDateTimeEst"))
    raw = dated.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("gameDate").isNull()).alias("bad_date"),
        F.count_if(F.col("gameDate").isNotNull() & excluded_type("gameType", excluded)).alias("excluded_type"),
    )
    log = clean_log(games, None, excluded)
    codes = team_ratings(team_games).select(F.col("code").alias("_code"))
    clean = (log.join(F.broadcast(codes), log["opp_code"] == codes["_code"], "left")
             .agg(F.count(F.lit(1)).alias("clean_rows"),
                  F.count_if(F.col("playerteamName").isNull()).alias("null_team"),
                  F.count_if(F.col("_code").isNull()).alias("imputed_rating")))
    raw_rows = raw.select(F.expr("stack(3, 'raw_rows', raw_rows, 'bad_date', bad_date, "
                                 "'excluded_type', excluded_type) as (measure, n)"))
    clean_rows = clean.select(F.expr("stack(3, 'clean_rows', clean_rows, 'null_team', null_team, "
                                     "'imputed_rating', imputed_rating) as (measure, n)"))
    superseded = raw.select(
        F.lit("superseded").alias("measure"),
        (F.col("raw_rows") - F.col("bad_date") - F.col("excluded_type")
         - clean.select("clean_rows").scalar()).alias("n"))
    return raw_rows.unionByName(superseded).unionByName(clean_rows)


def game_type_counts(games: DataFrame) -> DataFrame:
    """Rows per exact, non-null game type, largest first."""
    return (games.filter(F.col("gameType").isNotNull()).groupBy("gameType")
            .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("gameType")))


def alias_table(teams: DataFrame) -> DataFrame:
    """``(alias, teamId, fullName, nickname)`` with every alias, the full name and
    the city, lower-cased and trimmed; an alias shared by teams goes to the
    smallest teamId.  Bounded by the number of teams, so it is broadcast."""
    names = teams.select("teamId", "fullName", "nickname",
                         F.explode(F.array_union(F.coalesce(F.col("aliases"), F.array().cast("array<string>")),
                                                 F.array(F.col("fullName"), F.col("city")))).alias("alias"))
    names = names.select(F.lower(F.trim("alias")).alias("alias"), "teamId", "fullName", "nickname").filter(
        F.col("alias").isNotNull())
    return names.groupBy("alias").agg(F.min_by(F.struct("teamId", "fullName", "nickname"), F.col("teamId")).alias(
        "t")).select("alias", "t.*")


def resolve_team_names(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Canonical team for each distinct (city, nickname) text of the log.

    Looks the nickname up among the aliases first, then ``city nickname``
    among aliases and full names; matching ignores case and outer spaces.
    """
    pairs = (games.select("playerteamCity", "playerteamName")
             .filter(F.col("playerteamCity").isNotNull() & F.col("playerteamName").isNotNull()).distinct())
    aliases = alias_table(teams)
    by_nick = aliases.select(F.col("alias").alias("a1"), F.col("teamId").alias("id1"), F.col("fullName").alias("fn1"))
    by_full = aliases.select(F.col("alias").alias("a2"), F.col("teamId").alias("id2"), F.col("fullName").alias("fn2"))
    out = (pairs.join(F.broadcast(by_nick), F.lower(F.trim("playerteamName")) == F.col("a1"), "left")
           .join(F.broadcast(by_full),
                 F.lower(F.trim(F.concat_ws(" ", F.trim("playerteamCity"), F.trim("playerteamName")))) == F.col("a2"),
                 "left"))
    return out.select("playerteamCity", "playerteamName",
                      F.coalesce("id1", "id2").alias("teamId"),
                      F.when(F.col("id1").isNotNull(), F.col("fn1")).otherwise(F.col("fn2")).alias("fullName"))


def attach_season_ratings(games: DataFrame, team_games: DataFrame, start: str = "2025-10-01",
                          end: str = "2026-07-31") -> DataFrame:
    """Opponent ratings from the season window only, attached to games inside it.

    An interval condition on the game date plus an equi-key on the code: the
    ratings side is one row per code and is broadcast.
    """
    tg = team_games.withColumn("_d", log_date("gameDate")).filter(
        F.col("_d").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    ratings = team_ratings(tg).select(F.col("code").alias("_code"), "off", "def", "net", "pace")
    log = latest_rows(dated_games(games)).withColumn("_opp", team_code("opponentteamName"))
    in_window = F.col("gameDate").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    out = log.join(F.broadcast(ratings), (F.col("_opp") == F.col("_code")) & in_window, "left")
    return out.select("personId", "gameId", "off", "def", "net", "pace")


def active_ids(games: DataFrame, season_start: str = "2025-10-01") -> DataFrame:
    """Distinct non-null players with a game dated on or after ``season_start``."""
    return (games.filter(F.col("personId").isNotNull()
                         & (log_date("gameDateTimeEst") >= F.lit(season_start).cast("date")))
            .select("personId").distinct())


def keep_active_history(tables: dict[str, DataFrame], ids: DataFrame, id_col: str = "personId",
                        fail_if_empty: bool = True) -> dict[str, DataFrame]:
    """Semi join of every table with an id column against the active ids; whole
    careers are kept.  Tables without the column pass through.

    The active set has one row per player, so it is joined with a shuffle-free
    broadcast when AQE finds it small and with a sort-merge semi join when not.
    """
    if fail_if_empty and ids.isEmpty():
        raise ValueError("no active player ids: refusing to filter every table to nothing")
    out = {}
    for name, df in tables.items():
        out[name] = df.join(ids, id_col, "left_semi") if id_col in df.columns else df
    return out


def season_players(games: DataFrame, players: DataFrame, season_starts: list[str]) -> DataFrame:
    """Players active in each season that starts on one of ``season_starts``: those with a game in it, or the roster before its first game.

    The roster is read only for seasons without a game.  Fails if a season has no active players at all."""
    last = games.select(F.max(log_date("gameDateTimeEst"))).first()[0]
    found = []
    for start in season_starts:
        begun = last is not None and last.isoformat() >= start
        ids = active_ids(games, start) if begun else active_from_index(players).select("personId").distinct()
        if ids.isEmpty():
            raise ValueError(f"the season that starts on {start} has no active players")
        found.append(ids.select(F.lit(start).cast("date").alias("season_start"), "personId", F.lit("games" if begun else "roster").alias("source")))
    return functools.reduce(DataFrame.unionByName, found)


def still_active(last_season: F.Column, season_end: int) -> F.Column:
    """Whether a player's last listed season, as text, is blank, 'active' or a year at or after ``season_end``."""
    text = F.lower(F.trim(F.coalesce(last_season, F.lit(""))))
    return text.isin("", "active") | F.coalesce(text.try_cast("int") >= season_end, F.lit(False))


def active_from_index(players: DataFrame, season_end: int = 2026) -> DataFrame:
    """Players whose last listed season marks them active."""
    return players.filter(still_active(F.col("yearMax"), season_end)).select("personId", "firstName", "lastName")


def tag_recent_seasons(games: DataFrame, as_of: str = "2026-03-08", n: int = 3) -> DataFrame:
    """Season (end year) of each dated row, keeping the last ``n`` seasons up to ``as_of``."""
    d = log_date("gameDateTimeEst")
    current = F.year(F.lit(as_of).cast("date")) + (F.month(F.lit(as_of).cast("date")) >= 7).cast("int")
    season = F.year(d) + (F.month(d) >= 7).cast("int")
    return (games.select("personId", "gameId", season.alias("season"))
            .filter(F.col("season").between(current - (n - 1), current)))

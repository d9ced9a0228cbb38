"""Odds documents, prop lines and line edges.

Odds arrive as one JSON document per fetch: event -> bookmakers -> markets ->
outcomes.  The document is parsed with a declared schema (``from_json``) and
unnested with ``posexplode`` so each outcome keeps its position in the
document; "first" and "last" below always mean document position, never the
order rows happen to arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTCOME = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("price", T.IntegerType()), T.StructField("point", T.DoubleType()),
])
MARKET = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("last_update", T.StringType()),
    T.StructField("outcomes", T.ArrayType(OUTCOME)),
])
BOOKMAKER = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("markets", T.ArrayType(MARKET)),
])
ODDS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("sport_key", T.StringType()),
    T.StructField("sport_title", T.StringType()), T.StructField("commence_time", T.StringType()),
    T.StructField("home_team", T.StringType()), T.StructField("away_team", T.StringType()),
    T.StructField("bookmakers", T.ArrayType(BOOKMAKER)),
])


def parse_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split payloads into parsed documents and a quarantine of bodies that are not valid JSON.

    A malformed body gives a document without values.  As a valid one may lack an id too, those
    are told apart by parsing them once more without a schema."""
    parsed = payloads.withColumn("doc", F.from_json("body", ODDS_SCHEMA, {"mode": "PERMISSIVE"}))
    valid = F.coalesce(F.col("doc.id").isNotNull() | F.try_parse_json("body").isNotNull(), F.lit(False))
    good = parsed.filter(valid)
    bad = parsed.filter(~valid).select("payloadId", "eventId", "fetchedAt", "body")
    return good, bad


def quarantine(payloads: DataFrame, path: str) -> int:
    """Write the payloads whose body is not a valid odds document to the new
    folder ``path``; returns how many."""
    _, bad = parse_payloads(payloads)
    bad.write.mode("errorifexists").parquet(path)
    return payloads.sparkSession.read.parquet(path).count()


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """Per eventId the payload with the latest fetchedAt (ties: larger payloadId)."""
    keep = payloads.groupBy("eventId").agg(F.max_by("payloadId", F.struct("fetchedAt", "payloadId")).alias(
        "payloadId"))
    return payloads.join(keep, ["eventId", "payloadId"], "left_semi")


def outcomes(payloads: DataFrame) -> DataFrame:
    """One row per outcome with its bookmaker, market and outcome positions; no player filter."""
    good, _ = parse_payloads(payloads)
    bm = good.select("payloadId", "eventId", "fetchedAt", "doc.id", "doc.home_team", "doc.away_team",
                     "doc.commence_time", F.posexplode("doc.bookmakers").alias("bm_pos", "bm"))
    mk = bm.select("*", F.posexplode("bm.markets").alias("mk_pos", "mk"))
    oc = mk.select("*", F.posexplode("mk.outcomes").alias("pos", "o"))
    return oc.select(
        "payloadId", "eventId", "fetchedAt", "bm_pos", "mk_pos", "pos",
        F.col("id").alias("event_id"),
        F.concat(F.col("home_team"), F.lit(" vs "), F.col("away_team")).alias("game"),
        F.try_to_timestamp(F.col("commence_time")).alias("commence_time"),
        F.col("bm.title").alias("bookmaker"),
        F.col("mk.key").alias("market"),
        F.replace(F.col("mk.key"), F.lit("player_"), F.lit("")).alias("stat"),
        F.col("o.name").alias("name"), F.col("o.description").alias("description"),
        F.col("o.point").alias("line"), F.col("o.price").alias("price"),
    )


def flatten_odds(payloads: DataFrame) -> DataFrame:
    """One row per outcome with a player: description, else name when description is null."""
    oc = outcomes(payloads)
    player = F.coalesce(F.col("description"), F.col("name"))
    side = F.when(F.col("name").isin("Over", "Under"), F.col("name"))
    return oc.filter(player.isNotNull()).select(
        "payloadId", "bm_pos", "mk_pos", "pos", "event_id", "game", "commence_time", "bookmaker", "stat",
        side.alias("side"), player.alias("player"), "line", "price")


def pivot_props(payloads: DataFrame) -> DataFrame:
    """One prop per event, bookmaker, stat and player from each event's latest payload:
    the first outcome's line and the last Over and Under prices."""
    flat = flatten_odds(latest_payloads(payloads))
    order = F.struct("bm_pos", "mk_pos", "pos")
    return flat.groupBy("event_id", "bookmaker", "stat", "player").agg(
        F.min_by("commence_time", order).alias("commence_time"),
        F.min_by("line", order).alias("line"),
        F.max_by("price", F.when(F.col("side") == "Over", order)).alias("over_price"),
        F.max_by("price", F.when(F.col("side") == "Under", order)).alias("under_price"),
    )


def line_movement(payloads: DataFrame) -> DataFrame:
    """How each bookmaker's line for a player moved over the fetches before tip-off.

    A fetch that does not list the player is no quote.  Fetches are ordered by time, then payload, so
    one sort of each player's outcomes finds the first line of every fetch and what it moved from."""
    key, order = ["event_id", "bookmaker", "stat", "player"], ["fetchedAt", "payloadId", "bm_pos", "mk_pos", "pos"]
    player = F.coalesce("description", "name")
    listed = outcomes(payloads).withColumn("player", player).filter(
        F.col("player").isNotNull() & F.col("line").isNotNull() & (F.col("fetchedAt") < F.col("commence_time")))
    by_time = Window.partitionBy(*key).orderBy(*order)
    quotes = (listed.withColumn("_fetch", F.lag("payloadId").over(by_time))
              .filter(F.col("_fetch").isNull() | (F.col("_fetch") != F.col("payloadId")))
              .withColumn("_before", F.lag("line").over(by_time)))
    moved = quotes.groupBy(*key).agg(
        F.count(F.lit(1)).alias("quotes"), F.min_by("line", F.struct("fetchedAt", "payloadId")).alias("opening_line"),
        F.max_by("line", F.struct("fetchedAt", "payloadId")).alias("closing_line"), F.count_if(F.col("_before") != F.col("line")).alias("moves"))
    return moved.select(*key, "quotes", "opening_line", "closing_line", (F.col("closing_line") - F.col("opening_line")).alias("movement"), "moves")


def first_points_line(payloads: DataFrame) -> DataFrame:
    """Each lower-cased player's first non-null points line (alternates count),
    ordered by fetch time, payload, then document position."""
    oc = outcomes(payloads).filter(F.col("market").contains("player_points") & F.col("line").isNotNull())
    player = F.coalesce(F.col("description"), F.col("name"))
    oc = oc.withColumn("player_key", F.lower(player)).filter(F.col("player_key").isNotNull())
    return oc.groupBy("player_key").agg(
        F.min_by("line", F.struct("fetchedAt", "payloadId", "bm_pos", "mk_pos", "pos")).alias("line"))


def points_lines(payloads: DataFrame) -> DataFrame:
    """Per exact player and bookmaker, the first ``player_points`` line of each
    event's latest payload.  Over/Under names never stand for a player."""
    oc = outcomes(latest_payloads(payloads)).filter((F.col("market") == "player_points")
                                                   & F.col("line").isNotNull())
    player = F.when(F.col("description").isNotNull(), F.col("description")).when(
        ~F.col("name").isin("Over", "Under"), F.col("name"))
    oc = oc.withColumn("player", player).filter(F.col("player").isNotNull())
    return oc.groupBy("player", "bookmaker").agg(
        F.min_by("line", F.struct("fetchedAt", "payloadId", "bm_pos", "mk_pos", "pos")).alias("line"))


def payloads_of_day(payloads: DataFrame, day: F.Column) -> DataFrame:
    """Payloads whose event starts on ``day`` (a date) in Eastern time."""
    starts = F.try_to_timestamp(F.get_json_object("body", "$.commence_time"))
    local = F.convert_timezone(F.current_timezone(), F.lit("America/New_York"), starts.cast("timestamp_ntz"))
    return payloads.filter(F.to_date(local) == day)


def latest_board(boards: DataFrame, model: str = "lstm") -> DataFrame:
    """Rows of one model on its latest game date."""
    rows = boards.filter(F.col("model") == model)
    return rows.filter(F.col("Game_Date") == rows.agg(F.max("Game_Date")).scalar())


def line_edges(boards: DataFrame, payloads: DataFrame, model: str = "lstm") -> DataFrame:
    """Projection minus line for every matched player and bookmaker; recommends
    1 above the line and 0 below, dropping ties and zero projections."""
    board = latest_board(boards, model)
    first = board.groupBy("Name").agg(F.min_by(F.col("Proj_PTS"), F.struct(
        F.col("Game_Time"), -F.col("Total_PRA"), F.col("Proj_PTS"))).alias("projection"))
    lines = points_lines(payloads)
    joined = first.join(lines, first["Name"] == lines["player"])
    diff = F.col("projection") - F.col("line")
    out = joined.select("player", "bookmaker", "projection", "line", diff.alias("difference"))
    out = out.filter((F.col("difference") != 0) & (F.col("projection") != 0))
    return out.withColumn("recommendation", F.when(F.col("difference") > 0, 1).otherwise(0).cast("int"))


def resolve_lines(current_linear: DataFrame, lines: DataFrame, min_matches: int = 10) -> DataFrame:
    """Feed lines for predicted players; with fewer than ``min_matches`` matches the
    unmatched players fall back to their predicted points."""
    players = current_linear.select("personId", "predictedPoints",
                                    F.lower(F.concat("firstName", F.lit(" "), "lastName")).alias("player_key"))
    matched = players.join(lines, "player_key").select("personId", "line", F.lit("feed").alias("source"))
    n = matched.agg(F.count(F.lit(1))).scalar()
    fallback = (players.join(lines, "player_key", "left_anti").filter(n < min_matches)
                .select("personId", F.col("predictedPoints").alias("line"), F.lit("prediction").alias("source")))
    return matched.unionByName(fallback)


def present_edges(edges: DataFrame) -> DataFrame:
    """Display form: two-decimal text (null as 0.00, half away from zero) and OVER/UNDER."""
    def fmt(c):
        return F.format_string("%.2f", F.round(F.coalesce(F.col(c), F.lit(0.0)), 2)).alias(c)
    label = F.when(F.col("recommendation") > 0, "OVER").otherwise("UNDER")
    return edges.select("player", "bookmaker", fmt("projection"), fmt("line"), fmt("difference"),
                        label.alias("label"))

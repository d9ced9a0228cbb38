"""Games of a fetched feed whose fields may change.

Each document is read as a VARIANT, so no schema has to name its fields: one that the feed
adds is stored with its value, and one that it drops is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KNOWN_FIELDS = ("id", "commence_time", "home_team", "away_team")


def parse_documents(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``payloads`` with their ``document``, and apart from them those whose body is not valid JSON."""
    parsed = payloads.withColumn("document", F.try_parse_json("body"))
    return parsed.filter(F.col("document").isNotNull()), payloads.filter(F.try_parse_json("body").isNull())


def current_events(documents: DataFrame) -> DataFrame:
    """One row per event id: the object fetched last (then the larger payloadId, then the later place), taken whole.

    A document is one event or an array of them.  ``event`` keeps every field with its value;
    ``other_fields`` names those that have no column here.  Objects without an id, and array entries that are no objects, give no row."""
    listed = F.coalesce(F.try_variant_get("document", "$", "array<variant>"), F.array("document"))
    events = documents.select("fetchedAt", "payloadId", F.posexplode(listed).alias("place", "event")).withColumn(
        "event_id", F.try_variant_get("event", "$.id", "string"))
    newest = events.filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.max_by("event", F.struct("fetchedAt", "payloadId", "place")).alias("event"))
    names = F.map_keys(F.try_variant_get("event", "$", "map<string,variant>"))
    return newest.select(
        "event_id", F.try_to_timestamp(F.try_variant_get("event", "$.commence_time", "string")).alias("commence_time"),
        *[F.try_variant_get("event", f"$.{name}", "string").alias(name) for name in ("home_team", "away_team")],
        F.array_join(F.array_sort(F.array_except(names, F.array(*map(F.lit, KNOWN_FIELDS)))), ",").alias("other_fields"), "event")

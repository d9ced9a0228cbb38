"""Declared schemas of the landed tables and the readers that apply them.

Schemas are declared, never inferred: a landed file whose columns drift fails
at read time instead of silently changing a job's types.  Parquet readers get
the schema so that only the selected columns are decoded (column pruning) and
filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, S, D, I = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType()
TS, TSN, DT = T.TimestampType(), T.TimestampNTZType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "teams": _schema(
        ("teamId", L), ("city", S), ("nickname", S), ("fullName", S), ("abbreviation", S),
        ("aliases", T.ArrayType(S, True)),
    ),
    "league_schedule": _schema(
        ("scheduleId", L), ("gameDateUtc", S), ("homeTeamName", S), ("awayTeamName", S), ("arena", S),
    ),
    "players": _schema(("personId", L), ("firstName", S), ("lastName", S), ("yearMax", S), ("position", S)),
    "player_games": _schema(
        ("personId", L), ("gameId", L), ("firstName", S), ("lastName", S), ("gameDateTimeEst", S),
        ("gameType", S), ("gameLabel", S), ("gameSubLabel", S), ("playerteamCity", S),
        ("playerteamName", S), ("opponentteamCity", S), ("opponentteamName", S), ("home", I), ("win", I),
        ("numMinutes", D), ("points", D), ("assists", D), ("reboundsTotal", D),
        ("fieldGoalsAttempted", D), ("fieldGoalsPercentage", D), ("threePointersAttempted", D),
        ("threePointersPercentage", D), ("freeThrowsAttempted", D), ("freeThrowsPercentage", D),
        ("turnovers", D), ("plusMinusPoints", D), ("recordedAt", TS),
    ),
    "team_games": _schema(
        ("gameId", L), ("teamId", L), ("teamCity", S), ("teamName", S), ("gameDate", S),
        ("eOffRating", D), ("eDefRating", D), ("eNetRating", D), ("ePace", D),
    ),
    "injury_reports": _schema(
        ("reportId", L), ("gameDate", S), ("gameTime", S), ("matchup", S), ("team", S),
        ("playerName", S), ("currentStatus", S), ("reason", S), ("reportedAt", TS),
    ),
    "odds_payloads": _schema(("payloadId", L), ("eventId", S), ("fetchedAt", TS), ("body", S)),
    "projection_ledger": _schema(
        ("Name", S), ("Team", S), ("Opp", S), ("Game_Time", S), ("Game_Date", DT),
        ("Proj_PTS", D), ("Proj_REB", D), ("Proj_AST", D), ("Total_PRA", D),
        ("XGB_PTS", D), ("XGB_REB", D), ("XGB_AST", D), ("XGB_PRA", D),
        ("Actual_PTS", D), ("Actual_REB", D), ("Actual_AST", D), ("Actual_PRA", D),
    ),
    "model_boards": _schema(
        ("model", S), ("Name", S), ("Team", S), ("Opp", S), ("Game_Date", DT), ("Game_Time", S),
        ("Proj_PTS", D), ("Proj_REB", D), ("Proj_AST", D), ("Total_PRA", D), ("createdAt", TS),
    ),
    "player_predictions": _schema(
        ("predictionId", L), ("model", S), ("personId", L), ("firstName", S), ("lastName", S),
        ("playerteamName", S), ("opponentteamName", S), ("Date", TSN), ("predictedPoints", D),
        ("MSE", D), ("confidence", D), ("createdAt", TS),
    ),
    "published_edges": _schema(
        ("edgeId", L), ("publishedAt", TS), ("Game_Date", DT), ("Name", S), ("Team", S), ("Opp", S),
        ("bookmaker", S), ("projection", D), ("line", D), ("recommendation", I),
    ),
    "scoreboard_games": _schema(
        ("scoreboardId", L), ("gameDate", S), ("homeTeamId", L), ("visitorTeamId", L), ("statusText", S),
    ),
    "scraped_pages": _schema(("pageId", L), ("url", S), ("fetchedAt", TS), ("html", S)),
    "pages": _schema(("page_id", L), ("url", S), ("html", S)),
}

# Both hold versions of ledger rows.
SCHEMAS["ledger_snapshots"] = T.StructType([*_schema(("rowId", L), ("snapshot", I), ("writtenAt", TS)),
                                            *SCHEMAS["projection_ledger"]])
SCHEMAS["ledger_changes"] = T.StructType([*_schema(("changeId", L), ("changedAt", TS)),
                                          *SCHEMAS["projection_ledger"]])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, missing_ok: bool = False) -> DataFrame:
    """Read a headed CSV with a declared schema; an absent optional file is an empty table."""
    if missing_ok and not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class Tables:
    """Lazy, memoised access to the tables of one landed folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "data_dir"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table as a file stream with its declared schema.

    A table landed as a folder of files is streamed as that folder; a table
    landed as a single file is streamed from its folder with a file-name
    filter, since a file stream source watches folders."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV folder; ``append`` adds files, each with its own header."""
    df.write.mode(mode).option("header", True).csv(path)


def union_by_name(frames: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Stack differently shaped frames by column name, null-filling missing
    columns and tagging each row with the key of its frame."""
    out = None
    for key, df in frames.items():
        tagged = df.withColumn(tag, F.lit(key))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out

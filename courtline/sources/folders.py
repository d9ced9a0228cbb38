"""Folders of landed files: scanning differently shaped tables and writing one folder per player."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Candidate names for a table's id and date columns, in order of preference.
ID_CANDIDATES = ("personId", "playerId", "teamId", "gameId")
DATE_CANDIDATES = ("gameDateTimeEst", "gameDate", "reportedAt")


def _listing(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def read_dataset(spark: SparkSession, folder: str, include=None, exclude=()) -> dict[str, DataFrame]:
    """One lazy DataFrame per Parquet table in ``folder`` (a file or a folder of
    files named ``<table>.parquet``), skipping ``exclude``."""
    out = {}
    for name in _listing(spark, folder):
        table, ext = os.path.splitext(name)
        if ext != ".parquet" or table in exclude or (include is not None and table not in include):
            continue
        out[table] = spark.read.parquet(f"{folder.rstrip('/')}/{name}")
    return out


def pick(columns, candidates) -> str | None:
    """The first candidate present among ``columns``."""
    return next((c for c in candidates if c in columns), None)


def describe_folder(spark: SparkSession, folder: str, include=None, exclude=()) -> DataFrame:
    """One row per table: name, row count, id column and date column.

    Each count is a distributed job (Parquet answers it from file footers);
    only the per-table summary rows, one per table, meet on the driver."""
    rows = []
    for table, df in read_dataset(spark, folder, include, exclude).items():
        rows.append((table, df.count(), pick(df.columns, ID_CANDIDATES), pick(df.columns, DATE_CANDIDATES)))
    return spark.createDataFrame(rows, "table string, rows bigint, id_column string, date_column string")


def player_folder(person_id: str, first: str, last: str) -> F.Column:
    """``personId_first_last`` keeping only ASCII letters, digits, '_' and '-'."""
    raw = F.concat_ws("_", F.col(person_id).cast("string"), F.col(first), F.col(last))
    return F.regexp_replace(raw, r"[^A-Za-z0-9_\-]", "")


def with_folders(log: DataFrame) -> DataFrame:
    """``log`` dealt out by player, with each row's ``folder``: the name is that of the player's latest row, as spellings vary over a career."""
    latest = F.struct("gameDate", "gameId")
    folders = log.groupBy("personId").agg(F.max_by(F.struct("firstName", "lastName"), latest).alias("named")).select(
        "personId", player_folder("personId", "named.firstName", "named.lastName").alias("folder"))
    # Hashing the few names of a partition spares a sort of its rows, and they stay where they are for the write.
    return log.repartition("personId").join(folders.hint("shuffle_hash"), "personId")


def write_per_player(log: DataFrame, path: str) -> DataFrame:
    """Write each player's rows under ``path/folder=<slug>``.

    Rows are shuffled once, by player.  A folder's name starts with the player's id, so
    every folder's rows come from one task and it holds one file; a player's career is bounded, so no
    task grows with the league.  Returns one row per player with its row count."""
    with_folders(log).write.mode("errorifexists").partitionBy("folder").parquet(path)
    written = log.sparkSession.read.parquet(path)
    return written.groupBy("personId", "folder").agg(F.count(F.lit(1)).alias("rows"))

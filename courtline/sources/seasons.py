"""Season folders whose columns differ, read as one table."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType


def season_folders(spark: SparkSession, root: str) -> list[str]:
    """Paths of the folders ``season=YEAR`` below ``root``, oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(f.getPath().toString() for f in found if f.isDirectory() and f.getPath().getName().startswith("season="))


def read_seasons(spark: SparkSession, root: str) -> DataFrame:
    """All season folders below ``root`` in one scan, with ``season`` from the folder's name.

    Columns are matched by name.  One that a season lacks is null there, and one whose type was
    widened (a 32-bit number that became a 64-bit one) has the wider type throughout.  Only one file footer of each season is
    read to learn its columns; types that no common one can hold fail here, before any row is read."""
    folders = season_folders(spark, root)
    if not folders:
        raise FileNotFoundError(f"no season folders in {root}")
    layouts = [spark.createDataFrame([], spark.read.parquet(folder).schema) for folder in folders]
    common = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), layouts).schema
    return spark.read.schema(common.add("season", IntegerType())).option("basePath", root).parquet(*folders)

"""Versioned tables in a shared folder: write a new snapshot, then switch to it.

Spark cannot safely overwrite a path it is reading, and a failed overwrite
would leave an empty table.  A snapshot store instead writes every new version
into its own folder and then records it by creating one new, never-changed
commit file in ``_commits``; commit names sort by time, and the newest names
the current release.  Nothing is ever overwritten or deleted, readers resolve
the current release once, and they see either the old or the new version,
never a mix.  A release may hold
several tables (the serving tables are published together), so either all of
them change or none do.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


class SnapshotStore:
    """Snapshots of one or more named tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- reading ------------------------------------------------------------
    def current_release(self) -> str | None:
        commits = self._Path(f"{self.root}/_commits")
        if not self._fs.exists(commits):
            return None
        names = sorted(st.getPath().getName() for st in self._fs.listStatus(commits)
                       if not st.getPath().getName().startswith("."))
        if not names:
            return None
        stream = self._fs.open(self._Path(f"{self.root}/_commits/{names[-1]}"))
        try:
            data = bytes(stream.readAllBytes()).decode("utf-8").strip()
        finally:
            stream.close()
        return data or None

    def read(self, table: str, release: str | None = None) -> DataFrame | None:
        release = release or self.current_release()
        if release is None:
            return None
        return self.spark.read.parquet(f"{self.root}/{release}/{table}")

    # -- writing ------------------------------------------------------------
    def new_release(self) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"release-{stamp}-{uuid.uuid4().hex[:8]}"

    def path(self, release: str, table: str) -> str:
        return f"{self.root}/{release}/{table}"

    def write(self, release: str, table: str, df: DataFrame) -> str:
        """Write one table of a release that is not yet current."""
        path = self.path(release, table)
        df.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, release: str) -> None:
        """Make ``release`` current by creating a new commit file (create fails rather than overwrite)."""
        import time
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        out = self._fs.create(self._Path(f"{self.root}/_commits/{name}"), False)
        out.write(bytearray(release.encode("utf-8")))
        out.close()

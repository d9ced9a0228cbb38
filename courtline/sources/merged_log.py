"""A stored game log that new and corrected rows are merged into.

Rows lie in buckets by player.  A merge reads and rewrites only the buckets that the batch
touches; a small table of each release names the folder of every bucket, so untouched
files stay as they are and are named again.  Readers follow the newest release and
see the log before a merge or after it, never a mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.cleaning import version_rank
from courtline.sources.snapshots import SnapshotStore


class MergedLog:
    """The log kept in ``store``.  A bucket is rewritten by one task: choose ``buckets`` so that each holds up to about a gigabyte."""

    def __init__(self, store: SnapshotStore, buckets: int = 32, keys: tuple[str, ...] = ("personId", "gameId")):
        self.store, self.buckets, self.keys = store, buckets, keys

    def folders(self) -> dict[int, str]:
        """Where the rows of each bucket lie now."""
        index = self.store.read("index")
        return {} if index is None else {row.bucket: row.folder for row in index.collect()}

    def _read(self, folders: list[str]) -> DataFrame | None:
        return self.store.spark.read.parquet(*sorted(folders)) if folders else None

    def read(self) -> DataFrame | None:
        """The whole log, or None before the first merge."""
        rows = self._read([*self.folders().values()])
        return None if rows is None else rows.drop("change")

    def merge(self, batch: DataFrame, afresh: bool = False) -> DataFrame:
        """Merge ``batch`` and return the whole log with ``change``: 'added', 'replaced' or 'kept'.

        Of all rows of a key the best version stays (latest load first), and the stored one where both are
        the same.  So merging a batch again changes nothing.  With ``afresh`` the log is started anew from the batch."""
        own = F.pmod(F.xxhash64(self.keys[0]), F.lit(self.buckets)).cast("int")
        held = {} if afresh else self.folders()
        touched = {row[0] for row in batch.select(own).distinct().collect()}
        columns, both = batch.columns, batch.withColumn("_new", F.lit(1))
        stored = self._read([folder for bucket, folder in held.items() if bucket in touched])
        if stored is not None:
            both = both.unionByName(stored.select(*columns).withColumn("_new", F.lit(0)))
        both = both.withColumn("bucket", own).repartition("bucket")
        of_key = Window.partitionBy("bucket", *self.keys)
        ranked = both.withColumns({"_place": F.row_number().over(of_key.orderBy(version_rank(batch), "_new")), "_known": F.min("_new").over(of_key) == 0})
        change = F.when(~F.col("_known"), "added").when(F.col("_new") == 1, "replaced").otherwise("kept")
        release = self.store.new_release()
        path = self.store.path(release, "rows")
        ranked.filter("_place = 1").select(*columns, change.alias("change"), "bucket").write.partitionBy("bucket").parquet(path)

        written = {bucket: f"{path}/bucket={bucket}" for bucket in touched}
        rest = {bucket: folder for bucket, folder in held.items() if bucket not in touched}
        index = [(bucket, folder) for bucket, folder in sorted((rest | written).items())]
        self.store.write(release, "index", self.store.spark.createDataFrame(index, "bucket int, folder string").coalesce(1))
        self.store.commit(release)
        parts = [rows for rows in (self._read([*written.values()]), self._read([*rest.values()])) if rows is not None]
        if len(parts) == 2 or (parts and not written):
            parts[-1] = parts[-1].withColumn("change", F.lit("kept"))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]) if parts else batch.withColumn("change", F.lit("kept"))

"""Jobs that keep state: ledger snapshots, serving releases, streams and the
resumable nightly run."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from courtline.plans import jobs
from courtline.session import shared_dir
from courtline.sources.snapshots import SnapshotStore


def _root(spark, label):
    return f"{shared_dir(spark).rstrip('/')}/test-{label}-{uuid.uuid4().hex[:8]}"


@pytest.mark.parametrize("stream,batch", [("stream_box_scores", "latest_box_scores"),
                                          ("stream_odds_props", "pivot_props")])
def test_stream_equals_batch_and_restarts_without_duplicates(spark, data_root, stream, batch):
    folder = f"{data_root}/odd"
    first = spark_rows(getattr(jobs, stream)(spark, folder))
    again = spark_rows(getattr(jobs, stream)(spark, folder))
    want = spark_rows(getattr(jobs, batch)(spark, folder))
    assert diff(first, want) is None
    assert diff(again, want) is None


def test_clean_log_is_written_once_with_its_quality_counts(spark, data_root):
    from courtline.plans.store import stored_metrics
    from courtline.sources.tables import Tables
    folder = f"{data_root}/odd"
    t = Tables(spark, folder)
    first = jobs.clean_log_table(t)
    path = first.inputFiles()[0].rsplit("/", 1)[0]
    again = jobs.clean_log_table(Tables(spark, folder))
    assert again.inputFiles() == first.inputFiles()
    metrics = stored_metrics(spark, path)
    report = {r["measure"]: r["n"] for r in jobs.coverage_report(spark, folder).collect()}
    assert metrics["clean_rows"] == report["clean_rows"] == first.count()
    assert metrics["null_team"] == report["null_team"]
    dropped = {"dropped_by_date": "bad_date", "dropped_by_type": "excluded_type", "dropped_as_repeats": "superseded", "raw_rows": "raw_rows"}
    assert {name: metrics[name] for name in dropped} == {name: report[measure] for name, measure in dropped.items()}


def test_merged_log_equals_a_rebuild_and_leaves_other_files_alone(spark, data_root):
    from courtline.operators.cleaning import dated_games, latest_rows
    from courtline.sources.merged_log import MergedLog
    from courtline.sources.tables import read_table
    games = dated_games(read_table(spark, f"{data_root}/odd", "player_games"))
    log = MergedLog(SnapshotStore(spark, _root(spark, "merged")), buckets=16)
    late = F.col("recordedAt") >= "2026-01-15"
    some = games.filter(late & (F.col("personId") % 5 == 0))
    first = log.merge(games.filter(~late))
    assert {r.change for r in first.select("change").distinct().collect()} == {"added"}
    before, known = log.folders(), {(r.personId, r.gameId) for r in first.collect()}
    changes = {(r.personId, r.gameId): r.change for r in log.merge(some).collect()}
    after = log.folders()
    whole = latest_rows(games.filter(~late).unionByName(some))
    assert diff(spark_rows(log.read()), spark_rows(whole)) is None
    new = {(r.personId, r.gameId) for r in some.collect()}
    assert changes == {key: ("replaced" if key in known else "added") if key in new else "kept" for key in known | new}
    assert 0 < sum(before[b] != after[b] for b in before) < len(before)
    assert {r.change for r in log.merge(some).collect()} == {"kept"}
    assert diff(spark_rows(log.read()), spark_rows(whole)) is None
    log.merge(some.limit(0))
    assert diff(spark_rows(log.read()), spark_rows(whole)) is None

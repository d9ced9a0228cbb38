"""What happened on other days says nothing about tonight.  All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F
from courtline.operators import markets, reports, slate
from courtline.plans import jobs

TONIGHT = dt.date(2026, 3, 9)


def test_only_the_days_own_report_rules_a_player_out(spark):
    board = spark.createDataFrame([("Ann Old", TONIGHT), ("Bea New", TONIGHT), ("Cy Fit", TONIGHT)], "Name string, Game_Date date")
    report = spark.createDataFrame([("Old, Ann", "Out", "03/01/2026"), ("New, Bea", "Out", "03/09/2026"), ("Fit, Cy", "Probable", "03/09/2026")],
                                   "playerName string, currentStatus string, gameDate string")
    assert {r.Name for r in slate.drop_ruled_out_that_day(board, report).collect()} == {"Ann Old", "Cy Fit"}


def test_only_events_of_the_day_count_in_eastern_time(spark):
    bodies = [(1, '{"commence_time": "2026-03-10T00:30:00Z"}'), (2, '{"commence_time": "2026-03-09T01:00:00Z"}'), (3, "broken"), (4, "{}")]
    found = markets.payloads_of_day(spark.createDataFrame(bodies, "payloadId long, body string"), F.lit(TONIGHT))
    assert [r.payloadId for r in found.collect()] == [1]


def test_an_older_run_never_replaces_a_newer_row(spark):
    schema, at = "model string, personId long, points double, createdAt timestamp", dt.datetime
    stored = spark.createDataFrame([("linear", 1, 10.0, at(2026, 3, 8)), ("linear", 2, 11.0, at(2026, 3, 1)), ("linear", 3, 12.0, at(2026, 3, 1))], schema)
    run = spark.createDataFrame([("linear", 1, 20.0, at(2026, 3, 2)), ("linear", 2, 21.0, at(2026, 3, 2)), ("linear", 4, 22.0, at(2026, 3, 2))], schema)
    merged = reports.upsert(stored, run, ["model", "personId"])
    assert merged.columns == stored.columns
    assert {r.personId: r.points for r in merged.collect()} == {1: 10.0, 2: 21.0, 3: 12.0, 4: 22.0}


def test_boards_sort_by_value_with_nulls_as_zero(spark):
    rows = [("lstm", "b", TONIGHT, 3.0), ("lstm", "a", TONIGHT, None), ("xgb", "c", TONIGHT, 9.0), ("lstm", "old", dt.date(2026, 3, 1), 50.0)]
    boards = spark.createDataFrame(rows, "model string, Name string, Game_Date date, Proj_PTS double").withColumns(
        {"Total_PRA": F.col("Proj_PTS"), "createdAt": F.current_timestamp()})
    assert [(r["rank"], r.Name) for r in sorted(reports.sort_board(boards).collect())] == [(1, "c"), (2, "b"), (3, "a")]


def test_trained_predictions_enter_the_stored_ones_and_are_blended(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = {r.personId: r for r in jobs.train_player_predictions(spark, folder, n_trees=5).collect()}
    old = {r.personId: r.predictedPoints for r in jobs.blend_predictions(spark, folder).collect()}
    assert any(r.trained for r in rows.values()) and old.keys() <= rows.keys()
    for player, row in rows.items():
        low, high = sorted((row.linear_points, row.forest_points))
        assert low - 0.01 <= row.predictedPoints <= high + 0.01 and (row.trained or row.predictedPoints == old[player])
    again = {r.personId: r.predictedPoints for r in jobs.train_player_predictions(spark, folder, n_trees=5).collect()}
    assert again == {player: row.predictedPoints for player, row in rows.items()}

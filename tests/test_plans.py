"""Physical plans: relational jobs stay on the JVM, per-player windows share one
exchange by player, and filters and column pruning reach the scan."""

import re

import pytest

from courtline.plans import jobs

RELATIONAL = ["lag_features", "rolling_means", "training_sequences", "latest_sequence", "opponent_form",
              "player_roles", "eligible_players", "latest_team", "chronological_split", "team_ratings",
              "pivot_props", "line_edges", "daily_error_report", "backfill_actuals", "blend_predictions",
              "dedupe_board", "next_game_vector", "matchup_features", "slate_roster"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RELATIONAL)
def test_relational_jobs_run_no_python(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", ["lag_features", "rolling_means", "training_sequences", "chronological_split"])
def test_per_player_windows_share_one_exchange(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^,]+)", plan)
    assert len(exchanges) == 1 and exchanges[0].startswith("personId"), exchanges


def test_top_rows_per_opponent_are_limited_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.opponent_form(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_last_games_of_players_are_picked_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.eligible_players(spark, f"{data_root}/sf0.001"))
    assert re.search(r"WindowGroupLimit \[personId.*Partial", plan)


def test_pairs_of_teammates_are_made_where_they_are_added_up(spark, data_root):
    plan = _plan(jobs.teammate_absence_effect(spark, f"{data_root}/sf0.001"))
    exchanges = re.findall(r"Exchange hashpartitioning\((.+)", plan)
    assert exchanges and not any("mateId" in keys for keys in exchanges) and "Join" not in plan


def test_rows_are_dealt_out_once_for_the_players_folders(spark, data_root):
    from courtline.sources.folders import with_folders
    rows = with_folders(jobs.build_clean_game_log(spark, f"{data_root}/sf0.001"))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^,]+)", _plan(rows))
    assert len(exchanges) == 2 and all(key.startswith("personId") for key in exchanges)  # the rows and the players' names


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(jobs.close_projections(spark, f"{data_root}/sf0.001"))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "IsNotNull(Actual_PTS)" in scan
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "XGB_PTS" not in read_schema and "Total_PRA" not in read_schema


def test_running_offsets_equal_a_global_running_sum(spark):
    from courtline.operators.features import running_offsets
    rows = [(k * 7 + (k % 3), (k * 13) % 5 + 1) for k in range(300)]
    counts = spark.createDataFrame(rows, "personId long, _c long")
    got = {r["personId"]: r["_off"] for r in running_offsets(counts, "personId", "_c", buckets=16).collect()}
    running, want = 0, {}
    for key, c in sorted(rows):
        want[key] = running
        running += c
    assert got == want


def test_key_ranges_stay_even_beside_an_outlying_key(spark):
    from courtline.operators.features import key_ranges, running_offsets
    keys = [*range(1000), 10**15]
    counts = spark.createDataFrame([(k, 1) for k in keys], "personId long, _c long")
    sizes = [r["count"] for r in key_ranges(counts, "personId", 10).groupBy("_b").count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 110
    assert {r["personId"]: r["_off"] for r in running_offsets(counts, "personId", "_c", 10).collect()} == {k: n for n, k in enumerate(keys)}

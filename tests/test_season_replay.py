"""Over/under calls, the month-by-month replay, fetched pages and stored player histories."""

import datetime as dt
import math
import os
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from courtline.operators import features as FT
from courtline.operators import markets as M
from courtline.plans import jobs
from courtline.session import shared_dir
from courtline.sources import scraped


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_holdout_draws_labels_in_proportion_and_alike_each_time(spark):
    rows = [(player, game, int(game % 7 < player)) for player in range(8) for game in range(10 + 3 * player)]
    table = spark.createDataFrame(rows, "personId long, gameId long, label int")
    draw = lambda t: {(r.personId, r.gameId): r.is_test for r in FT.stratified_holdout(t).collect()}
    first, again = draw(table), draw(table.repartition(5, "gameId"))
    assert first == again and len(first) == len(rows)
    for player in range(8):
        labels = [label for p, _, label in rows if p == player]
        tested = [label for p, g, label in rows if p == player and first[p, g]]
        assert len(tested) == math.ceil(len(labels) / 5)
        assert abs(sum(tested) - len(tested) * sum(labels) / len(labels)) <= 0.5


def test_calls_replace_stored_ones_of_the_same_player_and_line(spark, folder):
    first = {(r.personId, r.line): r for r in jobs.refresh_over_under_calls(spark, folder).collect()}
    assert first
    store = jobs.snapshot_store(spark, folder, "over_under_calls")
    moved = store.read("calls").withColumn("line", F.col("line") + 100)  # calls on lines that are no longer offered
    release = store.new_release()
    store.write(release, "calls", moved.unionByName(store.read("calls").withColumn("confidence", F.lit(-1.0))))
    store.commit(release)
    second = {(r.personId, r.line): r for r in jobs.refresh_over_under_calls(spark, folder).collect()}
    stored = [(r.personId, r.line, r.confidence) for r in store.read("calls").collect()]
    assert second == first
    assert Counter((p, line) for p, line, _ in stored) == Counter([*first, *((p, line + 100) for p, line in first)])
    assert all(confidence >= 0.5 for _, _, confidence in stored)

    played = defaultdict(list)
    for row in jobs.lag_features(spark, folder).collect():
        played[row.personId].append(row.target)
    for row in first.values():
        assert row.games == len(played[row.personId]) >= 10 and row.test_games == math.ceil(row.games / 5)
        assert row.overs == sum(points > row.line for points in played[row.personId])
        assert row.over_prob + row.under_prob == pytest.approx(1) and row.confidence == max(row.over_prob, row.under_prob)
        assert row.prediction == ("OVER" if row.over_prob > row.under_prob else "UNDER") and 0 <= row.test_accuracy <= 1


def test_replay_of_past_months_does_not_see_later_games(spark, folder):
    before = {(r.month, r.target): r for r in jobs.walk_forward_backtest(spark, folder).collect()}
    samples = FT.training_sequences(jobs.clean_log_table(jobs.Tables(spark, folder)), keep_date=True).collect()
    for (month, target), row in before.items():
        own = [s for s in samples if s.gameDate.replace(day=1) == month]
        at, result = {"pts": (0, "y_pts"), "reb": (1, "y_reb"), "ast": (2, "y_ast")}[target]
        assert row.samples == len(own)
        assert row.baseline_mse == pytest.approx(sum((s[result] - sum(step[at] for step in s.seq) / 10) ** 2 for s in own) / len(own))

    changed = f"{shared_dir(spark).rstrip('/')}/changed-{uuid.uuid4().hex[:8]}"
    late = F.col("gameDateTimeEst") >= "2026-02"
    games = spark.read.parquet(f"{folder}/player_games.parquet")
    games.withColumn("points", F.when(late, F.col("points") * 3 + 1).otherwise(F.col("points"))).write.parquet(f"{changed}/player_games.parquet")
    ratings = spark.read.parquet(f"{folder}/team_games.parquet")
    ratings.withColumn("eDefRating", F.when(F.col("gameDate") >= "2026-02", 0.0).otherwise(F.col("eDefRating"))).write.parquet(f"{changed}/team_games.parquet")
    after = {(r.month, r.target): r for r in jobs.walk_forward_backtest(spark, changed).collect()}
    assert after.keys() == before.keys()
    for (month, target), row in before.items():
        alike = after[month, target].model_mse == pytest.approx(row.model_mse, rel=1e-9)
        assert alike == (month < dt.date(2026, 2, 1)) or target != "pts"
        assert alike or month >= dt.date(2026, 2, 1)


INDEX = ('<table id="players"><tbody><tr><th><a href="/players/a/{slug}.html">{name}</a></th><td data-stat="year_max">{year}</td></tr>'
         '<tr><th>No Link</th><td data-stat="year_max">2026</td></tr></tbody></table>')
HEADS = "".join(f"<th>{h}</th>" for h in ("Rk", "Date", "Result", "", "Opp", "MP", "PTS", "TRB", "AST", "FG"))


def season_page(*rows):
    body = "".join("<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows)
    return f"<table><tr><th>G</th></tr><tr><td>1</td></tr></table><table><tr>{HEADS}</tr>{body}<tr>{HEADS}</tr></table>"


def test_season_log_of_fetched_pages(spark):
    site, day = "https://stats.example/players/a", dt.datetime(2026, 3, 1)  # pages made up for the test
    played = ("1", "2026-01-02", "W (+4)", "@", "BRW", "31:30", "20", "5", "7", "8")
    pages = [
        (1, f"{site}/?page=1", day, INDEX.format(slug="onean01", name="Ann One", year="2026")),
        (2, f"{site}/?page=2", day, INDEX.format(slug="twobo01", name="Bo Two", year="2019")),
        (3, f"{site}/onean01/gamelog/2026", day, season_page(("1", "2026-01-02", "L", "", "OLD", "1:00", "1", "1", "1", "1"))),
        (5, f"{site}/onean01/gamelog/2026", day, season_page(
            played, ("2", "2026-01-04", "L (-4)", "", "RED", "12:06:00", "", "x", "0", "1"), ("3", "2026-01-05", "", "", "RED", "Did Not Play", *["Did Not Play"] * 4),
            ("", "2026-01-06", "W", "", "RED", "10:00", "1", "1", "1", "1"), ("5", "", "W", "", "RED", "10:00", "1", "1", "1", "1"))),
        (4, f"{site}/onean01/gamelog/2026", day, "<p>later id wins</p>"),
        (6, f"{site}/onean01/gamelog/2023", day, season_page(played)), (7, f"{site}/twobo01/gamelog/2026", day, season_page(played)),
        (8, f"{site}/onean01/gamelog/2025", day, "no table"), (9, f"{site}/onean01/gamelog/2024", day, None)]
    found = scraped.season_log(spark.createDataFrame(pages, "pageId long, url string, fetchedAt timestamp, html string")).orderBy("game_date").collect()
    assert [tuple(row) for row in found] == [
        ("onean01", "Ann One", 2026, dt.date(2026, 1, 2), "BRW", 0, 1, 31.5, 20.0, 5.0, 7.0),
        ("onean01", "Ann One", 2026, dt.date(2026, 1, 4), "RED", 1, 0, 12.1, None, None, 0.0)]


def test_active_players_keep_their_rows_in_all_tables(spark, folder):
    shown = jobs.active_player_history(spark, folder)
    store, ids = jobs.snapshot_store(spark, folder, "active_players"), {r.personId for r in shown.select("personId").distinct().collect()}
    for name in ("players", "player_predictions"):
        landed = [r.personId for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
        assert Counter(r.personId for r in store.read(name).collect()) == Counter(p for p in landed if p in ids)
    with pytest.raises(ValueError, match="no active player"):
        jobs.active_player_history(spark, folder, season_start="2030-10-01")


def test_only_invalid_json_is_set_aside(spark):
    bodies = ['{"id": "a"}', '{"home_team": "no id"}', "{}", "{broken", "", None]
    table = spark.createDataFrame([(n, str(n), None, body) for n, body in enumerate(bodies)], "payloadId long, eventId string, fetchedAt timestamp, body string")
    assert sorted(r.payloadId for r in M.parse_payloads(table)[1].collect()) == [3, 4, 5]

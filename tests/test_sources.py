"""Readers and writers of landed files."""

import datetime as dt
import json
import uuid
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from courtline.functions.columns import event_time
from courtline.session import new_work_dir, shared_dir
from courtline.sources.events import current_events, parse_documents
from courtline.sources.growing_csv import append_rows, read_rows
from courtline.sources.seasons import read_seasons
from courtline.sources.tables import SCHEMAS, read_csv_table, union_by_name, write_csv


def test_csv_round_trip_and_missing_optional_file(spark):
    path = f"{shared_dir(spark).rstrip('/')}/csv-{uuid.uuid4().hex[:8]}"
    schema = SCHEMAS["odds_payloads"]
    df = spark.createDataFrame([(1, "e1", dt.datetime(2026, 3, 9, 1, 0), "{}"), (2, "e2", None, None)], schema)
    write_csv(df, path)
    back = read_csv_table(spark, path, schema)
    assert sorted(back.collect()) == sorted(df.collect())
    assert read_csv_table(spark, path + "-absent", schema, missing_ok=True).count() == 0


def test_event_time_reads_mixed_layouts(spark):
    rows = [("2026-03-09 19:30:00",), ("2026-03-09T19:30:00-05:00",), ("03/09/2026 19:30",), ("2026-03-09",),
            ("TBD",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(event_time("t")).collect()]
    assert got == [dt.datetime(2026, 3, 9, 19, 30), dt.datetime(2026, 3, 10, 0, 30), dt.datetime(2026, 3, 9, 19, 30),
                   dt.datetime(2026, 3, 9), None, None]


def test_union_by_name_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, 2.0)], "x int, y double")
    b = spark.createDataFrame([(3, "z")], "x int, w string")
    out = union_by_name({"s1": a, "s2": b}).orderBy("x").collect()
    assert [(r["x"], r["y"], r["w"], r["source"]) for r in out] == [(1, 2.0, None, "s1"), (3, None, "z", "s2")]


def test_events_keep_unknown_fields_and_survive_broken_documents(spark):
    # Made-up feed documents: an array, a newer copy that lost a field, an id given as a number, and broken JSON.
    first = [{"id": "a", "home_team": "H", "away_team": "A", "commence_time": "2026-03-09T23:00:00Z", "arena": "Dome"},
             {"id": "a", "home_team": " H2 ", "referee": None, "bookmakers": []}, {"home_team": "no id"}, 7, None]
    bodies = [json.dumps(first), json.dumps({"id": "b", "away_team": "old", "commence_time": "soon"}), json.dumps({"id": "b", "home_team": "new"}),
              json.dumps({"id": 12, "Ünseen": {"x": [1]}, "Zone": 1}), "{broken", "", None, "[]", "null"]
    payloads = spark.createDataFrame([(n, dt.datetime(2026, 3, 1), body) for n, body in enumerate(bodies)], "payloadId long, fetchedAt timestamp, body string")
    documents, broken = parse_documents(payloads)
    assert sorted(r["payloadId"] for r in broken.collect()) == [4, 5, 6]
    events = current_events(documents).withColumn("event", F.to_json("event"))
    got = {r["event_id"]: r for r in events.collect()}
    assert sorted(got) == ["12", "a", "b"]
    assert (got["a"]["home_team"], got["a"]["away_team"], got["a"]["commence_time"], got["a"]["other_fields"]) == (" H2 ", None, None, "bookmakers,referee")
    assert (got["b"]["home_team"], got["b"]["away_team"], got["b"]["other_fields"]) == ("new", None, "")
    assert got["12"]["other_fields"] == "Zone,Ünseen" and json.loads(got["12"]["event"])["Ünseen"] == {"x": [1]}


def test_seasons_with_added_and_widened_columns_are_one_table(spark):
    root = new_work_dir(spark, "seasons")
    for year, schema, row in ((2022, "id long, home int", (1, 1)), (2023, "home long, id long, steals double", (1 << 40, 2, 3.5)),
                              (2024, "id long, home int, `new column` string", (3, 0, "x"))):
        spark.createDataFrame([row, row], schema).write.parquet(f"{root}/season={year}")
    table = read_seasons(spark, root)
    assert dict(table.dtypes) == {"id": "bigint", "home": "bigint", "steals": "double", "new column": "string", "season": "int"}
    got = sorted(table.distinct().select("season", "id", "home", "steals", "new column").collect())
    assert [tuple(r) for r in got] == [(2022, 1, 1, None, None), (2023, 2, 1 << 40, 3.5, None), (2024, 3, 0, None, "x")] and table.count() == 6


def test_csv_grows_by_new_rows_and_gives_back_every_value(spark):
    # Made-up texts that CSV files tend to spoil.
    texts = ["a,b", 'say "hi"', '"', "back\\slash", "\\n", "\\N", "\\\\N", "two\nlines\r\n", " outer blanks ", "Žółć é", "", None, "\\", "#x", "\t"]
    schema = "name string, line double, price int, at timestamp"
    rows = spark.createDataFrame([(t, 0.1 + 0.2, -110, dt.datetime(2026, 3, 8, 7, 30, 0, 123456)) for t in texts] + [("nulls", None, None, None)], schema)
    folder = new_work_dir(spark, "csv")
    for _ in range(2):
        append_rows(rows, folder)
    stored, misfits = read_rows(spark, folder, rows.schema)
    assert Counter(stored.collect()) == Counter(rows.collect()) and misfits.count() == 0
    changed = spark.createDataFrame([("nulls", 1.5, None, None)], schema)
    append_rows(changed, folder)
    # Lines that someone added by hand: too few columns, too many, and a price that is no number.
    spark.createDataFrame([('"x","1.0"',), ('"x","1.0","2","\\N","more"',), ('"x","1.0","cheap","\\N"',)], "value string").coalesce(1).write.mode("append").text(folder)
    stored, misfits = read_rows(spark, folder, rows.schema)
    assert Counter(stored.collect()) == Counter(rows.collect() + changed.collect()) and misfits.count() == 3 and stored.count() == len(texts) + 2
    headers = spark.read.text(folder).filter(F.col("value") == "name,line,price,at")
    assert headers.count() == 1


def test_largest_table_rows_as_maps(spark):
    from courtline.sources.scraped import extract_game_tables
    # Made-up pages for the test: a small table, a larger game log with a repeated header, and junk.
    page = ('<table><tr><td>x</td></tr></table>'
            '<table><thead><tr><th>Date</th><th>PTS</th></tr></thead><tbody>'
            '<tr><td>2026-01-02</td><td>12</td></tr><tr><td></td><td>Date</td></tr>'
            '<tr><td>2026-01-04</td><td> 7 </td></tr></tbody></table>')
    pages = spark.createDataFrame([(1, page, 2026), (2, "no tables here", 2026), (3, None, 2025)],
                                  "page_id long, html string, season int")
    rows = extract_game_tables(pages, season_col="season").orderBy("page_id", "row").collect()
    assert [(r["page_id"], r["season"], r["row"], dict(r["cells"])) for r in rows] == [
        (1, 2026, 0, {"Date": "2026-01-02", "PTS": "12"}), (1, 2026, 1, {"Date": "2026-01-04", "PTS": "7"})]


def test_schedule_ids_become_names(spark):
    from courtline.operators.slate import name_schedule
    teams = spark.createDataFrame([(1, "Coast Trail Blazers"), (2, "River Hawks")], "teamId long, fullName string")
    games = spark.createDataFrame([(10, 1, 2), (11, 2, 99)], "gameId long, homeTeamId long, awayTeamId long")
    out = {r["gameId"]: r for r in name_schedule(games, teams).collect()}
    assert (out[10]["home_name"], out[10]["home_nickname"], out[10]["away_nickname"]) == (
        "Coast Trail Blazers", "Blazers", "Hawks")
    assert (out[11]["away_name"], out[11]["away_nickname"]) == ("Unknown", "Unknown")


def test_pages_are_parsed_a_few_at_a_time():
    from courtline.sources.scraped import _few_pages
    batch = pd.DataFrame({"html": [str(n) for n in range(120)]})
    pieces = list(_few_pages([batch, batch[:1]]))
    assert max(map(len, pieces)) <= 50 and [*pd.concat(pieces)["html"]] == [*batch["html"], "0"]


def test_clock_times_are_read_last_and_both_date_formats_count(spark):
    from courtline.sources.scraped import clean_scraped_log
    # Made-up lines of a text game log.
    raw = spark.createDataFrame([("2026-01-02", "10:30", "5"), ("Jan 3, 2026", "12:00", None), ("2026-01-04", None, None), ("Date", "MP", "PTS"),
                                 ("last-night, late", "9:00", "1")], "Date string, MP string, PTS string")
    cleaned = clean_scraped_log(raw)
    assert {(str(r.Date), r.MP, r.PTS) for r in cleaned.collect()} == {("2026-01-02", 10.5, 5.0), ("2026-01-03", 12.0, None)}
    condition = next(line for line in cleaned._jdf.queryExecution().analyzed().toString().splitlines() if "isnotnull(MP" in line)
    assert condition.index("isnotnull(PTS") < condition.index("isnotnull(MP") and "greatest" not in condition

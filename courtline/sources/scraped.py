"""Scraped sources: player index pages and text game logs.

Fetching is outside this library; these jobs start from pages and tables
already landed.  Index pages are parsed on executors with the standard
library's HTML parser (``mapInPandas``, one page per row, so a page never
leaves its task); game-log cleaning is native column expressions.
"""

from __future__ import annotations

import functools
import operator
from html.parser import HTMLParser
from pathlib import PurePosixPath
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.cleaning import still_active
from courtline.session import ship_package

# Cell texts that mark a game the player did not play.
DID_NOT_PLAY = ("Did Not Play", "Did Not Dress", "Inactive", "Not With Team", "Did Not Play/Out")
# Box-score columns read as numbers when present; MP is a clock time.
NUMERIC_COLUMNS = ("PTS", "MP", "FG", "FGA", "3P", "3PA", "2P", "2PA", "FT", "FTA", "ORB", "DRB", "TRB", "AST",
                   "STL", "BLK", "TOV", "PF")
# A row whose key stats are all missing is not a game.
KEY_STATS = ("MP", "PTS", "FG", "FGA", "AST", "TRB")


class _PlayerIndexParser(HTMLParser):
    """Rows of ``table#players > tbody > tr``: the player link and the last season."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows = []
        self._tables = 0
        self._players_level = None
        self._tbody = False
        self._row = None
        self._in_th = False
        self._link = None
        self._year = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "table":
            self._tables += 1
            if a.get("id") == "players" and self._players_level is None:
                self._players_level = self._tables
        inside = self._players_level is not None and self._tables == self._players_level
        if tag == "tbody" and inside:
            self._tbody = True
        elif tag == "tr" and inside and self._tbody:
            self._row = {"classes": (a.get("class") or "").split(), "has_th": False, "th_link": None,
                         "any_link": None}
        elif self._row is not None:
            if tag == "th":
                self._in_th = True
                self._row["has_th"] = True
            elif tag == "a":
                self._link = {"href": a.get("href") or "", "text": [], "in_th": self._in_th}
            elif tag == "td" and a.get("data-stat") == "year_max":
                self._year = []

    def handle_endtag(self, tag):
        if tag == "table":
            if self._players_level == self._tables:
                self._players_level = None
                self._tbody = False
            self._tables -= 1
        elif tag == "tbody":
            self._tbody = False
        elif self._row is not None:
            if tag == "th":
                self._in_th = False
            elif tag == "a" and self._link is not None:
                link = self._link
                self._link = None
                if link["in_th"] and self._row["th_link"] is None:
                    self._row["th_link"] = link
                if self._row["any_link"] is None:
                    self._row["any_link"] = link
            elif tag == "td" and self._year is not None:
                self._row["year_max"] = "".join(s.strip() for s in self._year)
                self._year = None
            elif tag == "tr":
                self._finish(self._row)
                self._row = None

    def handle_data(self, data):
        if self._link is not None:
            self._link["text"].append(data)
        if self._year is not None:
            self._year.append(data)

    def _finish(self, row):
        if "thead" in row["classes"]:
            return
        link = row["th_link"] if row["has_th"] else row["any_link"]
        if link is None:
            return
        slug = PurePosixPath(urlsplit(link["href"]).path).name.removesuffix(".html")
        name = "".join(s.strip() for s in link["text"])
        self.rows.append((name, slug, row.get("year_max", "")))


def parse_player_index(html: str) -> list[tuple[str, str, str]]:
    """``(name, slug, year_max)`` for each player row of one index page."""
    parser = _PlayerIndexParser()
    parser.feed(html or "")
    parser.close()
    return parser.rows


def _few_pages(batches, pages: int = 50):
    """The same pages in small pieces, so that a worker never holds the parsed rows of a whole batch."""
    for pdf in batches:
        for at in range(0, len(pdf), pages):
            yield pdf.iloc[at:at + pages]


def extract_player_index(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per player listed on each index page: name, slug and last season text."""
    ship_package(pages.sparkSession)

    def parse(batches):
        for pdf in _few_pages(batches):
            out = [(pid, *row) for pid, html in zip(pdf[id_col], pdf[html_col]) for row in parse_player_index(html)]
            yield pd.DataFrame(out, columns=[id_col, "name", "slug", "year_max"])

    return pages.select(id_col, html_col).mapInPandas(parse, f"{id_col} long, name string, slug string, "
                                                              "year_max string")


def clock_minutes(text: F.Column) -> F.Column:
    """Minutes from ``MM:SS`` (a third ``:xx`` part is ignored) or a plain number; otherwise null."""
    t = F.trim(text)
    parts = F.split(t, ":")
    clock = parts[0].try_cast("int") + parts[1].try_cast("int") / 60.0
    return (F.when(t.isNull() | (t == ""), None)
            .when(t.contains(":"), F.when(F.size(parts).isin(2, 3), clock))
            .otherwise(t.try_cast("double")))


def clean_scraped_log(raw: DataFrame, venue_col: str = "Unnamed: 5") -> DataFrame:
    """Clean a scraped text game log.

    Did-not-play markers become null, rows without a valid ``Date`` (repeated
    headers among them) are dropped, present box-score columns become numbers
    (``MP`` from a clock time), rows with every key stat missing are dropped,
    an unreadable ``SEASON_END`` becomes 0, ``is_home`` is 1 unless the venue
    cell is ``@`` (a missing cell counts as home) and ``result_win`` is 1 for a
    result starting with ``W``."""
    df = raw
    for c in df.columns:
        if dict(df.dtypes)[c] == "string":
            df = df.withColumn(c, F.when(~F.col(c).isin(*DID_NOT_PLAY), F.col(c)))
    # A text that does not fit a format costs far more than one that does, so only likely ones are tried.
    df = df.withColumn("Date", F.coalesce(F.when(F.contains("Date", F.lit("-")), F.try_to_date("Date", "yyyy-MM-dd")),
                                          F.when(F.contains("Date", F.lit(",")), F.try_to_date("Date", "MMM d, yyyy")))).filter(
        F.col("Date").isNotNull())
    for c in NUMERIC_COLUMNS:
        if c in df.columns:
            df = df.withColumn(c, clock_minutes(F.col(c)) if c == "MP" else F.col(c).try_cast("double"))
    keys = sorted((c for c in KEY_STATS if c in df.columns), key=lambda c: c == "MP")  # the clock time, slow to read, only if all others are missing
    if keys:
        df = df.filter(functools.reduce(operator.or_, [F.col(c).isNotNull() for c in keys]))
    if "SEASON_END" in df.columns:
        df = df.withColumn("SEASON_END", F.coalesce(F.col("SEASON_END").try_cast("int"), F.lit(0)))
    if venue_col in df.columns:
        df = df.withColumn("is_home", (~F.col(venue_col).eqNullSafe(F.lit("@"))).cast("double"))
    if "Result" in df.columns:
        df = df.withColumn("result_win", F.col("Result").startswith("W").cast("double"))
    return df


class _TablesParser(HTMLParser):
    """Every ``<table>`` of a page as a list of rows of cell texts, with the header row's texts.

    The header is the first row of ``<thead>``, else a first row of ``<th>`` cells only."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables = []
        self._stack = []
        self._row = None
        self._cell = None
        self._in_thead = False
        self._heads_only = False

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._stack.append({"header": None, "rows": []})
        elif not self._stack:
            return
        elif tag == "thead":
            self._in_thead = True
        elif tag == "tr":
            self._row = []
            self._heads_only = True
        elif tag in ("td", "th") and self._row is not None:
            self._cell = []
            self._heads_only &= tag == "th"

    def handle_endtag(self, tag):
        if not self._stack:
            return
        table = self._stack[-1]
        if tag in ("td", "th") and self._cell is not None and self._row is not None:
            self._row.append(" ".join("".join(self._cell).split()))
            self._cell = None
        elif tag == "tr" and self._row is not None:
            first = not table["rows"] and self._heads_only and self._row
            if table["header"] is None and (self._in_thead or first):
                table["header"] = self._row
            elif self._row:
                table["rows"].append(self._row)
            self._row = None
        elif tag == "thead":
            self._in_thead = False
        elif tag == "table":
            self.tables.append(self._stack.pop())

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)


def largest_table(html: str):
    """Header and body rows of the page's table with the most rows, dropping rows
    whose first cell is empty (repeated headers and spacers); None when the page
    has no table or cannot be parsed."""
    parser = _TablesParser()
    try:
        parser.feed(html or "")
        parser.close()
    except Exception:  # a page the parser cannot read is skipped, as a failed fetch would be
        return None
    if not parser.tables:
        return None
    best = max(parser.tables, key=lambda t: len(t["rows"]))
    rows = [r for r in best["rows"] if r and r[0].strip()]
    width = max([len(best["header"] or [])] + [len(r) for r in rows]) if rows else 0
    header = list(best["header"] or [])
    header += [f"col_{i}" for i in range(len(header), width)]
    return header, rows


def extract_game_tables(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                        season_col: str | None = None) -> DataFrame:
    """One row per body row of each page's largest table, as a ``map<string,string>``
    from header to cell text, tagged with the page (and its season, when given)."""
    ship_package(pages.sparkSession)
    keep = [id_col] + ([season_col] if season_col else [])

    def parse(batches):
        for pdf in _few_pages(batches):
            out = []
            for rec in pdf.to_dict("records"):
                found = largest_table(rec[html_col])
                if found is None:
                    continue
                header, rows = found
                for i, row in enumerate(rows):
                    out.append({**{k: rec[k] for k in keep}, "row": i, "cells": dict(zip(header, row))})
            yield pd.DataFrame(out, columns=[*keep, "row", "cells"])

    types = dict(pages.dtypes)
    schema = ", ".join(f"{k} {types[k]}" for k in keep) + ", row int, cells map<string,string>"
    return pages.select(*keep, html_col).mapInPandas(parse, schema)


def newest_pages(pages: DataFrame) -> DataFrame:
    """Of each ``url`` the copy fetched last, then the one with the larger ``pageId``."""
    kept = pages.groupBy("url").agg(F.max(F.struct("fetchedAt", "pageId")).alias("last")).select("last.pageId")
    return pages.join(kept, "pageId", "left_semi")


SEASON_PAGE = r"/([^/]+)/gamelog/(\d{4})$"


def season_log(pages: DataFrame, first_season: int = 2024, last_season: int = 2026) -> DataFrame:
    """One clean, typed game log from the newest copies of fetched index and season pages.

    Players active by their index entry keep their games of the seasons asked for.  Columns are found by their heading, so
    pages may order them differently.  Rows without a valid date or with no key stat at all (games
    not played, repeated headers) are dropped.  A player listed on several index pages is taken
    from the one with the largest ``pageId``.
    """
    newest = newest_pages(pages)
    is_season = F.col("url").rlike(SEASON_PAGE)
    listed = extract_player_index(newest.filter(~is_season), "pageId").groupBy("slug").agg(
        F.max_by(F.struct("name", "year_max"), F.struct("pageId", "year_max", "name")).alias("p"))
    players = listed.filter(still_active(F.col("p.year_max"), last_season)).select("slug", F.col("p.name").alias("player"))

    season = F.regexp_extract("url", SEASON_PAGE, 2)
    asked = newest.filter(is_season).filter(season.cast("int").between(first_season, last_season))
    raw = extract_game_tables(asked, "url").select("url", "cells")

    def text(heading: str) -> F.Column:
        cell = F.trim(F.try_element_at("cells", F.lit(heading)))
        return F.when(~cell.isin("", *DID_NOT_PLAY), cell)

    def number(heading: str) -> F.Column:
        return F.nullif(text(heading).try_cast("double"), F.lit(float("nan")))

    date = F.coalesce(F.try_to_date(text("Date"), "yyyy-MM-dd"), F.try_to_date(text("Date"), "MMM d, yyyy"))
    games = raw.select(
        F.regexp_extract("url", SEASON_PAGE, 1).alias("slug"), season.cast("int").alias("season"), date.alias("game_date"),
        text("Opp").alias("opp"), F.when(text("") == "@", 0).otherwise(1).alias("is_home"),
        text("Result").startswith("W").cast("int").alias("win"), clock_minutes(text("MP")).alias("minutes"),
        number("PTS").alias("points"), number("TRB").alias("rebounds"), number("AST").alias("assists"),
        F.coalesce(number("FG"), number("FGA")).alias("shots"))
    played = F.coalesce("minutes", "points", "rebounds", "assists", "shots").isNotNull()
    return games.filter(F.col("game_date").isNotNull() & played).join(players, "slug").select(
        "slug", "player", "season", "game_date", "opp", "is_home", "win", "minutes", "points", "rebounds", "assists")

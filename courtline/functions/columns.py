"""Column expressions shared by the jobs.  All are native Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_date(text: Column | str) -> Column:
    """Calendar date from the first ten characters of a text timestamp, or null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def excluded_type(game_type: Column | str, excluded=("PRESEASON", "ALL-STAR GAME")) -> Column:
    """True for an excluded game type in any case; a null type is never excluded."""
    c = F.col(game_type) if isinstance(game_type, str) else game_type
    return F.coalesce(F.upper(c).isin(*excluded), F.lit(False))


def team_code(name: Column | str) -> Column:
    """Three-letter team code: the upper-cased first three letters of a team name."""
    c = F.col(name) if isinstance(name, str) else name
    return F.upper(F.substring(c, 1, 3))


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last``; null when either part is null."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round half to even at ``digits`` decimals, as NumPy does on the scaled value."""
    scale = 10.0 ** digits
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_half_up(x: Column, digits: int = 2) -> Column:
    """Round half away from zero at ``digits`` decimals."""
    return F.round(x, digits)


def clamp_zero(x: Column) -> Column:
    """max(0, x) with NaN and null taken as 0."""
    return F.greatest(F.lit(0.0), F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0)))


def season_end_year(d: Column) -> Column:
    """Season named by its end year: dates from 1 July belong to the next year's season."""
    return F.year(d) + (F.month(d) >= 7).cast("int")


def hhmm_time(text: Column | str) -> Column:
    """A time of day from ``HH:mm`` text, as a timestamp on a fixed day, or null for other text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(r"^\d{1,2}:\d{2}$"), F.try_to_timestamp(F.concat(F.lit("2000-01-01 "), c),
                                                                   F.lit("yyyy-MM-dd H:mm")))


def box_score_time(text: Column | str) -> Column:
    """UTC wall-clock time of a box score's date text, or null when it has no valid one.

    A text with an offset is converted; one without is taken as UTC already, whatever
    the session's zone is."""
    c = F.col(text) if isinstance(text, str) else text

    def parsed(layout):
        return F.try_to_timestamp(c, F.lit(layout)).cast("timestamp_ntz")

    moved = F.convert_timezone(F.current_timezone(), F.lit("UTC"), parsed("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.coalesce(parsed("yyyy-MM-dd HH:mm:ss"), moved, parsed("yyyy-MM-dd"), parsed("MM/dd/yyyy HH:mm"))


# Timestamp layouts met in landed files, tried in order.
EVENT_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ssXXX", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm",
                      "MM/dd/yyyy HH:mm", "yyyy-MM-dd")


def event_time(text: Column | str, formats=EVENT_TIME_FORMATS) -> Column:
    """A UTC timestamp from mixed-format text: offsets are converted, text
    without one is read as UTC (the session zone), anything else is null."""
    c = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in formats])

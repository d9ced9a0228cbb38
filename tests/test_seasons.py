"""Players of a season, and what happens before its first game."""

import pytest

from courtline.operators.cleaning import season_players


def test_roster_counts_only_until_the_first_game(spark):
    games = spark.createDataFrame([(1, "2025-10-21 19:00:00"), (1, "2026-01-02"), (2, "2025-04-01"), (3, "TBD"), (None, "2025-11-01")],
                                  "personId long, gameDateTimeEst string")
    players = spark.createDataFrame([(1, "A", "B", "2024"), (5, "C", "D", "active"), (5, "C", "D", "active")],
                                    "personId long, firstName string, lastName string, yearMax string")
    got = sorted((str(r.season_start), r.personId, r.source) for r in season_players(games, players, ["2025-10-01", "2026-10-01"]).collect())
    assert got == [("2025-10-01", 1, "games"), ("2026-10-01", 5, "roster")]
    with pytest.raises(ValueError, match="no active players"):
        season_players(games, players.limit(0), ["2026-10-01"])

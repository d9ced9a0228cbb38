"""Schedule, slate, roster and injury jobs.

The schedule and the team list are small fixed dimensions (one row per game
of a season, one per team), so they are broadcast; the log side is never
shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.columns import full_name, team_code
from courtline.operators.cleaning import alias_table
from courtline.operators.features import (eligible_players, latest_team, last_n_rows, last_row_team,
                                          opponent_form, player_roles, recently_active, rolling_means,
                                          target_date, LAG_STATS)

EASTERN = "America/New_York"


def utc_day_first(text: str) -> F.Column:
    """Wall-clock instant of ``dd/MM/yyyy HH:mm`` text as a zone-free timestamp; null when unparsable."""
    c = F.col(text)
    ok = c.rlike(r"^\s*\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\s*$")
    t = F.trim(c)
    date_part = F.split(t, " ")[0]
    time_part = F.split(t, " ")[1]
    ts = F.try_make_timestamp_ntz(
        F.split(date_part, "/")[2].cast("int"), F.split(date_part, "/")[1].cast("int"),
        F.split(date_part, "/")[0].cast("int"), F.split(time_part, ":")[0].cast("int"),
        F.split(time_part, ":")[1].cast("int"), F.lit(0))
    return F.when(ok, ts)


def localized_schedule(schedule: DataFrame, zone: str = EASTERN) -> DataFrame:
    """Every game with its local tip-off, local date and ``HH:mm`` time; unparsable times dropped."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_day_first("gameDateUtc"))
    return (schedule.select("scheduleId", local.alias("tipoff_et"), F.col("homeTeamName").alias("home"),
                            F.col("awayTeamName").alias("away"))
            .filter(F.col("tipoff_et").isNotNull())
            .withColumn("game_date", F.to_date("tipoff_et"))
            .withColumn("game_time", F.date_format("tipoff_et", "HH:mm")))


def localize_schedule(schedule: DataFrame, slate_date, zone: str = EASTERN) -> DataFrame:
    """Games whose local date equals ``slate_date`` (a date string or a date column)."""
    target = F.lit(slate_date).cast("date") if isinstance(slate_date, str) else slate_date
    return localized_schedule(schedule, zone).filter(F.col("game_date") == target).select(
        "scheduleId", "tipoff_et", "game_time", "home", "away")


def schedule_sides(games: DataFrame, home_col: str = "homeTeamName", away_col: str = "awayTeamName",
                   extra=()) -> DataFrame:
    """Two rows per game: ``(away, home, 0)`` and ``(home, away, 1)``."""
    ex = [F.col(c) for c in extra]
    away = F.struct(F.col("scheduleId"), F.lit(0).alias("home"), F.col(away_col).alias("team"),
                    F.col(home_col).alias("opponent"), *ex)
    home = F.struct(F.col("scheduleId"), F.lit(1).alias("home"), F.col(home_col).alias("team"),
                    F.col(away_col).alias("opponent"), *ex)
    return games.select(F.inline(F.array(away, home)))


def to_nickname(df: DataFrame, col: str, teams: DataFrame, out: str) -> DataFrame:
    """Resolve a schedule team text to a nickname through the alias table, else its last word."""
    aliases = alias_table(teams).select(F.col("alias").alias(f"_a_{out}"), F.col("nickname").alias(f"_n_{out}"))
    joined = df.join(F.broadcast(aliases), F.lower(F.trim(F.col(col))) == F.col(f"_a_{out}"), "left")
    return joined.withColumn(out, F.coalesce(F.col(f"_n_{out}"), F.substring_index(F.trim(F.col(col)), " ", -1))
                             ).drop(f"_a_{out}", f"_n_{out}")


def slate_sides(schedule: DataFrame, teams: DataFrame | None, slate_date=None) -> DataFrame:
    """Sides of the slate (or of every game when ``slate_date`` is None) with nicknames."""
    games = localized_schedule(schedule)
    if slate_date is not None:
        target = F.lit(slate_date).cast("date") if isinstance(slate_date, str) else slate_date
        games = games.filter(F.col("game_date") == target)
    sides = schedule_sides(games, "home", "away", extra=("tipoff_et", "game_date", "game_time"))
    if teams is None:
        return (sides.withColumn("team_nick", F.substring_index(F.trim("team"), " ", -1))
                .withColumn("opp_nick", F.substring_index(F.trim("opponent"), " ", -1)))
    return to_nickname(to_nickname(sides, "team", teams, "team_nick"), "opponent", teams, "opp_nick")


def roster_candidates(log: DataFrame) -> DataFrame:
    """Recently active and eligible players with their current team and name."""
    active = recently_active(log).select("personId")
    eligible = eligible_players(log).select("personId")
    return latest_team(log).join(active, "personId", "left_semi").join(eligible, "personId", "left_semi")


def slate_roster(log: DataFrame, schedule: DataFrame, teams: DataFrame, slate_date=None) -> DataFrame:
    """Eligible active players whose current team plays on the slate.

    The slate defaults to the day after the log's latest game.  The slate's
    sides (at most two per game of one day) are broadcast."""
    if slate_date is None:
        slate_date = target_date(log).scalar()
    sides = slate_sides(schedule, teams, slate_date)
    players = roster_candidates(log)
    joined = players.join(F.broadcast(sides), players["team"] == sides["team_nick"])
    return joined.select("personId", F.col("team_nick").alias("team"), F.col("opp_nick").alias("opponent"),
                         "home", "game_time", "name", "scheduleId")


def slate_roster_contains(log: DataFrame, schedule: DataFrame, slate_date=None) -> DataFrame:
    """Legacy roster rule: any past team whose name contains a slate side's last
    word, ignoring case.  The theta join runs as a broadcast nested loop over
    the slate's sides, a bounded set (two per game of one day)."""
    if slate_date is None:
        slate_date = target_date(log).scalar()
    sides = slate_sides(schedule, None, slate_date).select(
        F.col("team_nick").alias("side"), F.col("opp_nick").alias("opponent"), "home")
    active = recently_active(log).select("personId")
    past = (log.filter(F.col("playerteamName").isNotNull()).select("personId", F.col("playerteamName").alias(
        "past_team")).distinct().join(active, "personId", "left_semi"))
    joined = past.join(F.broadcast(sides), F.lower("past_team").contains(F.lower("side")))
    return joined.select("personId", "past_team", "side", "opponent", "home")


def injury_name(col: str) -> F.Column:
    """``Last, First`` as ``First Last`` when the trimmed text holds exactly one
    comma; any other text (``Doe, Sam, Jr.``) stays as it is, trimmed."""
    name = F.trim(F.col(col))
    parts = F.split(name, ",", -1)
    swapped = F.concat(F.trim(parts[1]), F.lit(" "), F.trim(parts[0]))
    return F.when(F.size(parts) == 2, swapped).otherwise(name)


def normalize_injuries(report: DataFrame) -> DataFrame:
    """One ``(name, game_date, currentStatus)`` row per listed player in First Last form."""
    formatted = injury_name("playerName")
    group = (F.when(F.col("currentStatus") == "Out", "out")
             .when(F.col("currentStatus").isin("Questionable", "Doubtful"), "doubtful"))
    return (report.filter(F.col("playerName").isNotNull() & F.col("currentStatus").isNotNull())
            .select(formatted.alias("name"), F.try_to_date("gameDate", "MM/dd/yyyy").alias("game_date"),
                    "currentStatus", group.alias("status_group"))
            .distinct())


def drop_ruled_out(board: DataFrame, report: DataFrame) -> DataFrame:
    """Board rows whose exact name is not listed Out on any report."""
    out = normalize_injuries(report).filter(F.col("currentStatus") == "Out").select(
        F.col("name").alias("Name")).distinct()
    return board.join(out, "Name", "left_anti")


def drop_ruled_out_that_day(board: DataFrame, report: DataFrame) -> DataFrame:
    """Board rows whose exact name is not listed Out on a report for the row's ``Game_Date``.

    An old report says nothing about a player who has recovered since."""
    out = normalize_injuries(report).filter(F.col("currentStatus") == "Out").select(
        F.col("name").alias("Name"), F.col("game_date").alias("Game_Date")).distinct()
    return board.join(out, ["Name", "Game_Date"], "left_anti").select(*board.columns)


def next_game(log: DataFrame, schedule: DataFrame, teams: DataFrame, as_of=None) -> DataFrame:
    """Each player's earliest scheduled game on or after ``as_of`` for the team of
    their latest row; ties go to the smaller scheduleId."""
    if as_of is None:
        as_of = target_date(log).scalar()
    cutoff = F.lit(as_of).cast("date") if isinstance(as_of, str) else as_of
    sides = slate_sides(schedule, teams).filter(F.col("game_date") >= cutoff)
    per_team = sides.groupBy("team_nick").agg(F.min_by(
        F.struct("scheduleId", "game_date", "opp_nick", "home", "tipoff_et"),
        F.struct("tipoff_et", "scheduleId")).alias("g"))
    teams_now = last_row_team(log).filter(F.col("team").isNotNull())
    joined = teams_now.join(F.broadcast(per_team), teams_now["team"] == per_team["team_nick"])
    return joined.select("personId", "team", "g.scheduleId", "g.game_date", F.col("g.opp_nick").alias("opponent"),
                         "g.home", "g.tipoff_et")


def next_opponent_context(next_games: DataFrame, log: DataFrame) -> DataFrame:
    """Ratings from the newest log row played against each next opponent, nulls as 0.

    A grouped ``max_by`` per opponent: partial aggregation keeps one row per
    opponent per map task, so a heavily played opponent costs nothing extra."""
    newest = log.filter(F.col("opponentteamName").isNotNull()).groupBy("opponentteamName").agg(
        F.max_by(F.struct("opp_off", "opp_def", "opp_net", "opp_pace"),
                 F.struct("gameDate", "gameId", "personId")).alias("r"))
    joined = next_games.join(newest, next_games["opponent"] == newest["opponentteamName"])
    return joined.select("personId", "opponent", "home",
                         *[F.coalesce(F.col(f"r.{c}"), F.lit(0.0)).alias(c)
                           for c in ("opp_off", "opp_def", "opp_net", "opp_pace")])


def next_game_vector(log: DataFrame, context: DataFrame, lags=(1, 2, 3)) -> DataFrame:
    """Newest-first values of the last three games (nulls as 0) plus next-opponent context."""
    k = max(lags)
    rows = last_n_rows(log, k).withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy("personId")))
    pivot = rows.groupBy("personId").agg(
        F.max("_cnt").alias("_cnt"),
        *[F.max(F.when(F.col("_rn") == i, F.coalesce(F.col(src), F.lit(0.0)))).alias(f"{short}_{i}")
          for src, short in LAG_STATS for i in lags])
    pivot = pivot.filter(F.col("_cnt") >= k).drop("_cnt")
    ctx = context.select("personId", F.col("home").cast("int").alias("home"), "opp_off", "opp_def",
                         "opp_net", "opp_pace")
    return pivot.join(ctx, "personId")


def matchup_features(log: DataFrame, roster: DataFrame, defaults=(100.0, 112.0, 112.0)) -> DataFrame:
    """The pooled model's 13 inputs per slate player: newest rolling means,
    role one-hot and the opponent's recent form (with defaults)."""
    pace0, off0, def0 = defaults
    means = rolling_means(log, keep_date=True)
    newest = means.groupBy("personId").agg(
        F.max_by(F.struct(*[c for c in means.columns if c.startswith("avg_")]),
                 F.struct("gameDate", "gameId")).alias("m")).select("personId", "m.*")
    roles = player_roles(log)
    form = opponent_form(log)
    r = roster.select("personId", "opponent", "home").join(newest, "personId").join(roles, "personId", "left")
    r = r.join(F.broadcast(form), team_code(F.col("opponent")) == form["opp_code"], "left")
    off = F.coalesce("off", F.lit(off0))
    dfn = F.coalesce("def", F.lit(def0))
    return r.select("personId", "opponent", "avg_points", "avg_rebounds", "avg_assists", "avg_minutes", "avg_fga",
                    "role_C", "role_F", "role_G", F.col("home").cast("int").alias("home"),
                    off.alias("opp_off"), dfn.alias("opp_def"), (off - dfn).alias("opp_net"),
                    F.coalesce("pace", F.lit(pace0)).alias("opp_pace"))


def name_schedule(games: DataFrame, teams: DataFrame, home_id: str = "homeTeamId", away_id: str = "awayTeamId",
                  id_col: str = "teamId", name_col: str = "fullName") -> DataFrame:
    """Schedule rows keyed by team ids with each side's name: the full name of
    the id (``Unknown`` when the id is not listed) and its last word, the
    nickname the boards use.  The team list is one row per team and is
    broadcast."""
    names = teams.select(F.col(id_col).alias("_id"), F.col(name_col).alias("_name"))
    out = games
    for side, col in (("home", home_id), ("away", away_id)):
        n = names.select(F.col("_id").alias(f"_{side}_id"), F.col("_name").alias(f"_{side}_name"))
        out = out.join(F.broadcast(n), out[col] == n[f"_{side}_id"], "left")
        full = F.coalesce(F.col(f"_{side}_name"), F.lit("Unknown"))
        out = (out.withColumn(f"{side}_name", full)
               .withColumn(f"{side}_nickname", F.substring_index(full, " ", -1))
               .drop(f"_{side}_id", f"_{side}_name"))
    return out


def live_slate(scoreboard: DataFrame, teams: DataFrame, slate_date: str) -> DataFrame:
    """One date's scoreboard games with both sides' nicknames; an unknown or missing id is ``Unknown``."""
    games = scoreboard.filter(F.col("gameDate") == slate_date)
    for side, team_id in (("away", "visitorTeamId"), ("home", "homeTeamId")):
        names = teams.select(F.col("teamId").alias(team_id), F.col("nickname").alias(side))
        games = games.join(F.broadcast(names), team_id, "left").fillna("Unknown", [side])
    return games.select("scoreboardId", "away", "home", F.col("statusText").alias("game_time"))

"""Jobs bound to a folder of landed tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs with
their declared schemas and returns the job's result as a lazy DataFrame.
Parameters that a daily run would vary (dates, thresholds) are keyword
arguments with the defaults used in production.
"""

from __future__ import annotations

import logging
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.columns import box_score_time
from courtline.operators import cleaning as C
from courtline.operators import features as FT
from courtline.operators import markets as M
from courtline.operators import reports as R
from courtline.operators import slate as SL
from courtline.operators import tracking as TR
from courtline.session import new_work_dir, shared_dir
from courtline.sources.tables import Tables


def _t(spark, data_dir) -> Tables:
    return Tables(spark, data_dir)


def written_once(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to a new folder and read back, so that several readers do not work them out again."""
    path = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _log(t: Tables, ratings: bool = True) -> DataFrame:
    """The enriched clean log of ``t``'s landed folder.

    Materialised once per input version in the shared folder (when one is
    set) and read back by every later job; the table carries the opponent
    ratings, which jobs that do not need them simply leave unread.
    """
    return clean_log_table(t)


def clean_log_table(t: Tables) -> DataFrame:
    """The enriched clean log of a landed folder, materialised once per input version."""
    from courtline.plans.store import materialize
    from courtline.sources.tables import table_path
    inputs = [table_path(t.data_dir, "player_games"), table_path(t.data_dir, "team_games")]

    if not shared_dir(t.spark, required=False):
        return C.clean_log(t.player_games, t.team_games)
    dropped = {}

    def build():
        # Written once, so that the ratings' league means do not repeat the deduplication.
        games, counts = C.observe_games(t.player_games)
        path = new_work_dir(t.spark, "current-games")
        C.clean_log(games).sortWithinPartitions("personId", "gameDate", "gameId").write.parquet(path)
        dropped.update(counts())
        return C.attach_ratings(t.spark.read.parquet(path), C.team_ratings(t.team_games))

    def metrics(log):
        observed, counts = C.observe_clean_log(log)
        return observed, lambda: C.dropped_rows(dropped, counts())

    return materialize(t.spark, "clean_log", inputs, build, metrics=metrics)


# --- cleaning -------------------------------------------------------------

def build_clean_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched clean log, written once as a table (with its data-quality
    counts) and returned with its published columns."""
    return clean_log_table(_t(spark, data_dir)).select(*C.CLEAN_LOG_COLUMNS)


def merge_clean_game_log(spark, data_dir, batch_start="2026-03-01"):
    """Merge the box scores loaded since ``batch_start`` (UTC) into the stored log of the earlier ones; ``change`` tells what became of each row."""
    from courtline.sources.merged_log import MergedLog
    games = C.dated_games(_t(spark, data_dir).player_games)
    late = F.col("recordedAt") >= F.to_timestamp(F.lit(f"{batch_start} 00:00:00+00:00"))
    log = MergedLog(snapshot_store(spark, data_dir, "merged_log"))
    log.merge(games.filter(~late), afresh=True)
    return log.merge(games.filter(late)).select("personId", "gameId", "gameDate", "gameType", "home", "numMinutes", "points",
                                                "reboundsTotal", "assists", "recordedAt", "change")


def clean_game_log(spark, data_dir):
    """Box-score rows with a usable date and an allowed game type (null types kept), repeats kept."""
    return C.clean_game_log(_t(spark, data_dir).player_games)


def latest_box_scores(spark, data_dir):
    """One current row per player and game, with the number of distinct versions seen."""
    return C.latest_box_scores(_t(spark, data_dir).player_games)


def game_type_counts(spark, data_dir):
    """Rows per exact game type, largest first."""
    return C.game_type_counts(_t(spark, data_dir).player_games)


def team_ratings(spark, data_dir):
    """Mean offence, defence, net rating and pace per three-letter team code."""
    return C.team_ratings(_t(spark, data_dir).team_games)


def resolve_team_names(spark, data_dir):
    """Canonical team for every distinct team text of the log, through the alias table."""
    t = _t(spark, data_dir)
    return C.resolve_team_names(t.player_games, t.teams)


def attach_opponent_ratings(spark, data_dir):
    """Opponent ratings on each current game row, missing ones imputed with the row-weighted league mean."""
    t = _t(spark, data_dir)
    log = C.clean_log(t.player_games, None)
    return C.attach_ratings(log, C.team_ratings(t.team_games)).select(
        "personId", "gameId", *C.OPP_COLUMNS, "imputed")


def attach_season_ratings(spark, data_dir, start="2025-10-01", end="2026-07-31"):
    """Current-season opponent ratings, attached only to games inside the season window."""
    t = _t(spark, data_dir)
    return C.attach_season_ratings(t.player_games, t.team_games, start, end)


def coverage_report(spark, data_dir):
    """Data-quality counts of the log cleaning: rows in, rows dropped by cause, unresolved teams."""
    t = _t(spark, data_dir)
    return C.coverage_report(t.player_games, t.team_games)


def active_player_history(spark, data_dir, season_start="2025-10-01"):
    """Whole careers of players active this season; box scores, players and predictions are filtered alike and stored together."""
    t = _t(spark, data_dir)
    ids = C.active_ids(t.player_games, season_start)
    kept = C.keep_active_history({"player_games": t.player_games, "players": t.players,
                                  "player_predictions": t.player_predictions}, ids)
    store = snapshot_store(spark, data_dir, "active_players")
    release = store.new_release()
    for name, rows in kept.items():
        store.write(release, name, rows)
    store.commit(release)
    return store.read("player_games", release).select("personId", "gameId", "recordedAt")


def active_ids(spark, data_dir, season_starts=("2025-10-01", "2026-10-01")):
    """Players active in each season: those with a game in it or, before its first game, those on the roster."""
    t = _t(spark, data_dir)
    return C.season_players(t.player_games, t.players, list(season_starts))


def active_from_index(spark, data_dir, season_end=2026):
    """Players whose last listed season marks them active."""
    return C.active_from_index(_t(spark, data_dir).players, season_end)


def tag_recent_seasons(spark, data_dir, as_of="2026-03-08"):
    """Each dated row's season (by end year), keeping the last three seasons."""
    return C.tag_recent_seasons(_t(spark, data_dir).player_games, as_of)


def normalize_event_times(spark, data_dir):
    """Each box-score row with its mixed date text as one comparable UTC time; rows without a valid one go."""
    rows = _t(spark, data_dir).player_games.select(
        "personId", "gameId", "recordedAt", box_score_time("gameDateTimeEst").alias("event_time"))
    return rows.filter(F.col("event_time").isNotNull())


# --- features -------------------------------------------------------------

def training_horizon(spark, data_dir):
    """Clean-log rows within five calendar years of the latest game."""
    return FT.training_horizon(_log(_t(spark, data_dir))).select("personId", "gameId", "gameDate")


def target_date(spark, data_dir):
    """The date to project: the day after the latest game."""
    return FT.target_date(_log(_t(spark, data_dir), ratings=False))


def recently_active_players(spark, data_dir):
    """Players with a game within 30 days of the log's latest date."""
    return FT.recently_active(_log(_t(spark, data_dir), ratings=False))


def eligible_players(spark, data_dir):
    """Players with enough games and recent minutes to be projected."""
    return FT.eligible_players(_log(_t(spark, data_dir), ratings=False))


def latest_team(spark, data_dir):
    """Each player's last non-null team and latest name."""
    return FT.latest_team(_log(_t(spark, data_dir), ratings=False)).select("personId", "team", "name")


def lag_features(spark, data_dir):
    """Previous three games' box stats plus the game's context, per player and game."""
    return FT.lag_features(_log(_t(spark, data_dir)))


def rolling_means(spark, data_dir):
    """Means of the previous five games, kept only when all five are complete."""
    return FT.rolling_means(_log(_t(spark, data_dir)))


def training_sequences(spark, data_dir):
    """Every run of ten complete games per player, labelled with the next game."""
    return FT.training_sequences(_log(_t(spark, data_dir)))


def latest_sequence(spark, data_dir):
    """Each eligible player's last ten games, oldest first, as tonight's scoring window."""
    log = _log(_t(spark, data_dir))
    return FT.latest_sequence(log, FT.eligible_players(log))


def opponent_form(spark, data_dir):
    """Mean ratings over the last ten player rows against each opponent code."""
    return FT.opponent_form(_log(_t(spark, data_dir)))


def player_roles(spark, data_dir):
    """Centre, forward or guard from career rebound and assist means, one-hot encoded."""
    return FT.player_roles(_log(_t(spark, data_dir), ratings=False))


def chronological_split(spark, data_dir):
    """Per player, the last fifth of lag rows as test and recency weights on the rest."""
    rows = FT.lag_features(_log(_t(spark, data_dir)), keep_date=True)
    return FT.chronological_split(rows).select("personId", "gameId", "is_test", "weight")


def positional_split(spark, data_dir):
    """Training sequences split 80/20 by position in player-then-time order."""
    seqs = FT.training_sequences(_log(_t(spark, data_dir)), keep_date=True)
    return FT.positional_split(seqs).select("personId", "gameId", "is_train")


def standardize_features(spark, data_dir):
    """Population mean and scale of the nine sequence features over training samples, stored for scoring."""
    seqs = FT.positional_split(FT.training_sequences(_log(_t(spark, data_dir)), keep_date=True))
    store = snapshot_store(spark, data_dir, "scaler")
    release = store.new_release()
    store.write(release, "scaler", FT.standardize_stats(seqs.filter("is_train")))
    store.commit(release)
    return store.read("scaler", release)


def label_over_under(spark, data_dir):
    """Past games labelled 1 when points beat the player's current points line."""
    t = _t(spark, data_dir)
    rows = FT.lag_features(_log(t), keep_date=True)
    return FT.label_over_under(rows, M.first_points_line(t.odds_payloads)).select(
        "personId", "gameId", "line", "label")


def season_player_stats(spark, data_dir):
    """Season totals and shooting, turnover and usage rates of every player."""
    return FT.season_player_stats(_log(_t(spark, data_dir)))


def player_splits(spark, data_dir):
    """Each player's averages by season, venue and opponent, over the career and the last ten games."""
    return FT.player_splits(_log(_t(spark, data_dir), ratings=False))


def teammate_absence_effect(spark, data_dir):
    """For every pair of teammates, one player's scoring with and without the other."""
    return FT.teammate_absence(_log(_t(spark, data_dir), ratings=False))


# --- slate ------------------------------------------------------------------

def localize_schedule(spark, data_dir, slate_date="2026-03-09"):
    """One slate's games with Eastern tip-off times."""
    return SL.localize_schedule(_t(spark, data_dir).league_schedule, slate_date)


def schedule_sides(spark, data_dir):
    """Each scheduled game as two sides, each with its opponent and home flag."""
    return SL.schedule_sides(_t(spark, data_dir).league_schedule).select("scheduleId", "home", "team", "opponent")


def live_slate(spark, data_dir, slate_date="2026-03-09"):
    """One date's scoreboard games with team names in place of ids."""
    t = _t(spark, data_dir)
    return SL.live_slate(t.scoreboard_games, t.teams, slate_date)


def slate_roster(spark, data_dir):
    """Tonight's roster: active, eligible players whose current team plays on the slate."""
    t = _t(spark, data_dir)
    return SL.slate_roster(_log(t, ratings=False), t.league_schedule, t.teams).select(
        "personId", "team", "opponent", "home", "game_time")


def slate_roster_contains(spark, data_dir):
    """Legacy roster rule: any past team whose name contains a slate side's name."""
    t = _t(spark, data_dir)
    return SL.slate_roster_contains(_log(t, ratings=False), t.league_schedule)


def normalize_injuries(spark, data_dir):
    """Injury report as one status per First Last name and date."""
    return SL.normalize_injuries(_t(spark, data_dir).injury_reports)


def drop_ruled_out(spark, data_dir):
    """Board rows of players not listed Out on the injury report."""
    t = _t(spark, data_dir)
    return SL.drop_ruled_out(t.model_boards, t.injury_reports).select(
        "model", "Name", "Team", "Opp", "Game_Date", "Proj_PTS", "createdAt")


def next_game(spark, data_dir):
    """Each player's next scheduled game from the target date on."""
    t = _t(spark, data_dir)
    return SL.next_game(_log(t, ratings=False), t.league_schedule, t.teams).select(
        "personId", "team", "scheduleId", "game_date", "opponent", "home")


def next_opponent_context(spark, data_dir):
    """Ratings of each player's next opponent from the newest row played against it."""
    t = _t(spark, data_dir)
    log = _log(t)
    return SL.next_opponent_context(SL.next_game(log, t.league_schedule, t.teams), log)


def next_game_vector(spark, data_dir):
    """Scoring row per player: last three games newest first plus next-opponent context."""
    t = _t(spark, data_dir)
    log = _log(t)
    ctx = SL.next_opponent_context(SL.next_game(log, t.league_schedule, t.teams), log)
    return SL.next_game_vector(log, ctx)


def matchup_features(spark, data_dir):
    """The pooled model's inputs for each slate player."""
    t = _t(spark, data_dir)
    log = _log(t)
    return SL.matchup_features(log, SL.slate_roster(log, t.league_schedule, t.teams))


# --- markets ----------------------------------------------------------------

def flatten_odds(spark, data_dir):
    """Every outcome of every odds document; bodies that are not valid JSON are
    written to a quarantine folder in the shared folder instead."""
    from courtline.session import shared_dir
    payloads = _t(spark, data_dir).odds_payloads
    base = shared_dir(spark, required=False)
    if base:
        import hashlib
        import uuid
        key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
        M.quarantine(payloads, f"{base.rstrip('/')}/quarantine/odds/{key}/{uuid.uuid4().hex[:12]}")
    return M.flatten_odds(payloads)


def pivot_props(spark, data_dir):
    """One prop per event, bookmaker, stat and player from each event's latest document."""
    return M.pivot_props(_t(spark, data_dir).odds_payloads)


def line_movement(spark, data_dir):
    """How far each bookmaker's line for a player moved before tip-off."""
    return M.line_movement(_t(spark, data_dir).odds_payloads)


def append_props_csv(spark, data_dir):
    """Add the current props to the stored CSV file, each once however often this runs, and read the whole file back.

    Lines of the file that do not fit its columns are written apart and their number is logged."""
    from courtline.sources import growing_csv
    props = pivot_props(spark, data_dir).select("event_id", "bookmaker", "stat", "player", "commence_time", "line", "over_price", "under_price")
    folder = snapshot_store(spark, data_dir, "props_csv").root
    growing_csv.append_rows(props, folder)
    rows, misfits = growing_csv.read_rows(spark, folder, props.schema)
    _set_aside(misfits, "props-misfits")
    return rows


def read_events(spark, data_dir):
    """One current list of games from the fetched event documents, stored with all fields that the feed gave them.

    Bodies that are not valid JSON are written apart and their number is logged."""
    from courtline.sources import events
    documents, broken = events.parse_documents(_t(spark, data_dir).odds_payloads)
    _set_aside(broken, "broken-events")
    store = snapshot_store(spark, data_dir, "events")
    release = store.new_release()
    store.write(release, "events", events.current_events(documents))
    store.commit(release)
    return store.read("events", release).drop("event")


def _set_aside(rows: DataFrame, label: str) -> None:
    """Write ``rows`` that a job cannot use to a new folder and log how many there are."""
    path = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    count = rows.sparkSession.read.schema(rows.schema).parquet(path).count()
    if count:
        logging.getLogger(__name__).warning("%d rows set aside in %s", count, path)


def first_points_line(spark, data_dir):
    """Each lower-cased player's first available points line."""
    return M.first_points_line(_t(spark, data_dir).odds_payloads)


def line_edges(spark, data_dir):
    """Latest board projections against each bookmaker's points line, with a recommendation."""
    t = _t(spark, data_dir)
    return M.line_edges(t.model_boards, t.odds_payloads)


def present_edges(spark, data_dir):
    """Line edges formatted for display."""
    t = _t(spark, data_dir)
    return M.present_edges(M.line_edges(t.model_boards, t.odds_payloads))


def resolve_lines(spark, data_dir):
    """Each predicted player's line from the feed, falling back to the prediction when the feed matches too few."""
    t = _t(spark, data_dir)
    current = R.current_predictions(t.player_predictions).filter(F.col("model") == "linear")
    return M.resolve_lines(current, M.first_points_line(t.odds_payloads))


# --- tracking and reports ---------------------------------------------------

def prepare_actuals(spark, data_dir):
    """Actual points, rebounds, assists and their sum per clean-log row."""
    return TR.prepare_actuals(_log(_t(spark, data_dir), ratings=False))


def backfill_actuals(spark, data_dir):
    """Ledger rows with missing actual results filled; stored values win."""
    t = _t(spark, data_dir)
    out = TR.backfill_actuals(t.projection_ledger, TR.prepare_actuals(_log(t, ratings=False)))
    return out.select("Name", "Team", "Opp", "Game_Date", "Proj_PTS", "Actual_PTS", "Actual_REB", "Actual_AST",
                      "Actual_PRA")


def merge_model_columns(spark, data_dir):
    """Ledger rows with the second model's projections attached; stored values win."""
    t = _t(spark, data_dir)
    return TR.merge_model_columns(t.projection_ledger, t.model_boards).select(
        "Game_Date", "Name", "Team", "Opp", "XGB_PTS", "XGB_REB", "XGB_AST", "XGB_PRA")


def append_new_projections(spark, data_dir):
    """Ledger rows plus board projections whose key is not yet in the ledger."""
    t = _t(spark, data_dir)
    return TR.append_new_projections(t.projection_ledger, t.model_boards).select(
        "Game_Date", "Name", "Team", "Opp", "Proj_PTS", "Proj_REB", "Proj_AST", "Total_PRA", "Actual_PTS")


def daily_error_report(spark, data_dir):
    """Per game date, both models' mean absolute errors."""
    return R.daily_error_report(_t(spark, data_dir).projection_ledger)


def overall_mae(spark, data_dir):
    """Both models' mean absolute errors over all settled rows."""
    return R.overall_mae(_t(spark, data_dir).projection_ledger)


def projection_bias(spark, data_dir):
    """Mean signed points error per date and overall."""
    return R.projection_bias(_t(spark, data_dir).projection_ledger)


def mean_of_daily_errors(spark, data_dir):
    """Unweighted mean of the daily errors, as the accuracy page shows it."""
    return R.mean_of_daily_errors(R.daily_error_report(_t(spark, data_dir).projection_ledger))


def close_projections(spark, data_dir):
    """Settled ledger rows whose points projection landed within three points."""
    return R.close_projections(_t(spark, data_dir).projection_ledger)


def refresh_player_predictions(spark, data_dir):
    """One current prediction per model and player, upserted into the stored
    prediction table (a new snapshot; players absent from newer runs keep
    their stored row)."""
    cols = ("model", "personId", "predictionId", "firstName", "lastName", "playerteamName", "opponentteamName",
            "Date", "predictedPoints", "MSE", "confidence", "createdAt")
    updates = R.current_predictions(_t(spark, data_dir).player_predictions).select(*cols)
    store = snapshot_store(spark, data_dir, "predictions")
    stored = store.read("current")
    merged = updates if stored is None else R.upsert(stored.select(*cols), updates, ["model", "personId"])
    release = store.new_release()
    store.write(release, "current", merged)
    store.commit(release)
    return store.read("current", release)


def blend_predictions(spark, data_dir):
    """Inverse-error weighted blend of each player's linear and forest predictions."""
    return R.blend_predictions(R.current_predictions(_t(spark, data_dir).player_predictions))


def reliable_players(spark, data_dir):
    """Players with below-mean error who project above ten points."""
    return R.reliable_players(R.current_predictions(_t(spark, data_dir).player_predictions))


def top_projected_players(spark, data_dir):
    """Leaderboards of top predicted points and lowest error."""
    return R.top_projected_players(R.current_predictions(_t(spark, data_dir).player_predictions))


def insight_leaderboards(spark, data_dir):
    """The daily review's boards: highest totals, soonest games, edges by signed difference."""
    t = _t(spark, data_dir)
    return R.insight_leaderboards(t.model_boards, R.current_predictions(t.player_predictions),
                                  M.line_edges(t.model_boards, t.odds_payloads))


def top_pick_record(spark, data_dir, k=10):
    """Each date's strongest published picks, how they turned out and the running record."""
    t = _t(spark, data_dir)
    return TR.top_pick_record(t.published_edges, t.projection_ledger, k)


def over_under_hit_rate(spark, data_dir):
    """Per bookmaker and date, how often results landed on the recommended side of published edges."""
    t = _t(spark, data_dir)
    return TR.over_under_hit_rate(t.published_edges, t.projection_ledger)


def dedupe_board(spark, data_dir):
    """One board row per model, player, team and date."""
    return R.dedupe_board(_t(spark, data_dir).model_boards).select(
        "model", "Name", "Team", "Game_Date", "Opp", "Game_Time", "Total_PRA")


def order_slate(spark, data_dir, k=15):
    """The top of tonight's board: earliest games first, highest PRA within a time."""
    return R.order_slate(_t(spark, data_dir).model_boards, k)


def sort_board(spark, data_dir, column="Proj_PTS", descending=True):
    """The latest board sorted as the website sorts it."""
    return R.sort_board(_t(spark, data_dir).model_boards, column, descending)


def search_board(spark, data_dir, term="an"):
    """Board rows whose name contains a term, ignoring case."""
    return R.search_board(_t(spark, data_dir).model_boards, term)


def finalize_projections(spark, data_dir):
    """Raw model outputs turned into board numbers (clamped, summed, rounded)."""
    boards = _t(spark, data_dir).model_boards
    raw = boards.select("model", "Name", "Game_Date", "createdAt",
                        *[(F.col(f"Proj_{s}") - 1.5).alias(f"raw_{s}") for s in ("PTS", "REB", "AST")])
    return R.finalize_projections(raw)


def approx_points_quantiles(spark, data_dir):
    """Approximate points quantiles per team from mergeable sketches."""
    return R.approx_points_quantiles(_log(_t(spark, data_dir)))


def approx_distinct_opponents(spark, data_dir):
    """Approximate count of distinct players each team has faced."""
    return R.approx_distinct_opponents(_log(_t(spark, data_dir), ratings=False))


# --- stand-in scorer -------------------------------------------------------

def baseline_projection_board(spark, data_dir):
    """Tonight's board from the last-ten-game mean scorer."""
    from courtline.models.baseline import baseline_board
    t = _t(spark, data_dir)
    log = _log(t, ratings=False)
    return baseline_board(log, SL.slate_roster(log, t.league_schedule, t.teams))


def baseline_holdout_error(spark, data_dir):
    """Hold-out error of the last-ten-game mean scorer, the bar trained models must beat."""
    from courtline.models.baseline import holdout_error
    seqs = FT.positional_split(FT.training_sequences(_log(_t(spark, data_dir)), keep_date=True))
    return holdout_error(seqs)


def tonight_line_edges(spark, data_dir):
    """Which of tonight's players project furthest from their line: the
    stand-in board against the latest points lines of that day's events, largest absolute
    difference first."""
    from courtline.models.baseline import baseline_board
    t = _t(spark, data_dir)
    log = _log(t, ratings=False)
    board = baseline_board(log, SL.slate_roster(log, t.league_schedule, t.teams)).withColumn(
        "model", F.lit("baseline")).withColumn("createdAt", F.current_timestamp())
    tonight = M.payloads_of_day(t.odds_payloads, FT.target_date(log).select("target").scalar())
    edges = M.line_edges(board, tonight, model="baseline")
    return edges.orderBy(F.desc(F.abs("difference")), "player", "bookmaker")


# --- stored tables: ledger snapshots and serving tables ----------------------

def snapshot_store(spark, data_dir, name):
    """Snapshot store for ``name`` in the shared folder, one per landed folder."""
    import hashlib
    from courtline.session import shared_dir
    from courtline.sources.snapshots import SnapshotStore
    key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return SnapshotStore(spark, f"{shared_dir(spark).rstrip('/')}/{name}/{key}")


def update_accuracy_ledger(spark, data_dir):
    """Fold the latest boards and actual results into the stored ledger and
    publish the result as a new ledger snapshot (never in place)."""
    t = _t(spark, data_dir)
    return TR.write_ledger_snapshot(snapshot_store(spark, data_dir, "ledger"), t.projection_ledger, t.model_boards,
                                    _log(t))


def ledger_compaction(spark, data_dir):
    """Fold the ledger's snapshots and change log into one new snapshot; readers switch to it once it is whole."""
    t = _t(spark, data_dir)
    store = snapshot_store(spark, data_dir, "compacted_ledger")
    release = store.new_release()
    store.write(release, "ledger", TR.compact_ledger(t.ledger_snapshots, t.ledger_changes))
    store.commit(release)
    return store.read("ledger", release)


def serving_tables(t: Tables) -> dict[str, DataFrame]:
    """The four serving tables of one day, before ids and load time."""
    from courtline.sources import serving as SV
    key = [F.col("name"), F.col("team"), F.col("opp"), F.col("game_time"), F.col("proj_pts")]
    boards = t.model_boards.dropDuplicates()
    return {
        "projections": SV.serving_frame(M.latest_board(boards, "lstm"), SV.BOARD_COLUMNS, key),
        "xgb_projections": SV.serving_frame(M.latest_board(boards, "xgb"), SV.BOARD_COLUMNS, key),
        "tracking": SV.serving_frame(R.daily_error_report(t.projection_ledger), SV.TRACKING_COLUMNS,
                                     [F.col("Game_Date")]),
        "differences": SV.serving_frame(M.line_edges(t.model_boards, t.odds_payloads), SV.DIFFERENCE_COLUMNS,
                                        [F.col("player"), F.col("bookmaker")]),
    }


def publish_serving_tables(spark, data_dir, created_at=None):
    """Replace all four serving tables in one release and return the projections table."""
    import datetime as dt
    from courtline.sources import serving as SV
    store = snapshot_store(spark, data_dir, "serving")
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    release = SV.publish(store, serving_tables(_t(spark, data_dir)), created_at)
    return store.read("projections", release)


SHOWN_COLUMNS = {"name": "name", "team": "team", "opp": "opponent", "proj_pts": "points", "proj_reb": "rebounds",
                 "proj_ast": "assists", "total_pra": "pra", "game_date": "date"}


def read_serving_table(spark, data_dir, table="projections", columns=None, order=(), published_by="serving"):
    """Read a published serving table as the website does: chosen columns, renamed and sorted.

    Shows the last complete publication and never replaces it; the landed tables are published only if none of them were yet.
    ``published_by="nightly_serving"`` reads what the nightly run published."""
    from courtline.sources import serving as SV
    store = snapshot_store(spark, data_dir, published_by)
    if published_by == "serving" and store.current_release() is None:
        publish_serving_tables(spark, data_dir)
    return SV.read_serving(store, table, columns or SHOWN_COLUMNS, order)


# --- streams ------------------------------------------------------------------

def _stream_root(spark, data_dir, name):
    import hashlib
    from courtline.session import shared_dir
    key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark).rstrip('/')}/streams/{name}/{key}"


def stream_box_scores(spark, data_dir, files_per_trigger=None):
    """Box scores ingested as a stream into the current row per player and game."""
    from courtline.sources.tables import read_stream
    from courtline.streaming.feeds import stream_box_scores as run
    return run(read_stream(spark, data_dir, "player_games", files_per_trigger=files_per_trigger),
               _stream_root(spark, data_dir, "box_scores"))


def stream_odds_props(spark, data_dir, files_per_trigger=None):
    """Odds documents ingested as a stream into the current prop table."""
    from courtline.sources.tables import read_stream
    from courtline.streaming.feeds import stream_odds_props as run
    return run(read_stream(spark, data_dir, "odds_payloads", files_per_trigger=files_per_trigger),
               _stream_root(spark, data_dir, "odds_props"))


def stream_injury_status(spark, data_dir, files_per_trigger=None):
    """Injury reports ingested as a stream into each player's latest status."""
    from courtline.sources.tables import read_stream
    from courtline.streaming.feeds import stream_injury_status as run
    return run(read_stream(spark, data_dir, "injury_reports", files_per_trigger=files_per_trigger),
               _stream_root(spark, data_dir, "injury_status"))



# --- per-player models ----------------------------------------------------------

def _per_player_inputs(t: Tables):
    log = _log(t)
    rows = FT.chronological_split(FT.lag_features(log, keep_date=True))
    games = SL.next_game(log, t.league_schedule, t.teams)
    ctx = SL.next_opponent_context(games, log)
    return rows, SL.next_game_vector(log, ctx), games, log


def _as_prediction_table(preds: DataFrame, games: DataFrame, log: DataFrame) -> DataFrame:
    """Model outputs in the shape of the stored prediction table: the player's
    latest name, team, next opponent and tip-off beside the prediction."""
    names = log.groupBy("personId").agg(F.max_by(F.struct("firstName", "lastName"),
                                                  F.struct("gameDate", "gameId")).alias("n"))
    g = games.select("personId", F.col("team").alias("playerteamName"),
                     F.col("opponent").alias("opponentteamName"), F.col("tipoff_et").alias("Date"))
    return (preds.join(names, "personId").join(g, "personId")
            .select("model", "personId", "n.firstName", "n.lastName", "playerteamName", "opponentteamName", "Date",
                    "predictedPoints", "MSE", "confidence", "spread", "n_train", "n_test"))


def per_player_linear(spark, data_dir):
    """One recency-weighted linear model per player predicting next-game
    points, in the shape of the stored prediction table."""
    from courtline.models import per_player as PP
    rows, nxt, games, log = _per_player_inputs(_t(spark, data_dir))
    return _as_prediction_table(PP.per_player_linear(rows, nxt), games, log)


def per_player_forest(spark, data_dir, n_trees=200):
    """One seeded forest per player predicting next-game points with error and
    confidence, in the shape of the stored prediction table."""
    from courtline.models import per_player as PP
    rows, nxt, games, log = _per_player_inputs(_t(spark, data_dir))
    return _as_prediction_table(PP.per_player_forest(rows, nxt, n_trees=n_trees), games, log)


def train_player_predictions(spark, data_dir, n_trees=200):
    """Train every player's linear and forest models, put their predictions into the stored ones and
    blend them; one row per player, ``trained`` telling who was trained in this run.

    A stored prediction gives way only to a newer one, and players without a new one keep theirs."""
    import datetime as dt
    from courtline.models import per_player as PP
    t = _t(spark, data_dir)
    rows, nxt, games, log = _per_player_inputs(t)
    rows, nxt = written_once(rows, "lag-rows"), written_once(nxt, "next-games")  # both learners read them
    both = PP.per_player_linear(rows, nxt).unionByName(PP.per_player_forest(rows, nxt, n_trees=n_trees))
    new = _as_prediction_table(both, games, log).withColumns({
        "Date": F.convert_timezone(F.lit("America/New_York"), F.lit("UTC"), "Date"),
        "createdAt": F.lit(dt.datetime.now(dt.timezone.utc))})
    columns, keys = [*new.drop("spread", "n_train", "n_test").columns], ["model", "personId"]
    store = snapshot_store(spark, data_dir, "trained_predictions")
    past, release = store.read("current"), store.new_release()
    store.write(release, "trained", new.select(*columns))
    trained = store.read("trained", release)
    current = R.current_predictions(t.player_predictions).select(*columns)
    if past is not None:
        current = R.upsert(past, current, keys)
    store.write(release, "current", R.upsert(current, trained, keys))
    blended = R.blend_predictions(store.read("current", release), with_parts=True)
    fresh = trained.select("personId").distinct().withColumn("trained", F.lit(True))
    store.write(release, "blended", blended.join(fresh, "personId", "left").fillna(False, ["trained"]).select(
        "personId", "firstName", "lastName", "Date", "linear_points", "forest_points", "MSE_lr", "MSE_rf",
        "predictedPoints", "trained"))
    store.commit(release)
    return store.read("blended", release)


# --- pooled models ------------------------------------------------------------

def split_sequences(t: Tables) -> DataFrame:
    return FT.positional_split(FT.training_sequences(_log(t), keep_date=True))


def stored_sequences(t: Tables) -> DataFrame:
    """``split_sequences`` written once per input version: the sequence model's training and its report read them many times."""
    from courtline.plans.store import materialize
    from courtline.sources.tables import table_path
    inputs = [table_path(t.data_dir, "player_games"), table_path(t.data_dir, "team_games")]
    return materialize(t.spark, "sequences", inputs, lambda: split_sequences(t))


@contextmanager
def kept_sequences(t: Tables):
    """``split_sequences`` worked out once and held on the executors' disks while the boosted trees read them.

    Unlike a stored table this keeps the rows' order and partitions, on which the trees' seeded samples depend."""
    split = split_sequences(t).select("personId", "seq", "y_pts", "y_reb", "y_ast", "is_train").persist(StorageLevel.DISK_ONLY)
    try:
        yield split
    finally:
        split.unpersist()


def train_boosted_models(spark, data_dir, rounds=300):
    """Train and store three boosted-tree regressors on flattened ten-game sequences; their
    train and hold-out error.  ``rounds`` is a limit: boosting ends once held-back players gain nothing."""
    from courtline.models import boosted as B
    from courtline.plans import scoring
    t = _t(spark, data_dir)
    with kept_sequences(t) as split:
        return written_once(B.holdout_report(scoring.trees_of(t, split, rounds), split), "boosted-report")


def model_roundtrip(spark, data_dir, rounds=300):
    """Train the boosted models, save them with their scaler in the shared
    folder, reload them and score tonight's sequences with both copies; the
    reloaded predictions must equal the in-memory ones."""
    from courtline.models import boosted as B
    from courtline.plans import scoring
    t = _t(spark, data_dir)
    saved = scoring.train_trees(t, rounds)
    loaded = scoring.newest(t, "xgb", scoring.train_trees, B.load)
    log = _log(t)
    seqs = B.fill_missing(FT.latest_sequence(log, FT.eligible_players(log)), saved.scaler)
    tags = [tag for _, tag, _ in B.TARGETS]
    before, after = (B.score(model, seqs).select("personId", *[F.col(f"pred_{x}").alias(f"{name}_{x}") for x in tags])
                     for name, model in (("saved", saved), ("loaded", loaded)))
    same = F.lit(True)
    for x in tags:
        same = same & (F.col(f"saved_{x}") == F.col(f"loaded_{x}"))
    return before.join(after, "personId").withColumn("identical", same)


def reduce_dimensions(spark, data_dir):
    """Complete box-score rows on their first two centred principal components."""
    from courtline.models.pca import reduce_dimensions as pca
    keys, columns = ["personId", "gameId"], ["points", "reboundsTotal", "assists", "numMinutes"]
    rows = C.latest_box_scores(_t(spark, data_dir).player_games).select(*keys, *columns)
    return pca(written_once(rows, "current-box-scores"), columns, keys)


def train_sequence_model(spark, data_dir, epochs=200):
    """Train the two-layer LSTM on ten-game sequences, store it for scoring,
    and report hold-out error per target.  ``epochs`` is a limit:
    training ends once held-back players gain nothing."""
    from courtline.models import sequence as SQ
    from courtline.plans import scoring
    t = _t(spark, data_dir)
    return SQ.sequence_report(scoring.train_sequence(t, epochs), stored_sequences(t))


def pooled_training_rows(log: DataFrame) -> DataFrame:
    """Per game: the previous five games' means, the player's role and the
    game's own context, labelled with the game's points, rebounds and assists."""
    means = FT.rolling_means(log)
    roles = FT.player_roles(log)
    ctx = log.select("personId", "gameId", F.col("home").cast("int").alias("home"), "opp_off", "opp_def", "opp_net",
                     "opp_pace", F.col("points").alias("y_pts"), F.col("reboundsTotal").alias("y_reb"),
                     F.col("assists").alias("y_ast"))
    rows = means.join(ctx, ["personId", "gameId"]).join(roles, "personId")
    return rows.na.drop()


def train_pooled_network(spark, data_dir, epochs=800):
    """Train and store one network for all players on rolling means, roles and matchup
    context; report hold-out error per target.  ``epochs`` is a limit, as
    for the sequence model."""
    from courtline.plans import scoring
    return scoring.train_pooled(_t(spark, data_dir), epochs)[1]


def pooled_projection_board(spark, data_dir, epochs=800):
    """Train and store the pooled network and score tonight's slate with it, matchup by matchup."""
    from courtline.plans import scoring
    return scoring.pooled_board(_t(spark, data_dir), epochs)


def score_saved_models(spark, data_dir):
    """Tonight's boards of the newest stored sequence and boosted models, without retraining."""
    from courtline.plans import scoring
    return scoring.score_saved_models(_t(spark, data_dir))


def tonight_projection_board(spark, data_dir):
    """Tonight's board from the newest stored sequence model (trained first if there is none): every
    slate player with a complete ten-game window is scored, outputs are clamped, summed and
    rounded, players ruled out for that day are dropped and each player keeps one row."""
    from courtline.models import sequence as SQ
    from courtline.plans import scoring
    t = _t(spark, data_dir)
    log = _log(t)
    model = scoring.newest(t, "lstm", scoring.train_sequence, SQ.load_model)
    roster = SL.slate_roster(log, t.league_schedule, t.teams)
    seqs = FT.latest_sequence(log, FT.eligible_players(log)).filter("complete").join(
        roster.select("personId"), "personId", "left_semi")
    board = scoring.board(t, log, roster, SQ.score_sequences(model, seqs), keep_zeros=False)
    board = board.withColumns({"model": F.lit("lstm"), "createdAt": F.current_timestamp()})
    return R.dedupe_board(board).select("Name", "Team", "Opp", "Game_Date", "Game_Time", "Proj_PTS", "Proj_REB",
                                        "Proj_AST", "Total_PRA")


# --- the nightly run ------------------------------------------------------------

def _run_root(spark, data_dir, run_id):
    import hashlib
    from courtline.session import shared_dir
    key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark).rstrip('/')}/daily/{key}/{run_id}"


def daily_run(spark, data_dir, run_id=None):
    """The whole nightly run (clean log, both boards, ledger, edges, daily
    errors, publication) as resumable stages; one row per stage."""
    import uuid
    from courtline.plans import daily
    return daily.run(spark, data_dir, _run_root(spark, data_dir, run_id or uuid.uuid4().hex[:12]))


def restart_daily_run(spark, data_dir, stop_after="ledger"):
    """A nightly run interrupted after ``stop_after`` and then resumed: the
    stages finished before the stop are reused, the rest run once."""
    import uuid
    from courtline.plans import daily
    root = _run_root(spark, data_dir, uuid.uuid4().hex[:12])
    try:
        daily.run(spark, data_dir, root, stop_after=stop_after)
    except daily.StageStop:
        pass
    return daily.run(spark, data_dir, root)


def _over_under_predictions(t: Tables):
    from courtline.models import per_player as PP
    log = _log(t)
    rows = FT.lag_features(log, keep_date=True)
    labelled = FT.label_over_under(rows, M.first_points_line(t.odds_payloads))
    split = FT.chronological_split(labelled)
    ctx = SL.next_opponent_context(SL.next_game(log, t.league_schedule, t.teams), log)
    return PP.per_player_over_under(split, SL.next_game_vector(log, ctx))


def per_player_over_under(spark, data_dir):
    """Next-game over/under call per player and line from a per-player classifier."""
    preds = _over_under_predictions(_t(spark, data_dir))
    return preds.filter(F.col("kind") == "next").select("personId", "line", "side", "prob_over", "prob_under",
                                                       "confidence")


def classification_report(spark, data_dir):
    """Hold-out accuracy, class balance and confidence of the over/under classifiers per player."""
    from courtline.models import per_player as PP
    return PP.classification_report(_over_under_predictions(_t(spark, data_dir)))


def refresh_over_under_calls(spark, data_dir, least_games=10):
    """Train each player's over/under classifier on the best line available, and put the new calls among the stored ones.

    Returns this run's calls.  A stored call gives way to a new one of the same player and line; all others stay."""
    from courtline.models import per_player as PP
    t = _t(spark, data_dir)
    log = _log(t)
    current = R.current_predictions(t.player_predictions).filter(F.col("model") == "linear")
    lines = M.resolve_lines(current, M.first_points_line(t.odds_payloads))
    rows = FT.lag_features(log, keep_date=True).join(lines, "personId").filter(F.col("line").isNotNull())
    labelled = rows.withColumn("label", (F.col("target") > F.col("line")).cast("int"))
    counts = labelled.groupBy("personId", "line", "source").agg(F.count(F.lit(1)).alias("games"), F.sum("label").alias("overs"))
    counts = counts.filter(F.col("games") >= least_games)
    split = FT.stratified_holdout(labelled.join(counts.select("personId"), "personId", "left_semi"))
    upcoming = SL.next_game_vector(log, SL.next_opponent_context(SL.next_game(log, t.league_schedule, t.teams), log))
    calls = PP.over_under_calls(PP.per_player_over_under(split, upcoming)).join(counts, ["personId", "line"])

    store = snapshot_store(spark, data_dir, "over_under_calls")
    past, release = store.read("calls"), store.new_release()
    store.write(release, "new", calls.select("personId", "line", "source", "games", "overs", "test_games", "test_accuracy",
                                             "over_prob", "under_prob", "prediction", "confidence"))
    new = store.read("new", release)
    kept = new if past is None else past.join(new.select("personId", "line"), ["personId", "line"], "left_anti").unionByName(new)
    store.write(release, "calls", kept)
    store.commit(release)
    return new


def walk_forward_backtest(spark, data_dir, first_month="2025-10-01"):
    """Per month since ``first_month``: the error of a model that knew the past only, beside that of the last-ten mean."""
    import functools
    from courtline.models import backtest as B
    from courtline.session import new_work_dir
    t = _t(spark, data_dir)
    log = _log(t)
    path = new_work_dir(spark, "month-samples")
    B.month_samples(log).write.parquet(path)
    samples = spark.read.parquet(path)
    months = [row[0] for row in samples.filter(F.col("month") >= F.lit(first_month).cast("date")).select("month").distinct().orderBy("month").collect()]
    scored = [B.month_errors(B.predict_month(samples, B.ratings_before(t.team_games, log, month), month)) for month in months]
    columns = "month date, target string, samples long, baseline_mse double, model_mse double"
    return functools.reduce(DataFrame.unionByName, scored) if scored else spark.createDataFrame([], columns)


# --- fetched pages -------------------------------------------------------------

def extract_player_index(spark, data_dir):
    """Names, slugs and last seasons on the newest copies of the fetched index pages."""
    from courtline.sources import scraped
    pages = scraped.newest_pages(_t(spark, data_dir).scraped_pages)
    return scraped.extract_player_index(pages.filter(~F.col("url").rlike(scraped.SEASON_PAGE)), "pageId")


def scraped_season_log(spark, data_dir):
    """One clean, typed game log of active players from the fetched index and season pages."""
    from courtline.sources import scraped
    return scraped.season_log(_t(spark, data_dir).scraped_pages)


# --- landed folders and per-player output --------------------------------------

def read_dataset_folder(spark, data_dir, tables=("player_games", "team_games", "players", "injury_reports")):
    """Scan a landed folder: for each table, its row count and the id and date
    columns picked from the candidate lists."""
    from courtline.sources.folders import describe_folder
    return describe_folder(spark, data_dir, include=tables)


def write_per_player(spark, data_dir):
    """Write the clean log as one folder per player (named from a slug of the
    player's name) in the shared folder; one row per player with its folder
    and row count."""
    import uuid
    from courtline.session import shared_dir
    from courtline.sources.folders import write_per_player as write
    out = f"{shared_dir(spark).rstrip('/')}/per_player/{uuid.uuid4().hex[:12]}"
    return write(_log(_t(spark, data_dir)), out)

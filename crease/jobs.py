"""Ready-to-run jobs: each reads the tables of one data folder and returns a result.

Every function here takes (spark, data_dir), where data_dir holds
`match_info.parquet`, `deliveries.parquet`, `upcoming_fixtures.parquet` and
`csv_uploads.parquet`, and returns a lazy DataFrame with the dashboard's
default parameters. Jobs that must write (stores, models, streams) write under
the session's shared folder (see `crease.session.shared_dir`).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from crease.operators import batting, bowling, filters, form, history, matchups, overview, par, players, quality, ratings, search, sides, standings, teams
from crease.plans import chase_model, feature_trials, forecast_reasons, ingest, winner_model
from crease.session import fresh_dir, shared_dir
from crease.sources.tables import Tables, table_path
from crease.streaming import feed, upserts

# Default selections of the dashboard's global filters.
FOCUS_TEAMS = ["Velmora Tuskers"]


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# Batting ---------------------------------------------------------------------

def batting_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career batting line of every batter with at least five innings."""
    return batting.batting_scorecard(_t(spark, data_dir).deliveries)


def batter_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of every batter in every match, with the match's season."""
    t = _t(spark, data_dir)
    return batting.batter_timeline(t.deliveries, t.matches)


def batter_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per match with the trailing ten-match mean, shown from the third match."""
    return batting.batter_rolling_form(_t(spark, data_dir).deliveries)


def phase_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, balls and strike rate of every batter in powerplay, middle and death overs."""
    return batting.phase_analysis(_t(spark, data_dir).deliveries)


def top_run_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen leading run scorers with at least five innings."""
    return batting.top_run_scorers(_t(spark, data_dir).deliveries)


def qualified_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strike rate and average of the top fifty scorers with at least ten innings."""
    return batting.qualified_batters(_t(spark, data_dir).deliveries)


def compare_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two leading scorers side by side on a 0-100 scale per metric."""
    return batting.compare_batters(_t(spark, data_dir).deliveries)


def season_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen leading scorers over the balls of seasons 2009-2012."""
    t = _t(spark, data_dir)
    return batting.season_top_scorers(t.deliveries, t.matches, 2009, 2012)


def batting_scorecard_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting line of every batter in every season."""
    t = _t(spark, data_dir)
    return batting.batting_scorecard_by_season(t.deliveries, t.matches)


def team_filtered_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen leading scorers over the balls of the focus team's matches."""
    t = _t(spark, data_dir)
    return batting.team_filtered_top_scorers(t.deliveries, t.matches, FOCUS_TEAMS)


# Bowling ---------------------------------------------------------------------

def bowling_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career bowling line with best figures of every bowler with at least ten overs."""
    return bowling.bowling_scorecard(_t(spark, data_dir).deliveries)


def best_bowling_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wicket-taking bowler's best match."""
    return bowling.best_bowling_figures(_t(spark, data_dir).deliveries)


def top_wicket_takers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen leading wicket takers with at least ten overs."""
    return bowling.top_wicket_takers(_t(spark, data_dir).deliveries)


def economy_vs_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economy, wickets, overs and average of every bowler with at least ten overs."""
    return bowling.economy_vs_wickets(_t(spark, data_dir).deliveries)


def bowler_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal balls, runs conceded and wickets of every bowler in every match, with season."""
    t = _t(spark, data_dir)
    return bowling.bowler_timeline(t.deliveries, t.matches)


def dismissal_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each dismissal kind, overall and per bowler."""
    return bowling.dismissal_breakdown(_t(spark, data_dir).deliveries)


def team_bowling_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten leading wicket takers over the balls of the focus team's matches."""
    t = _t(spark, data_dir)
    return bowling.team_bowling_leaders(t.deliveries, t.matches, FOCUS_TEAMS)


# Filters and domains -----------------------------------------------------------

def filter_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows of seasons 2010-2015."""
    return filters.filter_seasons(_t(spark, data_dir).matches, 2010, 2015)


def filter_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows in which the focus team is either side."""
    return filters.filter_teams(_t(spark, data_dir).matches, FOCUS_TEAMS)


def filter_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balls of the focus team's matches in seasons 2010-2015."""
    t = _t(spark, data_dir)
    return filters.filter_deliveries(t.deliveries, filters.filter_matches(t.matches, 2010, 2015, FOCUS_TEAMS))


def decided_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows that produced a winner."""
    return filters.decided_matches(_t(spark, data_dir).matches)


def season_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons present, marking the first and last."""
    return filters.season_domain(_t(spark, data_dir).matches)


def team_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team name with its number of matches."""
    return filters.team_domain(_t(spark, data_dir).matches)


def batter_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every striker name."""
    return filters.batter_domain(_t(spark, data_dir).deliveries)


# Overview ------------------------------------------------------------------

def overview_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten headline figures over all matches and balls."""
    t = _t(spark, data_dir)
    return overview.overview_stats(t.matches, t.deliveries)


def matches_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches in each season, no-results included."""
    return overview.matches_per_season(_t(spark, data_dir).matches)


def toss_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the toss winner won, by toss decision."""
    return overview.toss_impact(_t(spark, data_dir).matches)


def toss_win_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each toss decision's share of the toss winners' wins, with its label."""
    return overview.toss_win_share(_t(spark, data_dir).matches)


# Teams ---------------------------------------------------------------------

def team_win_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played, won, lost and win % of every team over decided matches."""
    return teams.team_win_stats(_t(spark, data_dir).matches)


def filtered_team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team win records over seasons 2016-2023."""
    return teams.filtered_team_records(_t(spark, data_dir).matches, 2016, 2023)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decided meetings and wins of each side for every pair that met."""
    return teams.head_to_head(_t(spark, data_dir).matches)


def team_season_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's decided matches, wins and win % per season."""
    return teams.team_season_performance(_t(spark, data_dir).matches)


def run_rate_by_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-innings mean runs per delivery in each over, with phase bands."""
    return teams.run_rate_by_over(_t(spark, data_dir).deliveries)


def run_rate_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-innings mean runs per delivery per batting team and over."""
    return teams.run_rate_heatmap(_t(spark, data_dir).deliveries)


# History, features and the winner model ----------------------------------------

def prior_team_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each side's decided matches and wins before each decided match."""
    return history.prior_team_win_rate(_t(spark, data_dir).matches).drop("side")


def prior_h2h_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decided match's earlier meetings of its pair and the first-named team's wins."""
    return history.prior_h2h_win_rate(_t(spark, data_dir).matches)


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time features and label of every decided match."""
    return history.training_features(_t(spark, data_dir).matches)


def team_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history win rate of every team (scoring lookup)."""
    return history.team_win_rates(_t(spark, data_dir).matches)


def h2h_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history head-to-head rate of every pair that met (scoring lookup)."""
    return history.h2h_win_rates(_t(spark, data_dir).matches)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of decided matches that keeps the label ratio."""
    labelled = history.labelled_matches(_t(spark, data_dir).matches)
    return history.stratified_split(labelled.select("id", "label"), 0.2, 42)


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the winner model of a data folder is kept, under the shared folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/winner-model-{digest}"


def train_match_winner_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the winner model (or reuse the saved one); hold-out accuracy."""
    return winner_model.train_match_winner_model(spark, _t(spark, data_dir).matches, model_path(spark, data_dir))


def _trained(spark: SparkSession, data_dir: str) -> str:
    path = model_path(spark, data_dir)
    if not winner_model.model_exists(spark, path):
        winner_model.train_match_winner_model(spark, _t(spark, data_dir).matches, path)
    return path


def score_upcoming_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and each side's win probability for every upcoming fixture."""
    path = _trained(spark, data_dir)
    return winner_model.score_fixtures(spark, _t(spark, data_dir).fixtures, path)


def win_probability_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gauge view of every scored fixture: distance from even, favoured, band."""
    return winner_model.win_probability_bands(score_upcoming_fixtures(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained model's feature importances with display labels."""
    return winner_model.feature_importance(spark, _trained(spark, data_dir))


def retrain_winner_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the winner model anew with the uploaded results; each fixture's forecast before and after."""
    matches = upsert_match_uploads(spark, data_dir)
    before = score_upcoming_fixtures(spark, data_dir)
    path = f"{model_path(spark, data_dir)}-with-uploads"
    return winner_model.retrain_and_compare(spark, matches, _t(spark, data_dir).fixtures, path, before)


def simulate_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected points and chance of finishing first, for every team of the coming seasons."""
    chances = score_upcoming_fixtures(spark, data_dir).select("fixture_id", "team1_win_pct")
    fixtures = _t(spark, data_dir).fixtures.select("fixture_id", "season", "team1", "team2").join(chances, "fixture_id")
    return standings.simulate_points_table(upsert_match_uploads(spark, data_dir), fixtures)


# Data quality ------------------------------------------------------------------

def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per consistency rule over the ball-by-ball rows; stores passed and failing rows apart."""
    t = _t(spark, data_dir)
    ingest.set_aside_failures(*quality.quarantine_deliveries(t.deliveries, t.matches), fresh_dir(spark, "validated-deliveries"))
    return quality.validate_deliveries(t.deliveries, t.matches)


def validate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per consistency rule over the match rows; stores passed and failing rows apart."""
    t = _t(spark, data_dir)
    ingest.set_aside_failures(*quality.quarantine_matches(t.matches, t.deliveries), fresh_dir(spark, "validated-matches"))
    return quality.validate_matches(t.matches, t.deliveries)


def dedupe_delivery_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ball-by-ball rows with how many copies arrived."""
    return quality.dedupe_delivery_replays(_t(spark, data_dir).deliveries)


def orphan_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches that have balls but no match row."""
    t = _t(spark, data_dir)
    return quality.orphan_deliveries(t.deliveries, t.matches)


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balls received more than six hours after their match's first ball."""
    return quality.late_deliveries(_t(spark, data_dir).deliveries, 6.0)


def approx_distinct_players_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct batters and bowlers per season."""
    t = _t(spark, data_dir)
    return quality.approx_distinct_players_by_season(t.deliveries, t.matches)


# Loading and storing -------------------------------------------------------------

def ingest_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded match files into a stored table (malformed lines set aside)."""
    out = fresh_dir(spark, "ingest-matches")
    return ingest.ingest_upload_files(spark, _t(spark, data_dir).uploads, "matches", out)


def ingest_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded ball-by-ball files into a stored table (malformed lines set aside)."""
    out = fresh_dir(spark, "ingest-deliveries")
    return ingest.ingest_upload_files(spark, _t(spark, data_dir).uploads, "deliveries", out)


def upsert_match_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match table after merging every uploaded match row, latest upload first."""
    t = _t(spark, data_dir)
    return ingest.upsert_match_uploads(spark, t.matches, t.uploads, fresh_dir(spark, "match-table"))


def refresh_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both tables with every uploaded file applied, in place of the earlier ones; totals per season.

    Every refresh keeps a whole CSV copy of the balls, so these files are compressed.
    """
    t = _t(spark, data_dir)
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    out = f"{shared_dir(spark)}/stored-tables-{digest}"
    return ingest.refresh_stored_tables(spark, t.matches, t.deliveries, t.uploads, out, replace=True, csv_compression="gzip")


def unify_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a player's name with the one chosen; stores the balls under the chosen names."""
    return ingest.unify_player_names(spark, _t(spark, data_dir).deliveries, fresh_dir(spark, "player-names"))


def clean_and_store_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both cleaned tables, the balls by season; returns the stored balls."""
    t = _t(spark, data_dir)
    return ingest.clean_and_store_tables(spark, t.matches, t.deliveries, fresh_dir(spark, "store"))


def export_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both cleaned tables as CSV; rows written per table."""
    t = _t(spark, data_dir)
    return ingest.export_tables_csv(spark, t.matches, t.deliveries, fresh_dir(spark, "export"))


# Streams -------------------------------------------------------------------

def _feed_source(data_dir: str) -> str:
    return feed.single_file_glob(table_path(data_dir, "deliveries"))


def stream_delivery_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ball-by-ball table into season partitions; returns the fed table."""
    work = fresh_dir(spark, "delivery-feed")
    query = feed.start_delivery_feed(
        spark, _feed_source(data_dir), _t(spark, data_dir).matches, f"{work}/table", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return feed.read_delivery_table(spark, f"{work}/table")


def live_innings_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live score of every match innings, kept from the ball-by-ball stream."""
    return feed.keep_running_total(spark, _feed_source(data_dir), feed.LIVE_INNINGS, fresh_dir(spark, "live-innings"))


def streaming_batting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career batting totals kept from the ball-by-ball stream."""
    return feed.keep_running_total(spark, _feed_source(data_dir), feed.BATTING_TOTALS, fresh_dir(spark, "batting-totals"))


def streaming_bowling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career bowling totals kept from the ball-by-ball stream."""
    return feed.keep_running_total(spark, _feed_source(data_dir), feed.BOWLING_TOTALS, fresh_dir(spark, "bowling-totals"))


def stream_match_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match table after streaming every uploaded match file into it."""
    t = _t(spark, data_dir)
    work = fresh_dir(spark, "match-upserts")
    source = feed.single_file_glob(t.path("csv_uploads"))
    query = upserts.start_match_upserts(spark, source, f"{work}/state", f"{work}/checkpoint")
    query.awaitTermination()
    return upserts.current_match_table(spark, t.matches, f"{work}/state")


# Further views ---------------------------------------------------------------

def run_rate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run-rate heatmap as one row per batting team, one column per over."""
    return teams.run_rate_grid(_t(spark, data_dir).deliveries)


def batter_vs_bowler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, balls and dismissals of every batter against every bowler."""
    return matchups.batter_vs_bowler(_t(spark, data_dir).deliveries)


def innings_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and wickets per over of every innings, with running totals."""
    return matchups.innings_progression(_t(spark, data_dir).deliveries)


def season_phase_run_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balls, runs and runs per ball per season and innings phase."""
    t = _t(spark, data_dir)
    return matchups.season_phase_run_rates(t.deliveries, t.matches)


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and balls added by each pair of batters together in every innings."""
    return matchups.partnerships(_t(spark, data_dir).deliveries)


def fall_of_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team score, over and ball at each dismissal of every innings."""
    return matchups.fall_of_wickets(_t(spark, data_dir).deliveries)


def delivery_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ball-by-ball rows that break a rule, with the rules they break."""
    t = _t(spark, data_dir)
    return quality.quarantine_deliveries(t.deliveries, t.matches)[1]


def match_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows that break a rule, with the rules they break."""
    t = _t(spark, data_dir)
    return quality.quarantine_matches(t.matches, t.deliveries)[1]


# Archive and grounds -------------------------------------------------------------

def read_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive's whole CSV files: store the cleaned matches, return the balls with match details."""
    matches, balls = ingest.read_archive(spark.read.parquet(f"{data_dir}/csv_files.parquet"))
    matches.write.parquet(f"{fresh_dir(spark, 'archive')}/matches")
    return balls


def bowler_phase_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balls, runs conceded, wickets and economy of every bowler in powerplay, middle and death overs."""
    return matchups.bowler_phase_analysis(_t(spark, data_dir).deliveries)


def venue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-innings scores and wins of the side batting first, for every venue."""
    t = _t(spark, data_dir)
    return matchups.venue_breakdown(t.matches, t.deliveries)


# Search, ratings and form ----------------------------------------------------------

def player_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five players nearest to every player's name typed without its fifth letter."""
    shared_dir(spark)  # lineage is cut there
    names = players.player_names(_t(spark, data_dir).deliveries).select("player").distinct().checkpoint()
    return search.find_players(search.typed_wrong(names), names)


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of all teams by their results and the strength of their opponents."""
    shared_dir(spark)  # lineage is cut there
    return ratings.team_strength(_t(spark, data_dir).matches)


def batter_form_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batter's career, cut into spells of matches with a steady average."""
    return form.batter_form_changes(_t(spark, data_dir).deliveries)


def par_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of first-innings scores after each over, per season and over all seasons."""
    t = _t(spark, data_dir)
    return par.par_scores(par.score_counts(t.matches, t.deliveries))


def bowler_dot_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of dot balls and of boundaries conceded by every bowler in each innings phase."""
    return bowling.bowler_dot_balls(_t(spark, data_dir).deliveries)


def live_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every season's points table after streaming in all uploaded match files, corrections applied."""
    return standings.points_table(stream_match_upserts(spark, data_dir))


def explain_fixture_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature moves the forecast of every upcoming fixture."""
    return forecast_reasons.explain_fixture_forecasts(spark, _t(spark, data_dir).fixtures, _trained(spark, data_dir))


def backtest_winner_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of the matches since 2020 by a model of the earlier ones, before and after calibration."""
    return winner_model.backtest_winner_model(spark, _t(spark, data_dir).matches, fresh_dir(spark, "backtest"))


def form_and_venue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match's forecast by the winner model as it is, and with recent form and the record at the venue."""
    matches = _t(spark, data_dir).matches
    return feature_trials.compare_features(spark, matches, sides.form_and_venue(matches), fresh_dir(spark, "form-and-venue"))


def squad_ratings_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match's forecast by the winner model as it is, and with ratings of both sides' squads."""
    t = _t(spark, data_dir)
    work = fresh_dir(spark, "squad-ratings")
    sides.player_lines(t.deliveries).write.parquet(f"{work}/player_lines")
    squads = sides.squad_strength(t.matches, spark.read.parquet(f"{work}/player_lines"))
    return feature_trials.compare_features(spark, t.matches, squads, work)


def chase_win_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chasing side's chance of reaching its target, after every over of every chase."""
    t = _t(spark, data_dir)
    shared_dir(spark)  # lineage is cut there
    return chase_model.chase_win_chances(chase_model.chase_states(t.matches, t.deliveries))

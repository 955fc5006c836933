"""Dashboard pages: every result a page shows, for one filter choice.

A selection is a season range and a team list. Matches are filtered first;
balls follow through a semi join, so every table on a page is computed from
the same selected matches. A page is a dict of named DataFrames. The batting
and bowling pages first reduce the selected balls to per-(player, match)
lines and write them once to the shared folder (a checkpoint), so their many
sections read those lines instead of every ball; everything else is lazy.
`page_rows` flattens a page into (section, row as JSON) for transport.

The batter or bowler of a page's deep-dive defaults to the selection's
leader. The leader is a one-row DataFrame joined back (a semi join), never a
value collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators import batting, bowling, overview, teams
from crease.operators.cleaning import match_seasons
from crease.operators.filters import filter_deliveries, filter_matches
from crease.session import shared_dir


@dataclass(frozen=True)
class Selection:
    """The global filters: seasons lo..hi (inclusive) and teams (empty = all)."""

    lo: int | None = None
    hi: int | None = None
    teams: tuple[str, ...] = field(default_factory=tuple)


def selected(matches: DataFrame, deliveries: DataFrame, sel: Selection) -> tuple[DataFrame, DataFrame]:
    m = filter_matches(matches, sel.lo, sel.hi, list(sel.teams))
    return m, filter_deliveries(deliveries, m, sel.lo, sel.hi)


def overview_page(matches: DataFrame, deliveries: DataFrame, sel: Selection) -> dict[str, DataFrame]:
    """Headline figures, matches per season and toss impact of a selection.

    The headline is empty (no row) when no match is selected, which is how
    the page stops.
    """
    m, d = selected(matches, deliveries, sel)
    headline = overview.overview_stats(m, d).where(F.col("total_matches") > 0)
    return {
        "headline": headline,
        "matches_per_season": overview.matches_per_season(m),
        "toss_impact": overview.toss_impact(m),
        "toss_win_share": overview.toss_win_share(m),
    }


def _only(df: DataFrame, chosen: DataFrame, col: str) -> DataFrame:
    return df.join(chosen.select(col), col, "left_semi")


def batting_page(matches: DataFrame, deliveries: DataFrame, sel: Selection, batsman: str | None = None,
                 p1: str | None = None, p2: str | None = None) -> dict[str, DataFrame]:
    """Scorecard, leaders, scatter, a batter's timeline, form and phases, comparison."""
    m, d = selected(matches, deliveries, sel)
    # One pass over the selected balls: per-(batter, match) lines, written
    # once to the shared folder. The scorecard, leaders, scatter and
    # comparison all come from these lines instead of re-reading the balls.
    shared_dir(d.sparkSession)
    lines = batting.batter_match_lines(d).checkpoint(eager=True)
    everyone = batting.scorecard_from_lines(lines, 1)
    card = everyone.where(F.col("innings") >= 5)
    order = [F.desc("runs"), F.asc("batsman")]
    top = batting.top_by(card, 15, order).select("rank", "batsman", "runs", "innings")
    if batsman is None:
        focus = top.where(F.col("rank") == 1).select("batsman")
    else:
        focus = d.sparkSession.createDataFrame([(batsman,)], "batsman string")
    focus_balls = _only(d, focus, "batsman")
    return {
        "scorecard": card,
        "top_run_scorers": top,
        "qualified_batters": batting.top_by(everyone.where(F.col("innings") >= 10), 50, order).select(
            "rank", "batsman", "average", "strike_rate", "runs", "innings"
        ),
        "timeline": batting.batter_timeline(focus_balls, m),
        "rolling_form": batting.batter_rolling_form(focus_balls),
        "phases": batting.phase_analysis(focus_balls),
        "comparison": batting.compare_on_scorecard(card, p1, p2),
    }


def bowling_page(matches: DataFrame, deliveries: DataFrame, sel: Selection,
                 bowler: str | None = None) -> dict[str, DataFrame]:
    """Scorecard with best figures, leaders, economy scatter, deep-dive, dismissals."""
    m, d = selected(matches, deliveries, sel)
    # One pass over the selected balls for per-(bowler, match) lines, written
    # once to the shared folder; the career sections and the deep-dive
    # timeline come from them. Only the dismissal kinds need the balls again.
    shared_dir(d.sparkSession)
    lines = bowling.bowler_match_lines(d).checkpoint(eager=True)
    card = bowling.scorecard_from_lines(lines, 10)
    top = bowling.top_by(card, 15, [F.desc("wickets"), F.asc("bowler")]).select("rank", "bowler", "wickets", "overs")
    if bowler is None:
        focus = top.where(F.col("rank") == 1).select("bowler")
    else:
        focus = d.sparkSession.createDataFrame([(bowler,)], "bowler string")
    seasons = match_seasons(m).withColumnRenamed("id", "match_id")
    timeline = _only(lines, focus, "bowler").join(seasons, "match_id", "left").select(
        "bowler", "match_id", "legal_balls", "runs_conceded", "wickets", "season"
    )
    breakdown = bowling.dismissal_breakdown(d)
    return {
        "scorecard": card,
        "top_wicket_takers": top,
        "economy_vs_wickets": card.select("bowler", "economy", "wickets", "overs", "average"),
        "bowler_timeline": timeline,
        "bowler_dismissals": _only(breakdown, focus, "bowler"),
        "dismissal_breakdown": breakdown,
    }


def teams_page(matches: DataFrame, deliveries: DataFrame, sel: Selection, team: str | None = None,
               rival: str | None = None) -> dict[str, DataFrame]:
    """Win records, head-to-head, season trend, run rate by over and its heatmap."""
    m, d = selected(matches, deliveries, sel)
    focus = team or (sel.teams[0] if sel.teams else None)
    page = {
        "win_records": teams.team_win_stats(m),
        "head_to_head": teams.head_to_head(m),
        "season_trend": teams.team_season_performance(m, focus),
        "run_rate_by_over": teams.run_rate_by_over(d, focus),
        "run_rate_heatmap": teams.run_rate_heatmap(d),
    }
    if focus is not None and rival is not None:
        page["pair"] = teams.head_to_head(m, focus, rival)
    return page


def page_rows(page: dict[str, DataFrame]) -> DataFrame:
    """A page as one DataFrame: (section, row) with each row as JSON text."""
    parts = [df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("row")) for name, df in page.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) of the overview headline for seasons
# 2012-2019 and the team 'Velmora Tuskers'.

OVERVIEW_PAGE_SQL = """
WITH sm AS (SELECT * FROM match_info WHERE season BETWEEN 2012 AND 2019
              AND (team1 IN ('Velmora Tuskers') OR team2 IN ('Velmora Tuskers'))),
sd AS (SELECT * FROM deliveries WHERE match_id IN (SELECT id FROM sm)),
m AS (SELECT COUNT(DISTINCT id) AS total_matches, list_sort(list_distinct(list(season))) AS seasons FROM sm),
t AS (SELECT list_sort(list_distinct(list(team))) AS teams FROM (SELECT team1 AS team FROM sm UNION ALL SELECT team2 FROM sm)),
b AS (SELECT COALESCE(SUM(total_runs), 0)::BIGINT AS total_runs,
             COUNT(*) FILTER (WHERE player_dismissed IS NOT NULL AND player_dismissed <> '') AS total_wickets,
             COUNT(*) FILTER (WHERE batsman_runs = 6) AS total_sixes,
             COUNT(*) FILTER (WHERE batsman_runs = 4) AS total_fours FROM sd),
f AS (SELECT round_even(AVG(s) * 10, 0) / 10 AS avg_first_innings_score FROM
        (SELECT match_id, SUM(total_runs) AS s FROM sd WHERE inning = 1 GROUP BY 1))
SELECT m.total_matches, m.seasons, len(m.seasons)::INT AS total_seasons, t.teams, len(t.teams)::INT AS total_teams,
       b.total_runs, b.total_wickets, b.total_sixes, b.total_fours, f.avg_first_innings_score
FROM m, t, b, f WHERE m.total_matches > 0
"""

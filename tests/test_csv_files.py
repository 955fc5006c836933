"""Reading the two raw CSV files by header name."""

from __future__ import annotations

import pytest
from crease.sources.csv_files import read_csv_tables
from crease.sources.tables import MissingColumnError


def test_reordered_columns_tokens_and_float_integers(spark, tmp_path):
    # Made-up files: columns in another order, NA cells, '12.0' integers,
    # deliveries keyed by id, matches without margin columns.
    (tmp_path / "m.csv").write_text("team2,id,season,team1,winner\nB,1,2008.0,A,NA\n")
    (tmp_path / "d.csv").write_text(
        "id,inning,over,batsman,bowler,total_runs,player_dismissed\n1,1,3.0,a1,b9,4,\n"
    )
    m, d = read_csv_tables(spark, str(tmp_path / "m.csv"), str(tmp_path / "d.csv"))
    row = m.first()
    assert (row.id, row.season, row.team1, row.team2, row.winner, row.win_by_runs, row.win_by_wickets) == (
        1, 2008, "A", "B", "No Result", 0, 0
    )
    ball = d.first()
    assert (ball.match_id, ball.over, ball.total_runs, ball.player_dismissed, ball.fielder) == (1, 3, 4, "", "")


def test_missing_required_column_fails_early(spark, tmp_path):
    (tmp_path / "m.csv").write_text("id,team1,team2\n1,A,B\n")
    (tmp_path / "d.csv").write_text("match_id,inning,over,batsman,bowler,total_runs\n1,1,1,a,b,0\n")
    with pytest.raises(MissingColumnError):
        read_csv_tables(spark, str(tmp_path / "m.csv"), str(tmp_path / "d.csv"))


# Made-up lines and files with every placement of quotes.
QUOTED = ['a,b', '"a,b",c', '"",x', '"""",x', '"""x""",y', '"a""b",""', 'x"y"z,1', ',,', '"a",', ',"a"', 'é,"ü,""ö"""', '""""""', '"\\",\\']

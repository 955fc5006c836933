"""Declared schemas of the cricket tables.

Every reader binds columns by name and casts to these types, so a file with
reordered, missing or extra columns is either normalised or rejected early.
"""

from __future__ import annotations

from pyspark.sql import types as T

MATCH_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("team1", T.StringType()),
        T.StructField("team2", T.StringType()),
        T.StructField("toss_winner", T.StringType()),
        T.StructField("toss_decision", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("dl_applied", T.IntegerType()),
        T.StructField("winner", T.StringType()),
        T.StructField("win_by_runs", T.IntegerType()),
        T.StructField("win_by_wickets", T.IntegerType()),
        T.StructField("player_of_match", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("umpire1", T.StringType()),
        T.StructField("umpire2", T.StringType()),
    ]
)

# Match rows of uploaded files, with what decides which upload of an id is the latest.
UPLOADED_MATCH_SCHEMA = T.StructType(
    [*MATCH_SCHEMA, T.StructField("line_id", T.LongType()), T.StructField("uploaded_at", T.TimestampType())]
)

# Ball-by-ball columns as the scoring files carry them; the live feed adds
# received_at (see DELIVERY_FEED_SCHEMA).
DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("inning", T.IntegerType()),
        T.StructField("batting_team", T.StringType()),
        T.StructField("bowling_team", T.StringType()),
        T.StructField("over", T.IntegerType()),
        T.StructField("ball", T.IntegerType()),
        T.StructField("batsman", T.StringType()),
        T.StructField("non_striker", T.StringType()),
        T.StructField("bowler", T.StringType()),
        T.StructField("is_super_over", T.IntegerType()),
        T.StructField("wide_runs", T.IntegerType()),
        T.StructField("bye_runs", T.IntegerType()),
        T.StructField("legbye_runs", T.IntegerType()),
        T.StructField("noball_runs", T.IntegerType()),
        T.StructField("penalty_runs", T.IntegerType()),
        T.StructField("batsman_runs", T.IntegerType()),
        T.StructField("extra_runs", T.IntegerType()),
        T.StructField("total_runs", T.IntegerType()),
        T.StructField("player_dismissed", T.StringType()),
        T.StructField("dismissal_kind", T.StringType()),
        T.StructField("fielder", T.StringType()),
    ]
)

DELIVERY_FEED_SCHEMA = T.StructType(
    DELIVERY_SCHEMA.fields + [T.StructField("received_at", T.TimestampType())]
)

FIXTURE_SCHEMA = T.StructType(
    [
        T.StructField("fixture_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("scheduled_at", T.TimestampType()),
        T.StructField("team1", T.StringType()),
        T.StructField("team2", T.StringType()),
        T.StructField("toss_winner", T.StringType()),
        T.StructField("toss_decision", T.StringType()),
    ]
)

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

MATCH_COLUMNS = [f.name for f in MATCH_SCHEMA.fields]
DELIVERY_COLUMNS = [f.name for f in DELIVERY_SCHEMA.fields]
DELIVERY_FEED_COLUMNS = [f.name for f in DELIVERY_FEED_SCHEMA.fields]

# Columns without which no query can run.
MATCH_REQUIRED = ["id", "season", "team1", "team2"]
DELIVERY_REQUIRED = ["match_id", "inning", "over", "batsman", "bowler", "total_runs"]

# Integer-typed columns, used when text input has to be typed.
MATCH_INT_COLUMNS = [f.name for f in MATCH_SCHEMA.fields if not isinstance(f.dataType, T.StringType)]
DELIVERY_INT_COLUMNS = [
    f.name for f in DELIVERY_SCHEMA.fields if not isinstance(f.dataType, T.StringType)
]

"""Column expressions shared by every query.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dismissal kinds credited to the bowler; run outs, retirements and
# obstruction are not.
BOWLER_WICKET_KINDS = ["caught", "bowled", "lbw", "caught and bowled", "stumped", "hit wicket"]

# Value written in match_info.winner when a match produced no result.
NO_RESULT = "No Result"

# Innings phases by over number (1-based): label and display order.
POWERPLAY = "Powerplay (1-6)"
MIDDLE = "Middle (7-15)"
DEATH = "Death (16-20)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: str | Column, digits: int) -> Column:
    """Round half to even at `digits` decimals: rint(x * 10^d) / 10^d.

    Spark's round() rounds ties up and bround() works on the decimal value;
    scaling and rint matches the half-to-even rounding of array libraries on
    the binary double, which is what the scorecards promise.
    """
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL (ANSI-safe)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct(num: str | Column, den: str | Column) -> Column:
    """num / den * 100, dividing first, NULL on a zero denominator."""
    return ratio(num, den) * F.lit(100.0)


def non_empty(c: str | Column) -> Column:
    """True when a text value is neither NULL nor the empty string."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def is_empty(c: str | Column) -> Column:
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def is_bowler_wicket(kind: str | Column = "dismissal_kind") -> Column:
    """A dismissal credited to the bowler (exact, case-sensitive kinds)."""
    return F.coalesce(col(kind).isin(BOWLER_WICKET_KINDS), F.lit(False))


def is_legal(wide: str | Column = "wide_runs", noball: str | Column = "noball_runs") -> Column:
    """A legal delivery: neither a wide nor a no-ball."""
    return F.coalesce((col(wide) == 0) & (col(noball) == 0), F.lit(False))


def is_decided(winner: str | Column = "winner") -> Column:
    """A match that produced a winner: not NULL and not 'No Result'."""
    w = col(winner)
    return w.isNotNull() & (w != F.lit(NO_RESULT))


def phase(over: str | Column = "over") -> Column:
    """Innings phase of an over; NULL or overs past 20 fall in the last."""
    o = col(over)
    return F.when(o <= 6, F.lit(POWERPLAY)).when(o <= 15, F.lit(MIDDLE)).otherwise(F.lit(DEATH))


def phase_order(over: str | Column = "over") -> Column:
    o = col(over)
    return F.when(o <= 6, F.lit(1)).when(o <= 15, F.lit(2)).otherwise(F.lit(3))


def over_band(over: str | Column = "over") -> Column:
    """'Powerplay' for overs 1-6, 'Death' for 16-20, NULL in between."""
    o = col(over)
    return F.when(o.between(1, 6), F.lit("Powerplay")).when(o.between(16, 20), F.lit("Death"))


def count_when(cond: Column) -> Column:
    """Number of rows where cond is true (NULL counts as false), as bigint."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def sum_long(c: str | Column) -> Column:
    """Sum as bigint, 0 over no rows."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast("long")


def cricket_overs(legal_balls: str | Column) -> Column:
    """Legal balls in cricket notation 'O.B' (64 balls is '10.4')."""
    b = col(legal_balls)
    return F.concat(F.floor(b / 6).cast("long").cast("string"), F.lit("."), (b % 6).cast("string"))


def decimal_overs(legal_balls: str | Column) -> Column:
    """Legal balls / 6 rounded half to even at 1 decimal (63 balls is 10.5)."""
    return rnd(col(legal_balls).cast("double") / F.lit(6.0), 1)


def venue_name(c: str | Column) -> Column:
    """A venue's name with its spacing made regular: single spaces, none before a comma or at the ends."""
    return F.trim(F.regexp_replace(F.regexp_replace(col(c), " +", " "), " ,", ","))

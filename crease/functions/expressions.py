"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Ratios are computed in exact integer arithmetic and rounded
half away from zero, so ``23 / 40`` gives ``0.58`` whatever the floating-point
representation of ``0.575`` would suggest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# extra_type values whose delivery counts as a ball faced in an innings card.
INNINGS_BALL_TYPES = ("No Extras", "Byes", "byes", "Legbyes", "legbyes")
# A season's balls faced also count no-balls.
SEASON_BALL_TYPES = INNINGS_BALL_TYPES + ("Noballs", "noballs")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (0 for none, never null)."""
    return F.count(F.when(cond, F.lit(1)))


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(col(c), F.lit(0))


def half_up(num: Column | str, den: Column | str, places: int = 2, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half away from zero to ``places`` decimals.

    Operands are integers; the result is a double, or null when ``den`` is 0
    or either operand is null.  The quotient is formed as an integer division
    of ``2 * scale * 10**places * num + den`` by ``2 * den`` (on magnitudes), which
    is exact, unlike rounding a floating-point quotient.
    """
    n, d = col(num).cast("long"), col(den).cast("long")
    q = 10 ** places
    mag_n = F.abs(n) * F.lit(2 * scale * q) + F.abs(d)
    mag_d = F.abs(d) * 2
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    rounded = F.when(d != 0, sign * int_div(mag_n, mag_d))
    return (rounded.cast("double") / F.lit(float(q))).cast("double")


def int_div(a: Column, b: Column) -> Column:
    """Integer quotient of non-negative longs; exact below 2**53."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def ratio_or_zero(num: Column | str, den: Column | str, places: int = 2, scale: int = 1) -> Column:
    """Like :func:`half_up`, but 0 when either operand is 0 or null."""
    n, d = col(num), col(den)
    return F.when((n != 0) & (d != 0), half_up(n, d, places, scale)).otherwise(F.lit(0.0))


def ratio_or_null(num: Column | str, den: Column | str, places: int = 2, scale: int = 1) -> Column:
    """Like :func:`half_up`; null when the divisor is 0 or null, 0 for a null numerator."""
    return half_up(zero_if_null(num), den, places, scale)


def overs_text(legal_balls: Column | str) -> Column:
    """Legal balls in cricket notation: ``o`` or ``o.b`` with ``b`` balls of a part over."""
    b = col(legal_balls)
    o = (b / 6).cast("long").cast("string")
    return F.when(b % 6 == 0, o).otherwise(F.concat(o, F.lit("."), (b % 6).cast("string")))


def figures(wickets: Column | str, runs: Column | str) -> Column:
    """Bowling figures ``wickets/runs``; null if either part is null."""
    return F.concat(col(wickets).cast("string"), F.lit("/"), col(runs).cast("string"))


def legal_ball(wides: str = "wides", noballs: str = "noballs") -> Column:
    """A delivery that counts toward the over: neither a wide nor a no-ball."""
    return (zero_if_null(wides) == 0) & (zero_if_null(noballs) == 0)


def normalised_out_type(c: str = "out_type") -> Column:
    return F.lower(F.trim(F.col(c)))


def is_batter_dismissal(out_col: str = "player_out", type_col: str = "out_type") -> Column:
    """A dismissal that ends an innings: someone is out and it is not retired hurt.

    The comparison follows SQL: a null ``out_type`` is not a known dismissal.
    """
    return F.col(out_col).isNotNull() & (normalised_out_type(type_col) != "retired hurt")

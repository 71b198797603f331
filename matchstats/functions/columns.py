"""Scalar column expressions: dates, age groups, rounding and safe rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age brackets: label and exclusive upper bound, youngest first (left-closed cuts).
AGE_BRACKETS = (
    ("Under 20", 20),
    ("20-22", 23),
    ("23-25", 26),
    ("26-28", 29),
    ("29-31", 32),
    ("32-34", 35),
    ("35+", None),
)

# Age cohorts: label and inclusive (lower, upper] bounds (right-closed cuts).
AGE_COHORTS = (
    ("Young (Under 23)", 0, 22),
    ("Prime (23-26)", 22, 26),
    ("Experienced (27-30)", 26, 30),
    ("Veteran (30+)", 30, 100),
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_date(c: str | Column = "tourney_date") -> Column:
    """An integer ``yyyyMMdd`` date as a DateType; null when null or not a real day."""
    return F.try_to_date(_col(c).cast("string"), "yyyyMMdd")


def season_from_prefix(c: str | Column = "tourney_date") -> Column:
    """The first four digits of the date as an integer, without checking the day."""
    return F.substring(_col(c).cast("string"), 1, 4).try_cast("int")


def age_bracket(c: str | Column = "age") -> Column:
    """Left-closed age bracket label; null for a null age."""
    age = _col(c)
    expr = None
    for label, upper in AGE_BRACKETS:
        cond = age.isNotNull() if upper is None else age < upper
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def bracket_order(c: str | Column = "age_bracket") -> Column:
    """Position 1..7 of an age bracket label."""
    label = _col(c)
    expr = None
    for i, (name, _) in enumerate(AGE_BRACKETS, start=1):
        expr = F.when(label == name, i) if expr is None else expr.when(label == name, i)
    return expr


def age_cohort(c: str | Column = "age") -> Column:
    """Right-closed age cohort label; null outside (0, 100]."""
    age = _col(c)
    expr = None
    for label, lower, upper in AGE_COHORTS:
        cond = (age > lower) & (age <= upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def whole_age(c: str | Column = "age") -> Column:
    """Age truncated towards zero to an integer (22.9 gives 22)."""
    return _col(c).cast("int")


def round_half_even(c: str | Column, places: int = 3) -> Column:
    """Round to ``places`` decimals with halves to even, as NumPy rounds (9/16 gives 0.562)."""
    scale = 10.0**places
    return F.rint(_col(c) * scale) / scale


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, null when the denominator is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def last_name(c: str | Column = "player_name") -> Column:
    """Last word of a name; null if it has none."""
    return F.nullif(F.regexp_extract(_col(c), r"(\S+)\s*$", 1), F.lit(""))


def name_slug(c: str | Column = "player_name") -> Column:
    """Lower-case name with every space turned into an underscore, as used in file names."""
    return F.translate(F.lower(_col(c)), " ", "_")


def name_heading(c: str | Column = "player_name") -> Column:
    """Upper-case name, as printed above a player's report."""
    return F.upper(_col(c))


def sdi_class(c: str | Column = "SDI") -> Column:
    """All-court below 0.05, specialist above 0.10, intermediate in between (both ends included)."""
    sdi = _col(c)
    return (
        F.when(sdi < 0.05, "all_court")
        .when(sdi > 0.10, "specialist")
        .when(sdi.isNotNull(), "intermediate")
    )


def uses_history(c: str | Column = "feature") -> Column:
    """Whether a feature name refers to surface or form history (case-insensitive)."""
    name = F.lower(_col(c))
    return name.contains("surface") | name.contains("form")


def hash_bucket(c: str | Column, buckets: int) -> Column:
    """A stable bucket 0..buckets-1 of a key, for partitioning tables that are updated in place."""
    return F.pmod(F.xxhash64(_col(c)), F.lit(buckets)).cast("int")

"""Finding names that differ by at most two typing errors, without comparing all pairs.

Two names within two edits of each other become equal when at most two characters are
deleted from each. So every name is listed under all its shortened forms, names that share
one are candidates, and only these are compared.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MOST_EDITS = 2


def plain_name(name: str | None) -> str | None:
    """The name in lower case without combining marks, with one space for everything but letters and digits."""
    if name is None:
        return None
    kinds = [(c, unicodedata.category(c)) for c in unicodedata.normalize("NFD", name)]
    letters = [c if kind[0] == "L" or kind == "Nd" else " " for c, kind in kinds if kind[0] != "M"]
    return " ".join("".join(letters).lower().split())


@F.pandas_udf(StringType())
def plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def shortened_forms(c: str, most: int = MOST_EDITS) -> Column:
    """The value itself and all forms of it with up to ``most`` characters deleted."""

    def without_one(form: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.char_length(form)), lambda i: i > 0)
        return F.transform(places, lambda i: F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.char_length(form))))

    forms = latest = F.array(F.col(c))
    for _ in range(most):
        latest = F.array_distinct(F.flatten(F.transform(latest, without_one)))
        forms = F.array_union(forms, latest)
    return forms


def near_names(left: DataFrame, right: DataFrame, most: int = MOST_EDITS) -> DataFrame:
    """Pairs (name, other, edits) of names from both sides that are at most ``most`` edits apart.

    Both sides have a column ``name``; null names match nothing. The forms are joined by their
    hashes, and the edits decide. A name has a hundred forms or more, which Spark's size estimate
    leaves out, so both sides are shuffled and neither is broadcast.
    """

    def listed(names: DataFrame, out: str) -> DataFrame:
        names = names.select(F.col("name").alias(out)).where(F.col(out).isNotNull()).distinct()
        return names.select(out, F.explode(F.transform(shortened_forms(out, most), lambda form: F.xxhash64(form))).alias("form"))

    pairs = listed(left, "name").join(listed(right, "other").hint("merge"), "form").select("name", "other").distinct()
    return pairs.withColumn("edits", F.levenshtein("name", "other", most)).where("edits >= 0")

"""Map spellings that are equal under a collation to one canonical spelling.

Collated string comparison is slow, and a name appears in many lists. Each distinct spelling is
therefore canonicalized once, on the small side of the joins, so lists can compare plain strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollbook.functions.lists import collation_keys
from rollbook.operators.skew import is_broadcastable, salted_join


def canonical_column_name(column: str) -> str:
    return f"{column}_class"


def find_canonical_spellings(df: DataFrame, column: str, collation: str) -> DataFrame:
    """Map each non-canonical ``spelling`` to its ``smallest`` equivalent under the collation."""
    spelling = col("spelling")
    spellings = df.select(col(column).alias("spelling")).dropna()
    if is_broadcastable(df):
        # For broadcast-sized input, a single partition is faster than two shuffles.
        spellings = spellings.coalesce(1)
    keyed = spellings.distinct().select(spelling, *collation_keys(spelling, collation))
    # Put the collated key last so that the sort only uses it as a tiebreaker.
    collation_window = Window.partitionBy(*keyed.columns[:0:-1])
    mapping = keyed.select(
        spelling, F.min(spelling).over(collation_window).alias("smallest")
    )
    return mapping.where(spelling != col("smallest"))


def with_canonical_spelling(
    df: DataFrame, column: str, collation: str | None
) -> DataFrame:
    """Add the canonical spelling as ``canonical_column_name(column)``; null if already canonical.

    Returns ``df`` unchanged if no collation is given.
    """
    if not collation:
        return df
    mapping = find_canonical_spellings(df, column, collation).toDF(
        column, canonical_column_name(column)
    )
    return salted_join(df, mapping, column, "left")

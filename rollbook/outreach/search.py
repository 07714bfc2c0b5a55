"""Keyword search over activity subjects and details."""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    translate,
)

from rollbook.functions.lists import distinct_list, join_list
from rollbook.functions.text import compute_once
from rollbook.operators.participants import get_activity_links
from rollbook.operators.selection import live
from rollbook.operators.skew import ensure_min_parallelism
from rollbook.schemas import TARGET
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import materialize

# Default search terms, which find mentions of home repairs.
REPAIR_WORDS = ("damp", "heating", "lock")

_WORD_CHARACTER = "[A-Za-z0-9]"


def activity_search(
    spark: SparkSession, data: TableSource, words: Sequence[str] = REPAIR_WORDS
) -> DataFrame:
    """Return the live activities that contain any of ``words``, with hit counts and target names.

    Matches whole words only and ignores ASCII case. Markup is searched as plain text.
    """
    if not words or not all(
        re.fullmatch(f"{_WORD_CHARACTER}+", word) for word in words
    ):
        raise ValueError(
            f"search words must consist of ASCII letters and digits: {words!r}"
        )
    tables = Tables.of(spark, data)
    pattern = f"(?i)(?<!{_WORD_CHARACTER})(?:{'|'.join(words)})(?!{_WORD_CHARACTER})"
    text = concat_ws(" ", "subject", "details")
    lowercase_hits = transform(
        "found", lambda hit: translate(hit, ascii_uppercase, ascii_lowercase)
    )
    matches = materialize(
        ensure_min_parallelism(live(tables.activities))
        .withColumn("found", compute_once(regexp_extract_all(text, lit(pattern), 0)))
        .where(size("found") > 0)
        .select(
            "activity_id",
            size("found").cast("long").alias("hits"),
            join_list(sort_array(array_distinct(lowercase_hits)), ",").alias(
                "matched_words"
            ),
        )
    )
    links = get_activity_links(tables, matches.select("activity_id"), TARGET)
    target_names = (
        tables.join_by_contact(links, tables.contacts)
        .groupBy("activity_id")
        .agg(distinct_list(col("sort_name")).alias("target_name"))
    )
    return matches.join(target_names, "activity_id", "left")

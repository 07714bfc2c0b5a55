"""Delimited lists: a group's distinct values, sorted and joined into one string."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    bit_xor,
    collate,
    collect_set,
    count,
    get,
    lit,
    nvl,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rollbook.functions.text import fold_case_and_accents

SEPARATOR = "\n\n;"

# Ignores case, accents and trailing spaces when comparing strings.
LENIENT_COLLATION = "UNICODE_CI_AI_RTRIM"


def join_list(values: Column, separator: str = SEPARATOR) -> Column:
    """Join an array into a delimited list. An empty array gives null; ``[""]`` gives ``""``."""
    return when(size(values) > 0, array_join(values.cast("array<string>"), separator))


def split_list(text: Column, separator: str = SEPARATOR) -> Column:
    """Split a delimited list into an array, keeping empty items."""
    return split(text, re.escape(separator), -1)


def list_length(item_length: Column, separator: str = SEPARATOR) -> Column:
    """Aggregate item lengths into the length of a group's delimited list, without building it."""
    return F.sum(item_length + len(separator)) - len(separator)


def item_count_exceeding(limit_bytes: int, separator: str = SEPARATOR) -> int:
    """Return an item count at which a list must exceed ``limit_bytes``, even with all items empty."""
    return limit_bytes // len(separator) + 2


def set_digest(column: str) -> Column:
    """Aggregate already distinct values into a count and a 128-bit hash that match for equal sets.

    Partial aggregates merge across tasks, so sets of any size can be compared without collecting.
    """
    return array(
        count(column), *[bit_xor(xxhash64(column, lit(seed))) for seed in range(2)]
    )


def format_distinct_list(
    values: Column, separator: str = SEPARATOR, classes: Column | None = None
) -> Column:
    """Join an array's distinct non-null values into a sorted list, or null if there are none.

    Strings sort by code point and numbers numerically. ``classes`` holds each value's equivalence
    class, as a representative value or null. Only the smallest value in each class is kept.
    """
    distinct = array_distinct(values)
    if classes is not None:
        distinct_by_class = _deduplicate_by_keys(values, zip_with(classes, values, nvl))
        distinct = when(array_max(classes).isNotNull(), distinct_by_class).otherwise(
            distinct
        )
    joined = array_join(sort_array(distinct).cast("array<string>"), separator)
    return when(array_max(values).isNotNull(), joined)


def distinct_list(
    value: Column, separator: str = SEPARATOR, collation: str | None = None
) -> Column:
    """Aggregate a group's distinct values into a delimited list; see ``format_distinct_list``.

    Duplicates are dropped before the shuffle, so a task holds little more than the list it returns.
    ``collation`` keys are recomputed for every list, so ``distinct_list_by_class`` is faster when
    values recur across groups.
    """
    values = collect_set(value)
    if collation:
        keys = transform(values, lambda text: struct(*collation_keys(text, collation)))
        values = _deduplicate_by_keys(values, keys)
    return format_distinct_list(values, separator)


def distinct_list_by_class(
    value: Column, value_class: Column, separator: str = SEPARATOR
) -> Column:
    """Aggregate a group's values into a list, deduplicated by precomputed equivalence class."""
    pairs = collect_set(struct(value.alias("value"), value_class.alias("class")))
    return format_distinct_list(pairs["value"], separator, pairs["class"])


def collation_keys(text: Column, collation: str) -> list[Column]:
    """Return the keys that must match for two strings to be treated as equal.

    On its own, the lenient collation would also merge ligatures, full-width and superscript forms,
    hiragana and katakana, and strings with invisible characters. A second key keeps those distinct.
    """
    keys = [collate(text, collation).alias("collated")]
    if collation == LENIENT_COLLATION:
        keys.append(fold_case_and_accents(rtrim(text)).alias("bare"))
    return keys


def _deduplicate_by_keys(values: Column, keys: Column) -> Column:
    """Keep the smallest value per key, comparing adjacent sorted items to avoid quadratic time."""

    def make_pair(key: Column, value: Column) -> Column:
        return struct(key.alias("key"), value.alias("spelling"))

    def get_first_per_key(sorted_pairs: Column) -> Column:
        deduplicated = F.filter(
            sorted_pairs,
            lambda pair, i: ~pair.key.eqNullSafe(get(sorted_pairs, i - 1).key),
        )
        return deduplicated.spelling

    # Passing the sorted array as a lambda argument sorts it once, not once per element.
    return transform(
        array(sort_array(zip_with(keys, values, make_pair))), get_first_per_key
    )[0]

"""Deduplicate logged conversations by prefix and render them, using only built-in Spark functions.

A service that logs the full history with every request stores a new snapshot after each reply.
Training on all those snapshots would repeat the early turns many times. Each turn therefore gets a
rolling prefix hash, and a conversation is dropped if its final hash matches a proper prefix of
another. That step shuffles only hashes; the text is shuffled once, for rendering.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    md5,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rollbook.operators.running import RunningAggregate, Timeline
from rollbook.operators.skew import HotKeys, find_hot_keys, salted_join
from rollbook.workspace import materialize

_MAX_LONG = 2**63 - 1
_TURN_KEY = ["conv_id", "turn", "digest"]
# Two independent halves of a 128-bit hash.
_PREFIX_HASH_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``after_role``, text, ``closing`` and ``separator``.

    The defaults are the ChatML markers. A model is trained on the text and closing marker of each
    turn whose role is ``trained_role``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    asking_role: str = "user"
    system_role: str = "system"


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int | None = None,
) -> DataFrame:
    """Render each conversation that is not a prefix of a longer one, by default as a single row.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. The result has ``conv_id``,
    ``part``, ``n_turns``, ``copies``, ``text``, ``trained_spans`` and ``escaped``. A span is a
    zero-based ``start`` and a ``length`` in characters. Identical conversations are deduplicated
    to the smallest ID, and ``copies`` counts them.

    To prevent a text or role from injecting a turn, the first character of any marker in it is
    percent-encoded and the row is flagged ``escaped``. If ``part_turns`` is set, long conversations
    are split into rows of about that many turns, with increasing ``part``. Each later part begins
    with a user turn, preceded by the system turn if the conversation starts with one.

    Turn numbers are used only for ordering: nulls sort last, and ties are broken by a digest of
    role and text. Duplicate rows count once. A null role becomes ``unknown``, a null text becomes
    empty, and rows with a null ``conv_id`` are dropped.
    """
    if part_turns is not None and part_turns < 1:
        raise ValueError("part_turns must be positive")
    turns = _prepare_turns(conversations)
    hot_keys = find_hot_keys(turns, "conv_id")
    prefixes = materialize(_add_prefix_hashes(turns, hot_keys))
    maximal_turns = salted_join(
        turns,
        materialize(_find_maximal_conversations(prefixes)),
        "conv_id",
        hot=hot_keys,
    )
    if part_turns is None:
        return _render_turns(maximal_turns.withColumn("part", lit(0)), template)
    turn_roles = prefixes.join(turns.select(*_TURN_KEY, "role").distinct(), _TURN_KEY)
    return _render_turns(
        salted_join(
            maximal_turns,
            _assign_parts(turn_roles, template, part_turns, hot_keys),
            _TURN_KEY,
        ),
        template,
    )


def _prepare_turns(conversations: DataFrame) -> DataFrame:
    turns = conversations.where(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_MAX_LONG)).alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    return turns.withColumn(
        "digest", md5(concat_ws(":", F.length("role"), "role", "text"))
    )


def _add_prefix_hashes(turns: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return each turn's key with its ``position``, rolling prefix hash and ``is_last`` flag."""
    timeline = Timeline.per_key(
        turns.select(_TURN_KEY).distinct(), "conv_id", ["turn", "digest"], hot_keys
    )
    numbered = timeline.with_running(
        position=RunningAggregate.sum(lit(1)),
        following=RunningAggregate.sum(lit(1), "after"),
    )
    rolling_hashes = {
        hash_col: RunningAggregate(
            bit_xor,
            _null_safe_xor,
            xxhash64(lit(hash_col), "position", "digest"),
            "through",
        )
        for hash_col in _PREFIX_HASH_COLUMNS
    }
    hashed = numbered.with_running(**rolling_hashes).rows
    return hashed.select(
        *_TURN_KEY,
        "position",
        *_PREFIX_HASH_COLUMNS,
        col("following").isNull().alias("is_last"),
    )


def _null_safe_xor(one: Column, other: Column) -> Column:
    return coalesce(one.bitwiseXOR(other), one, other)


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Find the distinct conversations that are not a proper prefix of another.

    Both sides have one row per hash before the anti join, so a common prefix is not a hot key.
    """
    final_hashes = (
        prefixes.where("is_last")
        .groupBy(_PREFIX_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("copies"))
    )
    proper_prefixes = (
        prefixes.where(~col("is_last")).select(_PREFIX_HASH_COLUMNS).distinct()
    )
    return final_hashes.join(proper_prefixes, _PREFIX_HASH_COLUMNS, "left_anti").drop(
        *_PREFIX_HASH_COLUMNS
    )


def _assign_parts(
    turns: DataFrame, template: ChatTemplate, part_turns: int, hot_keys: HotKeys
) -> DataFrame:
    """Assign each turn to the ``part`` in which its exchange begins.

    A leading system turn is repeated in every part.
    """
    role, position = col("role"), col("position")
    user_position = when(role == template.asking_role, position)
    exchanges = Timeline.per_key(turns, "conv_id", ["position"], hot_keys).with_running(
        first=RunningAggregate.min(user_position),
        latest=RunningAggregate.max(user_position),
    )
    part = expr(f"int(coalesce(latest - first, 0) div {part_turns:d})").alias("part")
    assigned = materialize(exchanges.rows.select(*_TURN_KEY, part, role, position))
    system_turns = assigned.where(
        (position == 1) & (role == template.system_role)
    ).select(_TURN_KEY)
    later_parts = assigned.where(col("part") > 0).select("conv_id", "part").distinct()
    repeated_system_turns = salted_join(
        later_parts, system_turns, "conv_id", hot=hot_keys
    )
    return assigned.select(*_TURN_KEY, "part").unionByName(repeated_system_turns)


def _escape_markers(text: Column, *markers: str) -> Column:
    def escape_marker(text: Column, marker: str) -> Column:
        encoded = "".join(f"%{byte:02X}" for byte in marker[0].encode())
        return replace(text, lit(marker), lit(encoded + marker[1:]))

    return reduce(escape_marker, filter(None, markers), text)


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_header(turn: Column) -> Column:
        return concat(lit(template.opening), turn["role"], lit(template.after_role))

    def render_turn(turn: Column) -> Column:
        return concat(
            render_header(turn),
            turn["text"],
            lit(template.closing + template.separator),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(render_header(turn))
        length = F.length(turn["text"]) + len(template.closing)
        appended = array_append(
            acc["spans"], struct(start.alias("start"), length.alias("length"))
        )
        spans = when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        end = start + length + len(template.separator)
        return struct(end.alias("end"), spans.alias("spans"))

    role = _escape_markers(
        col("role"), template.opening, template.closing, template.after_role
    )
    text = _escape_markers(col("text"), template.opening, template.closing)
    escaped_turn = struct("turn", "digest", role.alias("role"), text.alias("text"))
    grouped = turns.groupBy("conv_id", "part", "copies").agg(
        sort_array(collect_set(escaped_turn)).alias("turns"),
        bool_or((role != col("role")) | (text != col("text"))).alias("escaped"),
    )
    empty_spans = array().cast("array<struct<start int, length int>>")
    initial_acc = struct(lit(0).alias("end"), empty_spans.alias("spans"))
    return grouped.select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        "copies",
        array_join(transform("turns", render_turn), "").alias("text"),
        aggregate("turns", initial_acc, accumulate_spans)["spans"].alias(
            "trained_spans"
        ),
        "escaped",
    )

"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollbook.workspace import materialize
from tests.compare import get_query_plan, collect_row_counts

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\r\n",
        "one",
        "two words",
        "same again",
        "same again",
        "\x00nul\x00",
    ),
    *(
        "It's  Éa\u0301 İß ΟΔΟΣ, 12.5%!\n\n  next\u00a0\u2003 line ",
        "漢字かな🙂 ▁x",
        "<|endoftext|>.",
    ),
    *("a" * 3000, " " * 40 + "deep", "-" * 77),
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "label",
        "draw",
        "predicted",
        "held_out",
        "size",
        "count",
        "digest",
        "group",
        "row",
    ),
    *(
        "ids",
        "start",
        "word",
        "region",
        "block",
        "cell",
        "part",
        "copies",
        "position",
        "_metadata",
    ),
    *(
        "fingerprint",
        "component",
        "component_id",
        "home",
        "anchor",
        "weight",
        "rank",
        "pos",
        "col",
    ),
)


def generate_text(rng: random.Random, num_words: int) -> str:
    syllables = ["an", "ble", "er", "he", "in", "on", "ou", "re", "st", "th", "ti"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def splitmix64_mix(value: int) -> int:
    """Apply the SplitMix64 mixing function to the low 64 bits, using Python integers."""
    value %= 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, files: int = 3
) -> DataFrame:
    """Materialize the rows with extra columns whose names conflict with internal column names."""
    df = spark.createDataFrame(list(rows), schema).coalesce(files)
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return materialize(df.withColumns(extra_columns))


def documents(spark: SparkSession, rows: Iterable[tuple], files: int = 3) -> DataFrame:
    return table(spark, rows, "doc_id long, text string", files)


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case rows, plus a very long text, a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(0), 30_000)]))
    return [*rows, rows[4], (5, "another text"), (None, "nameless")]


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "conversations", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(folder) / name}.parquet'"
            )
        expected = pa.table(connection.sql(sql))
    assert result.columns == expected.column_names
    assert collect_row_counts(result) == collect_row_counts(expected)


def assert_jvm_only_plan(result: DataFrame) -> None:
    plan = get_query_plan(result)
    assert not [
        keyword for keyword in ("Python", "Arrow", "Pandas", "RDD") if keyword in plan
    ]

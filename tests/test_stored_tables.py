"""Test that writes to stored tables are atomic."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from rollbook.errors import ValidationError, WriteConflictError
from rollbook.operators.shaping import literal_rows
from rollbook.schemas import LONG, TEXT, TIME, layout
from rollbook.sources.stored import KeyedTable, MonthPartitionedTable, StoredTable
from tests.tables import at

ID_SCHEMA = layout(id=LONG)


def ids(df):
    return sorted(row[0] for row in df.collect())


def test_existing_table_keeps_its_schema_and_rows(spark, tmp_path):
    original = StoredTable(spark, tmp_path, layout(ID=LONG))
    assert not original.exists() and original.ensure() and original.read().isEmpty()
    reopened = StoredTable(spark, tmp_path, ID_SCHEMA)
    assert reopened.replace(spark.range(2)) == 2 and not reopened.ensure()
    assert reopened.read().columns == ["ID"] and ids(reopened.read()) == [0, 1]
    with pytest.raises(ValidationError):
        reopened.append(spark.range(2).select(col("id").cast("string")))


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ID_SCHEMA)
    table.replace(spark.range(2))
    snapshot = table.read()
    table.replace(spark.range(5, 6))
    table.append(spark.range(5, 7))
    assert (ids(snapshot), ids(table.read())) == ([0, 1], [5, 5, 6])
    assert len(table.superseded_folders()) == 1


def test_appends_are_compacted_without_losing_rows(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ID_SCHEMA)
    for row_id in range(27):
        assert table.append(spark.range(row_id, row_id + 1, numPartitions=1)) == 1
    assert ids(table.read()) == list(range(27)) and len(table.read().inputFiles()) < 20


def test_failed_write_is_rolled_back(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ID_SCHEMA)
    table.replace(spark.range(2))
    failing_expr = when(col("id") == 999, raise_error("broken")).otherwise(col("id"))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(1000, numPartitions=1).select(failing_expr.alias("id"))
        )
    assert ids(table.read()) == [0, 1] and table.superseded_folders() == []


def test_slower_concurrent_writer_fails_without_committing(
    spark, tmp_path, monkeypatch
):
    slow_writer, fast_writer = (
        StoredTable(spark, tmp_path, ID_SCHEMA) for _ in range(2)
    )
    original_write = slow_writer._write

    def write_after_concurrent_commit(df):
        fast_writer.replace(spark.range(1))
        return original_write(df)

    monkeypatch.setattr(slow_writer, "_write", write_after_concurrent_commit)
    with pytest.raises(WriteConflictError):
        slow_writer.replace(spark.range(7))
    assert ids(slow_writer.read()) == [0]


@pytest.mark.parametrize("size", [0, 400])
def test_merges_match_reference_dict_across_compactions(spark, tmp_path, size):
    schema = layout(id=LONG, value=TEXT)
    rng = random.Random(size)
    table = KeyedTable(spark, tmp_path, schema, ["id"])
    table.replace(spark.range(size).withColumn("value", lit("start")))
    expected, keys = dict.fromkeys(range(size), "start"), [None, *range(8)]
    for step in range(12):
        deletes, upserts = rng.sample(keys, 2), dict.fromkeys(
            rng.sample(keys, 2), str(step)
        )
        table.merge(
            literal_rows(spark, schema, upserts.items()),
            literal_rows(spark, ID_SCHEMA, zip(deletes)),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        rows = table.read().collect()
        assert dict(rows) == expected and len(rows) == len(expected)
    assert len({file.split("/")[-2] for file in table.read().inputFiles()}) < 8


def test_replace_months_overwrites_only_specified_partitions(spark, tmp_path):
    schema = layout(id=LONG, activity_date_time=TIME)
    table = MonthPartitionedTable(spark, tmp_path, schema)
    may = date(2024, 5, 1)
    june = date(2024, 6, 1)
    table.replace(
        literal_rows(
            spark, schema, [(1, at("0001-01-31")), (2, at("2024-05-31 23:59"))]
        )
    )
    june_df = literal_rows(spark, schema, [(3, at("2024-06-01"))])
    with pytest.raises(ValidationError, match="2024-06-01"):
        table.replace_months(june_df, [may])
    table.replace_months(june_df, [may, june])
    assert table.months() == [date(1, 1, 1), may, june]
    assert (ids(table.read()), ids(table.read([may]))) == ([1, 3], [])

"""Rename, select and cast columns to match the schemas that downstream consumers expect."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import ArrayType, StructField, StructType

from rollbook.schemas import DOWNSTREAM_COLUMN_MAP, HEADER_PREFIX, HEADERS


def with_headers(df: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Rename report or target detail columns to the source system's headers."""
    return df.toDF(*[prefix + HEADERS[column] for column in df.columns])


def select_downstream_columns(report: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the nine downstream columns, keeping duplicates caused by dropping the activity id."""
    renamed_columns = [
        col(column).alias(name) for column, name in DOWNSTREAM_COLUMN_MAP.items()
    ]
    return report.select(*renamed_columns, *extra_columns)


def widen_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` to a wider schema, casting existing columns and filling the rest with nulls."""
    unknown_columns = [column for column in df.columns if column not in schema.names]
    if unknown_columns:
        raise ValueError(f"the layout has no place for {', '.join(unknown_columns)}")
    existing_columns = {column: col(column) for column in df.columns}
    return df.select(
        *[
            existing_columns.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in schema
        ]
    )


def append_by_name(target_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Append rows by column name, filling missing columns with nulls. Duplicates are kept."""
    return target_df.unionByName(widen_to_schema(new_df, target_df.schema))


def literal_rows(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small DataFrame, such as a run summary, from literals to avoid time zone shifts."""

    def to_literal(value: object, field: StructField) -> Column:
        return (
            lit(None if value is None else str(value))
            .cast(field.dataType)
            .alias(field.name)
        )

    structs = [struct(*map(to_literal, row, schema)) for row in rows]
    struct_array = array(*structs).cast(ArrayType(schema))
    return spark.range(1, numPartitions=1).select(inline(struct_array))

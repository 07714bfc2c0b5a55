"""Read streams and apply each micro-batch to stored tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from rollbook.operators.pruning import IdRanges
from rollbook.schemas import LONG, TABLE_SCHEMAS
from rollbook.sources.stored import KeyedTable, CommitMetadata, StoredTable
from rollbook.workspace import materialize, new_scratch_path, short_lived_scratch

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}
_BATCH_NO_KEY = "batch_no"


@dataclass(frozen=True)
class TriggerConfig:
    """Per-source batch size limits and the trigger interval for a streaming job.

    By default, the job stops after processing the available data. If ``every`` is set, e.g. to
    ``"1 minute"``, it keeps running and polls for new files at that interval.
    """

    bytes_per_batch: int = 64 * 1024**3
    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch. After a restart, the last batch may be replayed with the same number."""

    rows: DataFrame
    number: int

    @property
    def marks(self) -> CommitMetadata:
        return {_BATCH_NO_KEY: self.number}

    def is_new_to(self, table: StoredTable | KeyedTable) -> bool:
        return table.marks().get(_BATCH_NO_KEY) != self.number

    def append(self, table: StoredTable, df: DataFrame) -> None:
        """Append rows derived from this batch, unless it is already committed to the table."""
        if self.is_new_to(table):
            table.append(df, self.marks)

    def first_arrivals(self, dedup_table: StoredTable, id_col: str) -> DataFrame:
        """Return this batch's distinct rows not seen in earlier batches. No value may be null.

        ``dedup_table`` tracks seen rows at a much lower cost than streaming state. Only files in
        the batch's ``id_col`` ranges are read, which are few if ids arrive roughly in order.
        """
        if self.is_new_to(dedup_table):
            new_rows = self.rows.distinct()
            columns = self.rows.columns
            if dedup_table.exists():
                seen_rows = dedup_table.read().where(
                    IdRanges.of(self.rows, id_col).hold(id_col)
                )
                new_rows = new_rows.join(
                    seen_rows.join(new_rows, columns, "left_semi"), columns, "left_anti"
                )
            dedup_table.append(
                new_rows.withColumn(_BATCH_NO_KEY, lit(self.number).cast(LONG)),
                self.marks,
            )
        return (
            dedup_table.read()
            .where(col(_BATCH_NO_KEY) == self.number)
            .drop(_BATCH_NO_KEY)
        )

    def accumulate(
        self,
        table: KeyedTable,
        increments: DataFrame,
        *agg_exprs: Column,
        within: Column | str = "true",
    ) -> None:
        """Merge increments into the stored aggregates by key, unless the batch is already committed.

        ``within`` is a predicate used for file skipping. Every key in ``increments`` must satisfy it.
        """
        if self.is_new_to(table):
            if table.exists():
                increments = materialize(increments)
                stored_rows = (
                    table.read().where(within).join(increments, table.key, "left_semi")
                )
                increments = increments.unionByName(stored_rows)
            table.merge(increments.groupBy(table.key).agg(*agg_exprs), marks=self.marks)


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Read ``<folder>/<table_name>.parquet`` as a file stream with the table's schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", pace.bytes_per_batch)
    # A plain path must be a directory, so use a glob to also support a single file.
    return reader.parquet(f"{folder}/{{{table_name}.parquet}}")


def get_dedup_table(stream: DataFrame, store: str) -> StoredTable:
    """Return the table where ``MicroBatch.first_arrivals`` stores a stream's distinct rows."""
    schema = StructType([*stream.schema, StructField(_BATCH_NO_KEY, LONG)])
    return StoredTable(stream.sparkSession, f"{store}/seen", schema)


def run_stream(
    stream: DataFrame,
    batch_handler: Callable[[MicroBatch], None],
    store: str,
    pace: TriggerConfig,
    output_mode: str = "append",
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Call ``batch_handler`` on each batch until caught up, or indefinitely if ``pace.every`` is set.

    ``prepare`` runs first, applying transformations that a streaming plan does not support. It may
    read the batch more than once, so use it only with stateless streams.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so it can be reread without updating the state again, and read from
        # the caller's session, where adaptive query execution is not disabled.
        with short_lived_scratch(spark):
            prepared_df = prepare(batch_df)
            path = new_scratch_path(spark, "batch")
            prepared_df.write.parquet(path)
            batch_handler(
                MicroBatch(
                    spark.read.schema(prepared_df.schema).parquet(path), batch_id
                )
            )

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _state_store_conf(spark):
        query = writer.option("checkpointLocation", f"{store}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to one RocksDB state store per core, keeping explicit session settings.

    A query copies its configuration on start, so the session's can be restored right afterwards.
    """
    defaults = {
        **_ROCKSDB_CONF,
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

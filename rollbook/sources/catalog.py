"""Copy the source tables to bucketed catalog tables for reuse across jobs."""

from __future__ import annotations

from rollbook.schemas import SOURCE_TABLE_SCHEMAS
from rollbook.sources.tables import Tables


def write_bucketed_tables(tables: Tables, prefix: str, num_buckets: int) -> Tables:
    """Create the tables ``<prefix><name>``, each bucketed and sorted by its join key.

    Joining activities to links, or contacts to emails and addresses, then needs no shuffle, which
    avoids moving the large text columns. Only joins that salt a hot key still shuffle.
    """
    for name, schema in SOURCE_TABLE_SCHEMAS.items():
        join_key = schema.names[0]
        one_file_per_bucket = (
            tables[name].select(schema.names).repartition(num_buckets, join_key)
        )
        one_file_per_bucket.write.bucketBy(num_buckets, join_key).sortBy(
            join_key
        ).saveAsTable(prefix + name)
    return Tables.from_catalog(tables.spark, prefix)

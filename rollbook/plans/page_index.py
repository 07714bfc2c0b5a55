"""Keyset pagination backed by a stored index of each page's first activity id.

Offset pagination has to scan all preceding ids. The index does that once, at build time. Each page
is then read using its id range, which is pushed down to the activity and link scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rollbook.defaults import END, START
from rollbook.errors import RollbookError, StaleIndexError
from rollbook.operators.pruning import IdRanges, load_period, prune_to_contacts
from rollbook.operators.ranking import with_page_numbers
from rollbook.operators.selection import filter_reported
from rollbook.periods import Period
from rollbook.plans.pages import PAGE_SIZE, ids_with_contacts, report_page
from rollbook.schemas import LONG, layout
from rollbook.sources.stored import StoredTable
from rollbook.sources.tables import LISTED_TABLES, TableSource, ReadScope, Tables
from rollbook.workspace import (
    materialize_with_metrics,
    new_scratch_path,
    short_lived_scratch,
)

BOUNDARIES_SCHEMA = layout(page_no=LONG, first_id=LONG)

_LOWEST_ID, _HIGHEST_ID = -(2**63), 2**63 - 1


class PageIndex:
    """Page boundaries for one period's paged report, as of the last index build."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.boundaries = StoredTable(spark, path, BOUNDARIES_SCHEMA)

    def covers(self, start: str, end: str) -> bool:
        metadata = self.boundaries.marks()
        return (metadata.get("start"), metadata.get("end")) == (start, end)

    def build(
        self, data: TableSource, start: str, end: str, page_size: int = PAGE_SIZE
    ) -> int:
        """Rebuild the index and return the page count. Only ids are read and shuffled."""
        with short_lived_scratch(self.spark):
            ids, metrics = materialize_with_metrics(
                ids_with_contacts(
                    *load_period(self.spark, data, start, end, LISTED_TABLES)
                ),
                rows=count("*"),
            )
            first_rows = with_page_numbers(ids, "activity_id", page_size).where(
                col("row_no") == 1
            )
            return self.boundaries.replace(
                first_rows.select("page_no", col("activity_id").alias("first_id")),
                {
                    "start": start,
                    "end": end,
                    "page_size": page_size,
                    "found_rows": metrics["rows"],
                },
            )

    def page(self, data: TableSource, offset: int, limit: int = PAGE_SIZE) -> DataFrame:
        """Return the ``paged_report`` rows for any offset and limit, reading only their id range.

        Rows reflect the current source data. Raises ``StaleIndexError`` if the range's row count
        has changed since the index was built, to avoid silently skipping or duplicating rows.
        """
        if offset < 0 or limit < 1:
            raise ValueError(f"no page has offset {offset} and size {limit}")
        boundaries, metadata = self.boundaries.read_with_marks()
        if not metadata:
            raise RollbookError(f"{self.boundaries.path} holds no page index")
        page_size = metadata["page_size"]
        total_rows = metadata["found_rows"]
        skipped_pages = offset // page_size
        last_page = (offset + limit - 1) // page_size + 1
        id_range = _get_id_range(boundaries, skipped_pages, last_page)
        tables, activities = self._within(
            data, Period.parse(metadata["start"], metadata["end"]), id_range
        )
        ids, metrics = materialize_with_metrics(
            ids_with_contacts(tables, activities), rows=count("*")
        )
        expected_count = min(last_page * page_size, total_rows) - min(
            skipped_pages * page_size, total_rows
        )
        if metrics["rows"] != expected_count:
            raise StaleIndexError(
                f"page {skipped_pages + 1} has {metrics['rows']} rows in place of {expected_count}; build it again"
            )
        return report_page(
            tables,
            activities,
            ids,
            offset - skipped_pages * page_size,
            limit,
            total_rows,
        )

    def _within(
        self, data: TableSource, period: Period, id_range: tuple[int, int]
    ) -> tuple[Tables, DataFrame]:
        scope = ReadScope.of_report(LISTED_TABLES, period, ids=id_range)
        tables = Tables.of(self.spark, data).steady(scope)
        in_range = col("activity_id").between(*id_range)
        links = tables.links().where(in_range)
        pruned_tables = prune_to_contacts(tables, IdRanges.of(links, "contact_id"))
        activities = filter_reported(tables.activities, period).where(in_range)
        return pruned_tables.replacing(activity_contact=links), activities


def page_boundaries(
    spark: SparkSession,
    data: TableSource,
    start: str = START,
    end: str = END,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Build a page index in scratch space, and return the first activity id of every page."""
    index = PageIndex(spark, new_scratch_path(spark, "pages"))
    index.build(data, start, end, page_size)
    return index.boundaries.read()


def indexed_page(
    spark: SparkSession,
    data: TableSource,
    start: str = START,
    end: str = END,
    offset: int = PAGE_SIZE,
    page_size: int = PAGE_SIZE,
    index_path: str | None = None,
) -> DataFrame:
    """Return a page (the second by default), building the period's index if it is missing."""
    tables = Tables.of(spark, data)
    index = PageIndex(spark, index_path or new_scratch_path(spark, "pages"))
    if not index.covers(start, end):
        index.build(tables, start, end, page_size)
    return index.page(tables, offset, page_size)


def _get_id_range(
    boundaries: DataFrame, skipped_pages: int, last_page: int
) -> tuple[int, int]:
    """Return the inclusive id range of pages ``skipped_pages + 1`` through ``last_page``.

    The index is unbounded at both ends, so every possible id maps to a page.
    """
    first_ids = dict(
        boundaries.where(
            col("page_no").isin(skipped_pages + 1, last_page + 1)
        ).collect()
    )
    if skipped_pages and skipped_pages + 1 not in first_ids:
        return _HIGHEST_ID, _LOWEST_ID
    lower_bound = first_ids[skipped_pages + 1] if skipped_pages else _LOWEST_ID
    return lower_bound, first_ids.get(last_page + 1, _HIGHEST_ID + 1) - 1

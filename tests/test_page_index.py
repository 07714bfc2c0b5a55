"""Test pagination backed by a persisted page index."""

from __future__ import annotations

from pathlib import Path

import pytest

from rollbook.errors import RollbookError, StaleIndexError
from rollbook.plans import equivalent_sql as sql
from rollbook.plans.page_index import PageIndex, indexed_page, page_boundaries
from tests.compare import assert_matches, parametrize_jobs
from tests.tables import activity, append_parquet_file, write_tables

YEAR_RANGE = ("20240101", "20241231")


@parametrize_jobs(
    (page_boundaries, sql.PAGE_BOUNDARIES), (indexed_page, sql.SECOND_PAGE)
)
def test_job_matches_equivalent_sql(spark, folder, job, expected):
    assert_matches(job(spark, folder), folder, expected)


@pytest.fixture
def indexed(spark, tmp_path):
    """Index IDs 10, 20, ..., 300 (except 130) in pages of four, with one file per ID range of 100."""
    source = write_tables(tmp_path, contact=[(1, "Ash, Ann")])
    for first_id in (10, 110, 210):
        ids = range(first_id, first_id + 100, 10)
        append_parquet_file(source, "activity", map(activity, ids))
        append_parquet_file(
            source, "activity_contact", [(n, 1 + (n == 130), 3) for n in ids]
        )
    index = PageIndex(spark, str(tmp_path / "index"))
    assert index.build(source, *YEAR_RANGE, page_size=4) == 8
    return source, index


def collect_page_ids(page):
    return [(row.activity_id, row.found_rows) for row in page.collect()]


def test_page_lookup_skips_files_outside_its_id_range(indexed):
    source, index = indexed
    assert collect_page_ids(index.page(source, 27, 9)) == [(290, 29), (300, 29)]
    assert collect_page_ids(index.page(source, 400, 4)) == []

    # Zero the row data but keep the footer statistics, so the read fails unless it skips these files.
    for name in ("activity", "activity_contact"):
        for file in (
            Path(source, f"{name}.parquet", f"{number}.parquet") for number in (1, 3)
        ):
            content = file.read_bytes()
            footer_size = int.from_bytes(content[-8:-4], "little") + 8
            file.write_bytes(
                content[:4]
                + bytes(len(content) - footer_size - 4)
                + content[-footer_size:]
            )

    assert collect_page_ids(index.page(source, 13, 3)) == [
        (150, 29),
        (160, 29),
        (170, 29),
    ]


def test_page_lookup_raises_on_stale_or_missing_index(spark, indexed, tmp_path):
    source, index = indexed
    append_parquet_file(source, "contact", [(2, "Birch, Bo")])
    with pytest.raises(StaleIndexError, match="page 3 has 5 rows in place of 4"):
        indexed_page(
            spark, source, offset=8, page_size=4, index_path=str(tmp_path / "index")
        )
    with pytest.raises(RollbookError, match="no page index"):
        PageIndex(spark, str(tmp_path / "nowhere")).page(source, 0)

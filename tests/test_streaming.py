"""Streaming results match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from rollbook.deliveries import cells
from rollbook.deliveries.equivalent_sql import CSV_IMPORT
from rollbook.deliveries.loading import REJECTS_SCHEMA
from rollbook.schemas import DOWNSTREAM_SCHEMA
from rollbook.sources.folders import Folder
from rollbook.sources.stored import StoredTable
from rollbook.streaming import activities, changes, files, sessions
from rollbook.streaming import equivalent_sql as sql
from rollbook.streaming.runner import TriggerConfig
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches, parametrize_jobs
from tests.tables import (
    Stop,
    activity,
    append_parquet_file,
    at,
    make_change_row,
    csv_text,
    record,
    write_tables,
    written_plans,
)

JOBS = {
    files.stream_csv_import: (sql.FILE_LEDGER, ["export_file"]),
    changes.stream_report_upsert: (sql.REPORT_AFTER_FEED, ["activity_change"]),
    changes.stream_feed_lag: (sql.FEED_LAG, ["activity_change"]),
    sessions.stream_edit_sessions: (sql.EDIT_SESSIONS, ["activity_change"]),
    activities.stream_daily_counts: (sql.DAILY_COUNTS, ["activity"]),
    activities.stream_assignment_notices: (
        sql.ASSIGNMENT_NOTICES,
        ["activity", "activity_contact"],
    ),
    activities.stream_last_touch: (sql.LAST_TOUCH, ["activity_contact"]),
}
parametrize_streaming_jobs = parametrize_jobs(
    *[(job, expected) for job, (expected, _) in JOBS.items()]
)


@contextmanager
def stopping_after(writes):
    """Simulate a crash after `writes` table writes, before the batch is checkpointed."""
    original_publish = Folder.publish_text
    write_counter = count(1)

    def publish_and_stop(*args):
        published = original_publish(*args)
        if next(write_counter) == writes:
            raise Stop
        return published

    expect_failure = pytest.raises(StreamingQueryException, match="Stop")
    with pytest.MonkeyPatch.context() as patch, expect_failure:
        patch.setattr(Folder, "publish_text", publish_and_stop)
        yield


@parametrize_streaming_jobs
def test_single_batch_matches_sql(spark, small, job, expected):
    assert_matches(job(spark, small), small, expected)


@parametrize_streaming_jobs
def test_out_of_order_batches_with_crashes_match_sql(spark, tmp_path, job, expected):
    tables = generate_edge_case_tables()
    rng = random.Random(0)
    stream_tables = {name: tables.pop(name) for name in JOBS[job][1]}
    stream_tables = {
        name: rng.sample(rows, len(rows)) for name, rows in stream_tables.items()
    }
    data_dir = write_tables(tmp_path / "tables", **tables)
    store_dir = str(tmp_path / "store")

    def append_batch(batch_index):
        for name, rows in stream_tables.items():
            append_parquet_file(data_dir, name, rows[batch_index::3])

    append_batch(0)
    job(spark, data_dir, store_dir)
    append_batch(1)
    append_batch(2)
    for writes in (1, 2):
        with stopping_after(writes):
            job(spark, data_dir, store_dir, TriggerConfig(files_per_batch=1))

    assert_matches(
        job(spark, data_dir, store_dir, TriggerConfig(files_per_batch=1)),
        data_dir,
        expected,
    )
    if job is files.stream_csv_import:
        staging = StoredTable(spark, f"{store_dir}/staging", DOWNSTREAM_SCHEMA)
        assert_matches(staging.read(), data_dir, CSV_IMPORT)


def test_large_file_is_parsed_in_chunks_and_loaded_exactly_once(
    spark, tmp_path, monkeypatch
):
    records = [record(activity_id=n, details='a\n"b",' * n) for n in range(40)]
    records[25] = record(status_id="")
    texts = [csv_text(*records), csv_text(record())]
    export_files = [
        (n, "office", "name", at("2024-01-01"), text) for n, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path / "tables", export_file=export_files)
    store_dir = f"{tmp_path}/store"
    chunk_counts = []
    original_judged_records = files.judged_records

    def spy_judged_records(chunks_df):
        chunk_counts.append(chunks_df.where("file_id = 0").count())
        return original_judged_records(chunks_df)

    monkeypatch.setattr(cells, "CHUNK_BYTES", 500)
    monkeypatch.setattr(files, "judged_records", spy_judged_records)
    with stopping_after(1):
        files.stream_csv_import(spark, data_dir, store_dir)
    ledger_df = files.stream_csv_import(spark, data_dir, store_dir)

    assert min(chunk_counts) > 10
    assert sorted(row[:3] for row in ledger_df.collect()) == [(0, 39, 1), (1, 1, 0)]
    assert_matches(
        StoredTable(spark, f"{store_dir}/staging", DOWNSTREAM_SCHEMA).read(),
        data_dir,
        CSV_IMPORT,
    )
    rejects_df = StoredTable(spark, f"{store_dir}/rejects", REJECTS_SCHEMA).read()
    assert rejects_df.select("file_id", "record_no", "reason").collect() == [
        (0, 26, "bad_status")
    ]


@pytest.mark.parametrize(
    "job, tables",
    [
        (
            activities.stream_assignment_notices,
            "scheduled assignments outbox contact email",
        ),
        (activities.stream_last_touch, "activity contact members"),
    ],
)
def test_batch_id_filters_are_pushed_down_to_stored_and_static_scans(
    spark, tmp_path, job, tables
):
    data_dir = write_tables(
        tmp_path / "tables",
        activity=[activity(n, status_id=1) for n in range(1000)],
        activity_contact=[(n, n, role) for n in range(500) for role in (1, 3)],
        contact=[(n, None) for n in range(1000)],
    )
    job(spark, data_dir, f"{tmp_path}/store")
    append_parquet_file(data_dir, "activity_contact", [(777, 888, 1), (777, 888, 3)])

    with written_plans() as plans:
        assert job(spark, data_dir, f"{tmp_path}/store").count() == 501

    for name in tables.split():
        scans = re.findall(
            rf"Location: .*/{name}(?:/data|\.parquet).*\n(.*)", "".join(plans)
        )
        assert scans and all(
            re.search(r"LessThanOrEqual\(\w*id,(777|888)\)", scan) for scan in scans
        )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    data_dir = write_tables(tmp_path, activity=[activity(1)])
    trigger = TriggerConfig(every="0 seconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            activities.stream_daily_counts, spark, data_dir, pace=trigger
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            append_parquet_file(data_dir, "activity", [activity(2)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert [row.activities for row in future.result().collect()] == [2]


def test_late_change_merges_two_sessions(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables")
    store_dir = str(tmp_path / "store")

    def ingest_and_get_sessions(*clock_times):
        timestamps = [f"2024-03-10 {time}" for time in clock_times]
        rows = [
            make_change_row(hash(ts) % 10**9, "update", ts, activity(1))
            for ts in timestamps
        ]
        append_parquet_file(data_dir, "activity_change", rows)
        sessions_df = sessions.stream_edit_sessions(spark, data_dir, store_dir)
        return sorted(row[1:] for row in sessions_df.collect())

    assert len(ingest_and_get_sessions("01:45", "02:45", "03:15:01")) == 3
    assert ingest_and_get_sessions("02:15", "01:15") == [
        (at("2024-03-10 01:15"), at("2024-03-10 02:45"), 4, 1, 0),
        (at("2024-03-10 03:15:01"), at("2024-03-10 03:15:01"), 1, 1, 0),
    ]

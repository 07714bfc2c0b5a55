"""Test ingestion of delivered CSV files. All malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from rollbook.deliveries import cells, checks, consolidation, loading, records
from rollbook.deliveries import equivalent_sql as sql
from rollbook.errors import ValidationError
from rollbook.schemas import DOWNSTREAM_SCHEMA
from rollbook.sources import csv_files
from rollbook.sources.lines import read_byte_ranges
from rollbook.sources.stored import StoredTable
from rollbook.sources.tables import Tables
from rollbook.workspace import materialize
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches, parametrize_jobs, collect_row_counts
from tests.tables import at, csv_text, record, write_tables
from tests.tables import settings as session_settings


@parametrize_jobs(
    (records.delivered_records, sql.DELIVERED_RECORDS),
    (records.compact_timestamp, sql.COMPACT_TIMESTAMP),
    (checks.csv_validation, sql.CSV_VALIDATION),
    (checks.export_drift_audit, sql.EXPORT_DRIFT_AUDIT),
    (loading.csv_import, sql.CSV_IMPORT),
    (consolidation.export_consolidation, sql.EXPORT_CONSOLIDATION),
)
def test_job_matches_equivalent_sql(spark, folder, job, expected):
    assert_matches(job(spark, folder), folder, expected)


@st.composite
def cut_off_files(draw):
    fields = st.lists(st.text('a ,"\\\r\n🙂', max_size=4), min_size=1, max_size=3)
    header, *rows = draw(st.lists(fields, min_size=1, max_size=4))
    text = csv_text(
        *rows, header=header, ending=draw(st.sampled_from(["\n", "\r\n", "\n\r\n"]))
    )
    return text[: len(text) - draw(st.integers(0, 6))].rstrip("\r")


@settings(max_examples=12, deadline=None, database=None)
@given(texts=st.lists(cut_off_files(), min_size=25, max_size=25))
def test_parsing_matches_python_csv_reader(spark, tmp_path_factory, texts):
    files = [
        (n, "office", "name", at("2024-01-01"), text) for n, text in enumerate(texts)
    ]
    result_df = records.delivered_records(
        spark, write_tables(tmp_path_factory.mktemp("files"), export_file=files)
    )
    assert sorted(result_df.collect(), key=lambda row: row[:2]) == [
        (file_id, record_no, [field or None for field in fields])
        for file_id, text in enumerate(texts)
        for record_no, fields in enumerate(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        )
    ]


def test_misplaced_quote_does_not_drop_text_or_corrupt_other_records(spark, tmp_path):
    files = [(1, "office", "name", at("2024-01-01"), '5" nail,"a"b\nnext,one')]
    result_df = records.delivered_records(
        spark, write_tables(tmp_path, export_file=files)
    )
    assert [row.fields for row in result_df.collect()] == [
        ['5" nail', 'a"b'],
        ["next", "one"],
    ]


@pytest.mark.parametrize(
    "text, message",
    [("", "no header"), ("\n", "no header"), ("a,b\r\n\r\n", "no rows")],
)
def test_validation_reports_missing_header_or_rows(spark, tmp_path, text, message):
    (tmp_path / "good one.csv").write_text('a,b\n"three\nshort\nlines",2')
    assert checks.validate_files(spark, str(tmp_path)) == 1
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(ValidationError, match=f"1 file.*{message}.*bad.csv"):
        checks.validate_files(spark, str(tmp_path))


def test_validation_fails_if_nothing_was_delivered(spark, tmp_path):
    with pytest.raises(ValidationError, match="no files"):
        checks.validate_files(spark, str(tmp_path))


def test_validation_accepts_export_with_empty_first_partition(spark, tmp_path):
    df = spark.range(40, numPartitions=4)
    csv_files.write_csv(df.where("id >= 25"), f"{tmp_path}/late")
    assert checks.validate_files(spark, str(tmp_path)) == 15
    csv_files.write_csv(df.where("id >= 99"), f"{tmp_path}/none")
    with pytest.raises(ValidationError, match="1 file.*no rows.*none"):
        checks.validate_files(spark, str(tmp_path))


def test_chunked_read_matches_whole_file_read(spark, tmp_path, monkeypatch):
    for file_id, *_, text in generate_edge_case_tables()["export_file"]:
        (tmp_path / f"{file_id} a.csv").write_text(
            text + "\n" * bool(text), "utf-8", newline=""
        )
    expected = collect_row_counts(
        records.judged_records(csv_files.read_incoming_files(spark, str(tmp_path)))
    )
    monkeypatch.setattr(csv_files, "_PIECE_BYTES", 700)

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        chunks_df = csv_files.read_incoming_files(spark, str(tmp_path))

    assert chunks_df.where("skipped > 0").count() > 20
    assert collect_row_counts(records.judged_records(chunks_df)) == expected


def test_unterminated_record_does_not_block_other_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "_PIECE_BYTES", 700)
    monkeypatch.setattr(csv_files, "LONGEST_RECORD", 2000)
    (tmp_path / "good.csv").write_text(csv_text(*[record()] * 90))
    (tmp_path / "stray.csv").write_text(csv_text() + '"' + csv_text(*[record()] * 90))
    validated_df = records.judged_records(
        csv_files.read_incoming_files(spark, str(tmp_path))
    )
    assert dict(validated_df.groupBy("reason").count().collect()) == {
        None: 91,
        "endless_record": 1,
    }


def test_stray_quote_parsing_is_independent_of_chunk_size(spark, tmp_path, monkeypatch):
    # Synthetic data: an inch mark in an unquoted field, and random strings of CSV syntax.
    rows = [record(subject="INCH"), *[record(details='a\n"b",\nc')] * 90]
    (tmp_path / "inch.csv").write_text(
        csv_text(*rows).replace("INCH", '5" pipe'), newline=""
    )
    rng = random.Random(0)
    for file_index in range(5):
        fuzz_text = "".join(
            rng.choices(['"', '"', ",", "a", "\n", "\r", "\r\n"], k=4000)
        )
        (tmp_path / f"{file_index}.csv").write_text(
            f"{csv_text()}{fuzz_text}\n", newline=""
        )
    expected = collect_row_counts(
        records.judged_records(csv_files.read_incoming_files(spark, str(tmp_path)))
    )
    monkeypatch.setattr(csv_files, "_PIECE_BYTES", 700)

    chunks_df = csv_files.read_incoming_files(spark, str(tmp_path))

    assert collect_row_counts(records.judged_records(chunks_df)) == expected
    assert chunks_df.where("skipped > 0").count() > 20


def test_preserves_records_before_unterminated_record(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "_PIECE_BYTES", 700)
    monkeypatch.setattr(csv_files, "LONGEST_RECORD", 2000)
    # Synthetic data: an unclosed quote after three valid records.
    valid_text = csv_text(*[record()] * 3)
    (tmp_path / "stray.csv").write_text(
        valid_text + '"' + csv_text(*[record()] * 90), newline=""
    )
    chunks_df = csv_files.read_incoming_files(spark, str(tmp_path))
    assert dict(chunks_df.select("skipped", "csv_text").collect()) == {
        0: valid_text,
        3: None,
    }


def test_unterminated_record_is_rejected_with_byte_range(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "_PIECE_BYTES", 700)
    monkeypatch.setattr(csv_files, "LONGEST_RECORD", 2000)
    # Synthetic data: an unclosed quote in a file with no trailing newline.
    valid = f"\ufeff{csv_text(record())}".encode()
    unterminated = b'"' + b"on\nand on" * 900
    file = tmp_path / "stray.csv"
    file.write_bytes(valid + unterminated)
    staging = StoredTable(spark, tmp_path / "staging", DOWNSTREAM_SCHEMA)
    rejects = StoredTable(spark, tmp_path / "rejects", loading.REJECTS_SCHEMA)

    assert loading.import_path(spark, str(file), staging, rejects).loaded_records == 1

    assert read_byte_ranges(spark, str(file), rejects.read()).select(
        "content"
    ).collect() == [(unterminated,)]
    with pytest.raises(
        ValidationError, match=f"bytes {len(valid)} to {len(valid + unterminated)}"
    ):
        checks.validate_files(spark, str(file))


def test_splitting_csv_text_across_partitions_preserves_records(
    spark, tmp_path, monkeypatch
):
    # Synthetic data: random strings of CSV syntax, and nearly empty files.
    rng, boms = random.Random(0), "\ufeff" * 2
    alphabet = ['"', '"', ",", "é", "🙂", "\n", "\r", "\r\n", "\ufeff"]
    texts = ["".join(rng.choices(alphabet, k=600)) for _ in range(30)]
    texts += [
        "\n" * 300,
        "\n" * 300 + csv_text(),
        boms + csv_text(record()),
        '"' + "a\n" * 200,
    ]
    texts += [
        "",
        csv_text(*[record(activity_id=n, details='a\n"b",' * n) for n in range(60)]),
    ]
    files = [
        (n, "office", "name", at("2024-01-01"), text) for n, text in enumerate(texts)
    ]
    tables = Tables.of(spark, write_tables(tmp_path, export_file=files))
    jobs = (records.delivered_records, checks.csv_validation, loading.csv_import)
    expected = [collect_row_counts(job(spark, tables)) for job in jobs]
    drift_df = checks.export_drift_audit(spark, tables)

    chunks_df = materialize(
        cells.split_large_files(tables["export_file"], chunk_bytes=61)
    )

    last_file_df = chunks_df.where(col("file_id") == len(texts) - 1)
    assert (
        last_file_df.count() > 50
        and last_file_df.select(spark_partition_id()).distinct().count() > 1
    )
    assert [
        collect_row_counts(job(spark, tables.replacing(export_file=chunks_df)))
        for job in jobs
    ] == expected
    monkeypatch.setattr(cells, "CHUNK_BYTES", 500)
    assert collect_row_counts(
        checks.export_drift_audit(spark, tables)
    ) == collect_row_counts(drift_df)


def test_import_quarantines_invalid_records_with_reasons(spark, tmp_path):
    invalid_records = {
        "too_few_fields": record()[1:],
        "too_many_fields": [*record(), ""],
        "bad_type": record(activity_type_id="x"),
        "bad_status": record(status_id=""),
        "bad_date": record(activity_date_time="2023-02-29 10:00:00"),
        "long_subject": record(subject="s" * 256),
    }
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    mixed_text = csv_text(*invalid_records.values(), record(details="a\r\nb"))
    (input_dir / "mixed.csv").write_text(mixed_text, newline="")
    (input_dir / "empty.csv").touch()
    (input_dir / "other.csv").write_text("a,b\n")
    staging = StoredTable(spark, tmp_path / "staging", DOWNSTREAM_SCHEMA)
    rejects = StoredTable(spark, tmp_path / "rejects", loading.REJECTS_SCHEMA)

    for _ in range(2):
        summary = loading.import_path(spark, str(input_dir), staging, rejects)
        assert summary == loading.ImportSummary(1, rejected_records=6, rejected_files=2)

    reasons = sorted(rejects.read().select("record_no", "reason").collect())
    assert reasons == [
        (0, "missing_headers"),
        (0, "no_header"),
        *enumerate(invalid_records, start=1),
    ]
    invalid_file_summary = loading.import_path(
        spark, str(input_dir / "other.csv"), staging, rejects
    )
    assert invalid_file_summary.loaded_records == 0
    assert [row.Activity_Details_act for row in staging.read().collect()] == ["a\r\nb"]


def test_consolidation_is_idempotent_and_independent_of_batch_order(
    spark, awkward, tmp_path
):
    files_df = Tables.from_parquet(spark, awkward)["export_file"]
    table = consolidation.consolidated_table(spark, str(tmp_path))
    for batch_id in (2, 0, 2, 1):
        consolidation.consolidate(
            files_df.where(col("file_id") % 3 == batch_id), table, str(batch_id)
        )
    assert_matches(
        table.read().drop("received_at", "record_no"), awkward, sql.EXPORT_CONSOLIDATION
    )
    assert table.marks() == {"batch": "1"}

"""Test CSV salvage against a sequential reference parser. All corrupt files are synthetic."""

from __future__ import annotations

import gzip
import random
import re
from collections import Counter
from contextlib import suppress
from datetime import datetime
from itertools import groupby

import pytest

from rollbook.deliveries.records import expected_headers
from rollbook.deliveries.salvage import (
    LEDGER_SCHEMA,
    SalvageSummary,
    read_rejected_bytes,
    salvage_path,
)
from rollbook.schemas import DOWNSTREAM_SCHEMA, DOWNSTREAM_COLUMN_MAP, REPORT_SCHEMA
from rollbook.sources.lines import read_byte_ranges
from rollbook.sources.stored import StoredTable
from tests.compare import collect_row_counts
from tests.tables import csv_text, record, settings

BOM = "\ufeff"
HEADERS = expected_headers()
FIELD_PATTERN = re.compile(rb'(?:"((?:[^"]|"")*+)"|([^",\r\n]*))(,|\r?\n|\Z)')


def read_record(data, offset):
    """Parse the record at a byte offset and return its fields (empty if malformed) and end offset."""
    fields = []
    offset = offset + 3 * data.startswith(BOM.encode(), offset)
    with suppress(UnicodeDecodeError):
        while match := FIELD_PATTERN.match(data, offset):
            fields.append(
                (match[2] or (match[1] or b"").replace(b'""', b'"')).decode() or None
            )
            offset = match.end()
            if match[3] != b",":
                return fields, offset
    return [], offset


def typed(fields, header):
    if len(fields) != len(header) or any(header.count(name) != 1 for name in HEADERS):
        return None
    row = {
        column: fields[header.index(name)]
        for column, name in zip(REPORT_SCHEMA.names, HEADERS)
    }
    to_validate = "{activity_type_id}/{status_id}/{activity_date_time}".format(**row)
    time_pattern = r"\d{14}|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    if (
        re.fullmatch(rf"\d{{1,9}}/\d{{1,9}}/({time_pattern})", to_validate)
        and len(row["subject"] or "") < 256
    ):
        with suppress(ValueError):
            digits = re.sub(r"\D", "", row["activity_date_time"])
            row["activity_date_time"] = datetime.strptime(digits, "%Y%m%d%H%M%S")
            row |= {name: int(row[name]) for name in ("activity_type_id", "status_id")}
            return row
    return None


def parse_byte_ranges(data, longest):
    """Split a file into byte ranges, returned as (start, end, kind, parsed record) tuples."""
    offset, header, ranges = 0, HEADERS, []
    while offset < len(data):
        line_end = data.find(b"\n", offset) + 1 or len(data)
        fields, end = read_record(data, offset)
        fields = [] if end > line_end and end - offset > longest else fields
        if "crm_activity_id" in fields:
            header = fields
            ranges.append((offset, end, "header", None))
        elif row := typed(fields, header):
            ranges.append((offset, end, "record", row))
        else:
            start = (
                ranges.pop()[0] if ranges and ranges[-1][2] == "rejected" else offset
            )
            ranges.append((start, line_end, "rejected", None))
        offset = ranges[-1][1]
    return ranges


def run_and_verify_salvage(spark, folder, files, longest=1 << 28):
    """Run salvage, verify its output against the reference parser, and return summary and ledger."""
    (folder / "inbox").mkdir()
    files = {
        name: text.encode("utf-8", "surrogateescape") for name, text in files.items()
    }
    for name, data in files.items():
        (folder / "inbox" / name).write_bytes(data)
    recovered = StoredTable(spark, folder / "recovered", DOWNSTREAM_SCHEMA)
    ledger = StoredTable(spark, folder / "ledger", LEDGER_SCHEMA)

    summary = salvage_path(
        spark, f"{folder}/inbox", recovered, ledger, longest_record=longest
    )

    ranges = [
        (name, *entry)
        for name, data in files.items()
        for entry in parse_byte_ranges(data, longest)
    ]
    assert sorted(
        (row[0].split("/")[-1], *row[1:]) for row in ledger.read().collect()
    ) == sorted((*metadata, row and row["activity_id"]) for *metadata, row in ranges)
    assert collect_row_counts(recovered.read()) == Counter(
        tuple(map(row.get, DOWNSTREAM_COLUMN_MAP)) for *_, row in ranges if row
    )
    assert all(
        (folder / "inbox" / name).read_bytes() == data for name, data in files.items()
    )
    return summary, ledger


def line(fields):
    return csv_text(header=fields, ending="\n")


def generate_corrupt_exports(rng):
    """Generate concatenated exports with mixed column orders, truncated rows and CSV inside notes."""
    column_orders = [slice(None), slice(None, None, -1)]
    parts = []
    for activity_id in range(150):
        order = rng.choice(column_orders) if rng.random() < 0.2 or not parts else order
        embedded_csv = "".join(
            line(fields[rng.choice(column_orders)]) for fields in (HEADERS, record())
        )
        note = rng.choice(["é🙂", 'a "b"\r\nc', "\n", f"\n{embedded_csv}", "\n\n;x"])
        fields = record(
            activity_id=activity_id, assignee_name=rng.choice("x\n"), details=note
        )
        text = line(fields[order])
        corruptions = [
            line(HEADERS[order]),
            line([*HEADERS[order], "\n"]),
            BOM + text,
            "\r\n",
            '"\n',
        ]
        corruptions += [
            text[: rng.randrange(len(text))] + "\n",
            text[:-2] + "\n",
            text[:-1] + "\r",
        ]
        parts.append(rng.choice([*corruptions, *[text] * 6, line(HEADERS[order])]))
    return "".join(parts)


def test_unclosed_quote_rejects_only_affected_lines(spark, tmp_path):
    header = line(HEADERS)
    valid = line(record(activity_id="007", details="two\nlines"))
    truncated = valid.removesuffix('es"\n') + "\n"
    files = {"a.csv": header + valid + truncated + "\n" + header + valid}

    summary, ledger = run_and_verify_salvage(spark, tmp_path, files)

    assert summary == SalvageSummary(
        2, 2, rejected_ranges=1, rejected_bytes=len(truncated) + 1
    )
    (reject,) = read_rejected_bytes(spark, f"{tmp_path}/inbox", ledger).collect()
    assert (reject.byte_start, reject.content) == (
        len(header + valid),
        f"{truncated}\n".encode(),
    )


def test_salvage_accounts_for_every_byte_across_input_splits(spark, tmp_path):
    valid, rng = line(record()), random.Random(0)
    files = {f"{number}.csv": generate_corrupt_exports(rng) for number in range(6)} | {
        "empty.csv": "",
        "mark.csv": BOM,
        "marked.csv": BOM + valid * 90 + valid[:-1],
        "twice-marked.csv": BOM * 2 + line(record(assignee_name="a\nb")) + valid,
        "lone-cr.csv": valid + valid[:-1] + "\r",
        "not-utf8.csv": valid + valid.replace("\n", "\udce9\n") + valid,
        "chained.csv": line(record(assignee_name="\n", details="\n"))[:-2] * 80,
        "endless.csv": valid + '"' + "never closed\n" * 3000 + valid,
        "long.csv": line(record(details="x\n" + valid * 300))
        + line(record(details="\n" * 5000)),
    }

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        summary, ledger = run_and_verify_salvage(spark, tmp_path, files, longest=6000)
        chunks = sorted(
            read_byte_ranges(spark, f"{tmp_path}/inbox", ledger.read(), 1000).collect()
        )

    assert summary.records > 500 and max(len(chunk.content) for chunk in chunks) < 2000
    assert {
        name.split("/")[-1]: b"".join(chunk.content for chunk in file_chunks)
        for name, file_chunks in groupby(chunks, lambda chunk: chunk.file_name)
    } == {
        name: text.encode("utf-8", "surrogateescape")
        for name, text in files.items()
        if text
    }


def test_salvage_raises_on_compressed_file(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(csv_text(*[record()] * 9).encode())
    )
    recovered = StoredTable(spark, tmp_path / "_recovered", DOWNSTREAM_SCHEMA)
    with pytest.raises(Exception, match="not compressed"):
        salvage_path(
            spark,
            str(tmp_path),
            recovered,
            StoredTable(spark, tmp_path / "_led", LEDGER_SCHEMA),
        )
    assert not recovered.exists()

"""Recover valid records from files that contain concatenated and truncated exports.

The result matches a sequential scan of each file. A header or valid record that begins at the start
of a line is consumed in full. Otherwise only that line is rejected, so an unclosed quote does not
affect later records. Every byte is assigned to exactly one range in a ledger.

No task has to scan a whole file. The candidate that starts on a line is independent of earlier
parser state: it is either the line itself, or a multiline *span* that runs through the line closing
its open quote. All candidates are built in parallel. Running aggregates, carried from each file
split to the next, then determine which ones a sequential scan would accept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    substring_index,
    when,
)

from rollbook.deliveries.records import (
    expected_headers,
    header_layout,
    rejection_reason,
    parse_typed_values,
)
from rollbook.functions import csv_text
from rollbook.functions.text import compute_once
from rollbook.operators.running import RunningAggregate, Timeline
from rollbook.operators.shaping import select_downstream_columns
from rollbook.operators.skew import salted_join
from rollbook.refresh.sync import Target
from rollbook.schemas import HEADER_PREFIX, HEADERS, LONG, REPORT_SCHEMA, TEXT, layout
from rollbook.sources.csv_files import LONGEST_RECORD
from rollbook.sources.lines import (
    file_id,
    read_file_lines,
    file_name,
    concat_lines,
    list_non_empty_files,
    read_byte_ranges,
)
from rollbook.sources.stored import StoredTable
from rollbook.workspace import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    short_lived_scratch,
    short_lived_shuffles,
)

# ``kind`` is header, record or rejected. ``byte_start`` is inclusive and ``byte_end`` is exclusive.
LEDGER_SCHEMA = layout(
    file_name=TEXT, byte_start=LONG, byte_end=LONG, kind=TEXT, activity_id_text=TEXT
)

_POSITION_KEY = ["file_id", "byte_start"]


@dataclass(frozen=True)
class SalvageSummary:
    records: int
    headers: int
    rejected_ranges: int
    rejected_bytes: int


def salvage_path(
    spark: SparkSession,
    path: str,
    recovered: Target,
    ledger: StoredTable,
    prefix: str = HEADER_PREFIX,
    longest_record: int = LONGEST_RECORD,
) -> SalvageSummary:
    """Overwrite a nine-column table with the records recovered from a path, including duplicates.

    A record must be well-formed UTF-8 CSV, with no misplaced or unclosed quote and no bare CR
    outside quotes. It is a header if a field equals the activity ID column name. Other records must
    pass import validation against the latest header, which defaults to the report's own. A span
    over ``longest_record`` bytes counts as unclosed. If no record is found, the table is unchanged.

    The ``ledger`` lists every header, record and maximal run of rejected bytes. The source files
    are not modified, so ``read_rejected_bytes`` can read every rejected range back from them.
    """
    with short_lived_scratch(spark), short_lived_shuffles(spark):
        lines = read_file_lines(spark, path, notes=csv_text.quote_roles(col("value")))
        scanner = _RecordRangeScanner(prefix, lines.is_split)
        validated = materialize(
            scanner.judged(
                scanner.with_headers(scanner.candidates(lines, longest_record))
            )
        )
        ranges = materialize(
            scanner.ranges(validated, list_non_empty_files(spark, path))
        )

        def write_records() -> None:
            records = validated.where(col("good") & ~col("is_header"))
            covered_keys = materialize(ranges.where("covered").select(_POSITION_KEY))
            recovered.ensure()
            if not ranges.where(~col("covered") & (col("kind") == "record")).isEmpty():
                accepted = records.join(covered_keys, _POSITION_KEY, "left_anti")
                recovered.replace(select_downstream_columns(accepted.select("typed.*")))

        def write_ledger() -> None:
            ledger.replace(scanner.ledger(ranges.where(~col("covered"))))

        run_concurrently(spark, lambda write: write(), [write_records, write_ledger])
    return _summarize_ledger(ledger.read())


def read_rejected_bytes(
    spark: SparkSession, path: str, ledger: StoredTable
) -> DataFrame:
    """Read every rejected range in a ledger, regardless of length; see ``read_byte_ranges``."""
    return read_byte_ranges(spark, path, ledger.read().where(col("kind") == "rejected"))


@dataclass(frozen=True)
class _RecordRangeScanner:
    """Classify file lines into byte ranges. ``is_split`` is true if any file has several blocks.

    A *stop* is a line that a quoted value cannot continue past. A candidate's ``stretch`` is the
    number of preceding stops, so the span opened by stop n covers exactly those with stretch n.
    """

    prefix: str
    is_split: bool

    def candidates(self, lines: Timeline, max_record_bytes: int) -> DataFrame:
        """Return each line or span that may be a header or record, with ``fields`` if well-formed.

        A candidate is ``inside`` if it starts within a span. It is ``contested`` if it affects
        header resolution: it contains a possible header, or its last line starts another span.
        """
        id_header = self.prefix + HEADERS["activity_id"]
        offset = col("at")
        line = col("line")
        stop = when(col("stops"), struct("at", "end", "opens", "closes"))
        lines = lines.with_running(
            stretch=RunningAggregate.sum(col("stops").cast("long"), "before"),
            before=RunningAggregate.max(stop, "before"),
            after=RunningAggregate.min(stop, "after"),
        ).rows
        span_flags = {
            name: (
                first.opens & last.closes & (last.end - first.at <= max_record_bytes)
            ).eqNullSafe(True)
            for name, first, last in (
                ("begins_span", stop, col("after")),
                ("inside", col("before"), coalesce(stop, "after")),
            )
        }
        has_enough_fields = substring_index(line, ",", len(REPORT_SCHEMA) - 1) != line
        starts_candidate = col("begins_span") | ~col("opens") & (
            has_enough_fields | line.contains(id_header)
        )
        start_offsets = array(
            when(starts_candidate, offset), when(col("inside"), col("before.at"))
        )
        is_first_line = offset == col("byte_start")
        text = col("text")
        fields = col("fields")
        return (
            lines.withColumns(span_flags)
            .withColumn("byte_start", explode(start_offsets))
            .dropna(subset="byte_start")
            .groupBy(_POSITION_KEY)
            .agg(
                F.max("end").alias("byte_end"),
                F.min("block").alias("block"),
                F.min(coalesce("stretch", lit(0))).alias("stretch"),
                bool_or(is_first_line & col("inside")).alias("inside"),
                bool_or(~is_first_line).alias("is_span"),
                bool_or(
                    line.contains(id_header) | ~is_first_line & col("begins_span")
                ).alias("contested"),
                concat_lines().alias("text"),
            )
            .withColumn("fields", compute_once(csv_text.parse_strict_record(text)))
            .withColumn("is_header", array_contains(fields, id_header).eqNullSafe(True))
            .withColumn(
                "declares", when(col("is_header"), header_layout(fields, self.prefix))
            )
            .drop("text")
        )

    def with_headers(self, candidates: DataFrame) -> DataFrame:
        """Flag the headers that a sequential scan would reach as ``in_force``.

        A header inside a span applies only if that span is rejected, which depends on the previous
        header. The few contested candidates are therefore iterated to a fixed point. Each pass
        resolves at least the first ambiguous header in every file, and usually all of them.
        """
        is_header = col("is_header")
        is_active = col("in_force")
        materialized, metrics = materialize_with_metrics(
            candidates.withColumn("in_force", is_header & ~col("inside")),
            doubts=count_if(is_header & col("inside")),
        )
        contested = materialized.where("contested")
        while metrics["doubts"]:
            is_reachable = is_header & ~col("covered")
            updated = self._with_cover(
                self.judged(contested, keep=materialized.columns)
            ).withColumns(
                {"in_force": is_reachable, "revised": is_reachable != is_active}
            )
            contested, metrics = materialize_with_metrics(
                updated.select(*materialized.columns, "revised"),
                doubts=count_if("revised"),
            )
        return materialized.where(~col("contested")).union(
            contested.select(materialized.columns)
        )

    def judged(self, candidates: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Parse each candidate's ``typed`` values and flag it ``good`` if valid, reachable or not."""
        active_header = when(col("in_force"), struct("byte_start", "declares"))
        default_layout = header_layout(lit(expected_headers(self.prefix)), self.prefix)
        fields = col("fields")
        is_header = col("is_header")
        return (
            self._in_order(candidates)
            .with_running(latest=RunningAggregate.max(active_header, "before"))
            .rows.withColumn(
                "layout", compute_once(coalesce("latest.declares", default_layout))
            )
            .withColumn("typed", compute_once(parse_typed_values()))
            .select(
                *(keep or candidates.drop("fields", "declares").columns),
                "typed",
                (is_header | fields.isNotNull() & rejection_reason().isNull()).alias(
                    "good"
                ),
                csv_text.field_value(fields, col("layout.activity_id")).alias(
                    "id_text"
                ),
            )
        )

    def ranges(self, validated: DataFrame, files: DataFrame) -> DataFrame:
        """Return the valid candidates' ranges, plus an empty EOF range carrying each file's name."""
        is_header = col("is_header")
        valid_candidates = self._with_cover(validated).where("good")
        valid_ranges = valid_candidates.select(
            *_POSITION_KEY,
            "byte_end",
            "block",
            "covered",
            when(is_header, "header").otherwise("record").alias("kind"),
            when(~is_header, col("id_text")).alias("activity_id_text"),
        )
        eof_markers = files.select(
            file_name(),
            file_id(file_name()),
            lit(False).alias("covered"),
            *[
                col("length").alias(name)
                for name in ("byte_start", "byte_end", "block")
            ],
        )
        return valid_ranges.unionByName(eof_markers, allowMissingColumns=True)

    def ledger(self, accepted_ranges: DataFrame) -> DataFrame:
        """Build the ledger from the accepted ranges, marking the gaps between them as rejected."""
        start = col("byte_start")
        end = col("byte_end")
        kind = col("kind")
        ordered = self._in_order(accepted_ranges).with_running(
            reached=RunningAggregate.max(end, "before")
        )
        gap = struct(
            coalesce("reached", lit(0)).alias("byte_start"),
            start.alias("byte_end"),
            lit("rejected").alias("kind"),
            lit(None).cast("string").alias("activity_id_text"),
        )
        gap_and_range = inline(array(gap, struct(start, end, kind, "activity_id_text")))
        entries = ordered.rows.select("file_id", gap_and_range).where(start < end)
        file_names = accepted_ranges.select("file_id", "file_name").dropna()
        return salted_join(entries, materialize(file_names), "file_id").select(
            LEDGER_SCHEMA.names
        )

    def _with_cover(self, validated: DataFrame) -> DataFrame:
        """Flag candidates that start inside an accepted span, and so are unreachable, as ``covered``.

        A valid span is accepted unless the previous span consumed its first line. In an unbroken
        chain of valid spans, every other one is therefore accepted, starting with the first.
        """
        segment = col("stretch")
        in_span = col("inside")
        chain_start = when(col("is_span") & ~col("good"), segment + 1).when(
            ~in_span, segment
        )
        with_chain_start = (
            self._in_order(validated)
            .with_running(free=RunningAggregate.max(chain_start, "before"))
            .rows
        )
        return with_chain_start.withColumn(
            "covered", in_span & ((segment - col("free")) % 2 == 1)
        )

    def _in_order(self, df: DataFrame) -> Timeline:
        return Timeline.of_blocks(df, "file_id", ["byte_start"], self.is_split)


def _summarize_ledger(ledger: DataFrame) -> SalvageSummary:
    kind = col("kind")
    length = col("byte_end") - col("byte_start")
    counts = [count_if(kind == name) for name in ("record", "header", "rejected")]
    rejected_bytes = coalesce(F.sum(when(kind == "rejected", length)), lit(0))
    return SalvageSummary(*ledger.agg(*counts, rejected_bytes).first())

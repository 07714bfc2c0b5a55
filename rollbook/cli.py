"""The command line: ``python -m rollbook``, or ``spark-submit rollbook/__main__.py`` on a cluster.

A location is a JDBC URL or a path. Database credentials come from ROLLBOOK_SOURCE_USER and
ROLLBOOK_SOURCE_PASSWORD, or ROLLBOOK_TARGET_USER and ROLLBOOK_TARGET_PASSWORD.
"""

from __future__ import annotations

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from rollbook import jobs
from rollbook.audits.volumes import require_report_rows
from rollbook.defaults import PROBE_DAY
from rollbook.deliveries.checks import validate_files
from rollbook.deliveries.loading import REJECTS_SCHEMA, import_path
from rollbook.deliveries.salvage import LEDGER_SCHEMA, salvage_path
from rollbook.errors import RollbookError, ValidationError
from rollbook.operators.rules import BASIC_RULES, DECLARED_RULES
from rollbook.periods import Period
from rollbook.plans.custom_sql import load_sql, run_sql
from rollbook.plans.editions import publish_edition
from rollbook.plans.page_index import PageIndex
from rollbook.refresh.export import export_report, refresh_via_csv
from rollbook.refresh.preflight import require_ready
from rollbook.refresh.sync import Target, sync
from rollbook.schemas import DOWNSTREAM_SCHEMA, HEADER_PREFIX
from rollbook.session import build_session
from rollbook.sources.csv_files import write_csv
from rollbook.sources.database import Database, DatabaseTable
from rollbook.sources.live import LOCKS, Consistency, LiveTables
from rollbook.sources.mirror import Mirror
from rollbook.sources.snapshot import Snapshot
from rollbook.sources.stored import StoredTable
from rollbook.sources.tables import Tables

Command = Callable[[SparkSession, Namespace], dict]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print its summary as JSON. On failure, print the error and return 1."""
    options = _build_parser().parse_args(argv)
    if "run" not in options:
        for name, job in jobs.discover_jobs().items():
            print(f"{name:28}{jobs.get_job_description(job)}")
        return 0
    try:
        if "start" in options:
            Period.parse(options.start, options.end)
        print(json.dumps(options.run(build_session(), options)))
    except (RollbookError, AnalysisException) as error:
        print(f"rollbook: {error}", file=sys.stderr)
        return 1
    return 0


def _query(spark: SparkSession, options: Namespace) -> dict:
    """Write the report, or the result of an SQL file, to a new folder of CSV files."""
    source = _load_source(spark, options)
    start = options.start
    end = options.end
    if options.sql:
        df = run_sql(
            spark, source, load_sql(options.sql), f"{start}000000", f"{end}235959"
        )
        write_csv(df, options.output)
    else:
        export_report(spark, source, start, end, options.output, options.header_prefix)
    return {"output": options.output}


def _validate(spark: SparkSession, options: Namespace) -> dict:
    """Check that every CSV file at a path has a header and at least one record."""
    return {"records": validate_files(spark, options.input)}


def _probe(spark: SparkSession, options: Namespace) -> dict:
    """Check that the report has rows for a date range."""
    require_report_rows(spark, _load_source(spark, options), options.start, options.end)
    return {"passed": True}


def _import(spark: SparkSession, options: Namespace) -> dict:
    """Overwrite the target from CSV files, quarantining invalid records."""
    target = _resolve_target(spark, options)
    rejects = StoredTable(spark, options.rejects, REJECTS_SCHEMA)
    summary = import_path(spark, options.input, target, rejects, options.header_prefix)
    if not summary.loaded_records:
        raise ValidationError(
            f"no record was accepted, so the target is unchanged: {summary}"
        )
    return asdict(summary)


def _salvage(spark: SparkSession, options: Namespace) -> dict:
    """Overwrite the target with valid records recovered from corrupt files, and log the rest."""
    target = _resolve_target(spark, options)
    ledger = StoredTable(spark, options.ledger, LEDGER_SCHEMA)
    summary = salvage_path(spark, options.input, target, ledger, options.header_prefix)
    if not summary.records:
        raise ValidationError(
            f"no record was recovered, so the target is unchanged: {summary}"
        )
    return asdict(summary)


def _sync(spark: SparkSession, options: Namespace) -> dict:
    """Query the report, validate it, and overwrite the target."""
    source = _load_source(spark, options)
    target = _resolve_target(spark, options)
    rules = DECLARED_RULES if options.narrow else BASIC_RULES
    summary = sync(
        spark, source, target, options.start, options.end, options.dry_run, rules
    )
    if summary.refused:
        raise ValidationError(f"the target is unchanged: {summary}")
    return asdict(summary)


def _preflight(spark: SparkSession, options: Namespace) -> dict:
    """Check that a target database accepts the credentials and its table can store the report."""
    target = _resolve_target(spark, options)
    if not isinstance(target, DatabaseTable):
        raise RollbookError("only a target database can be checked; give its JDBC URL")
    return asdict(
        require_ready(
            spark, _load_source(spark, options), target, options.start, options.end
        )
    )


def _refresh(spark: SparkSession, options: Namespace) -> dict:
    """Export the report as CSV, validate the export, and overwrite the target from it."""
    source = _load_source(spark, options)
    target = _resolve_target(spark, options)
    row_count = refresh_via_csv(
        spark, source, target, options.start, options.end, options.exports
    )
    return {"rows_written": row_count}


def _extract(spark: SparkSession, options: Namespace) -> dict:
    """Copy the five source tables into a snapshot, which other commands can use as a source."""
    return Snapshot(spark, options.snapshot).store(_load_source(spark, options))


def _mirror(spark: SparkSession, options: Namespace) -> dict:
    """Sync a mirror with a source database. Other commands can use the mirror as a source."""
    source = _load_source(spark, options)
    mirror = Mirror(spark, options.mirror)
    if not isinstance(source, LiveTables):
        raise RollbookError("only a source database can be mirrored; give its JDBC URL")
    change_counts = mirror.refresh(source).groupBy("table_name").count().collect()
    return {
        "release": mirror.releases.latest(),
        "changed_records": dict(sorted(change_counts)),
    }


def _edition(spark: SparkSession, options: Namespace) -> dict:
    """Publish the flat, staged, paged and SQL reports together, from one source snapshot."""
    source = _load_source(spark, options)
    start = options.start
    end = options.end
    return {
        "edition": publish_edition(
            spark, source, start, end, options.output, options.sql
        )
    }


def _index(spark: SparkSession, options: Namespace) -> dict:
    """Rebuild the page index that the indexed_page job uses to serve pages."""
    index = PageIndex(spark, options.index)
    return {
        "pages": index.build(_load_source(spark, options), options.start, options.end)
    }


def _run(spark: SparkSession, options: Namespace) -> dict:
    """Run any job, and write its result to a new folder of Parquet files."""
    job = jobs.discover_jobs().get(options.job)
    if job is None:
        raise RollbookError(
            f"there is no job {options.job!r}; `rollbook jobs` lists them"
        )
    data = options.source if jobs.is_stream(job) else _load_source(spark, options)
    job(spark, data, **jobs.parameters(job, options.set)).write.parquet(options.output)
    return {"output": options.output}


def _load_source(spark: SparkSession, options: Namespace) -> Tables:
    if options.source.startswith("jdbc:"):
        database = Database.from_environment("ROLLBOOK_SOURCE", options.source)
        lock_mode = options.locks or (
            "never" if options.run is _mirror else Consistency.locks
        )
        return database.tables(spark, options.table_prefix, Consistency(lock_mode))
    if (mirror := Mirror(spark, options.source)).exists():
        return mirror.tables()
    snapshot = Snapshot(spark, options.source)
    is_snapshot = snapshot.table("activity").exists()
    return (
        snapshot.tables() if is_snapshot else Tables.from_parquet(spark, options.source)
    )


def _resolve_target(spark: SparkSession, options: Namespace) -> Target:
    if options.target.startswith("jdbc:"):
        database = Database.from_environment("ROLLBOOK_TARGET", options.target)
        return DatabaseTable(
            spark, database, options.table, resumable=options.resumable
        )
    return StoredTable(spark, options.target, DOWNSTREAM_SCHEMA)


def _build_parser() -> ArgumentParser:
    source, target, dates, headers, files = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    source.add_argument(
        "--source", required=True, help="JDBC URL, mirror, snapshot or Parquet"
    )
    source.add_argument(
        "--locks", choices=LOCKS, help="when a source's writers have to wait"
    )
    source.add_argument(
        "--table-prefix", default="", help="before the source's table names"
    )
    target.add_argument(
        "--target", required=True, help="JDBC URL, or folder of a stored table"
    )
    target.add_argument(
        "--table", default="activity_report", help="name in a target database"
    )
    target.add_argument(
        "--resumable",
        action="store_true",
        help="keep what reaches a database for the next try",
    )
    dates.add_argument("--start", required=True, help="first day, YYYYMMDD")
    dates.add_argument("--end", required=True, help="last day, YYYYMMDD")
    headers.add_argument(
        "--header-prefix", default=HEADER_PREFIX, help="before each CSV header"
    )
    files.add_argument("--input", required=True, help="CSV file, folder or glob")

    parser = ArgumentParser(prog="rollbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    query_parser = add_command("query", _query, source, dates, headers)
    query_parser.add_argument("--output", required=True, help="folder to create")
    query_parser.add_argument("--sql", help="Spark SQL file that uses :start and :end")
    add_command("validate", _validate, files)
    probe_parser = add_command("probe", _probe, source)
    probe_parser.add_argument("--start", default=PROBE_DAY)
    probe_parser.add_argument("--end", default=PROBE_DAY)
    import_parser = add_command("import", _import, files, target, headers)
    import_parser.add_argument(
        "--rejects", required=True, help="folder of the table of rejects"
    )
    salvage_parser = add_command("salvage", _salvage, files, target, headers)
    salvage_parser.add_argument(
        "--ledger", required=True, help="folder of the table of byte ranges"
    )
    sync_parser = add_command("sync", _sync, source, target, dates)
    sync_parser.add_argument(
        "--dry-run", action="store_true", help="validate, but write nothing"
    )
    sync_parser.add_argument(
        "--narrow", action="store_true", help="also check the lists' lengths"
    )
    add_command("preflight", _preflight, source, target, dates)
    refresh_parser = add_command("refresh", _refresh, source, target, dates)
    refresh_parser.add_argument(
        "--exports", required=True, help="folder that keeps the exports"
    )
    extract_parser = add_command("extract", _extract, source)
    extract_parser.add_argument(
        "--snapshot", required=True, help="folder of the snapshot"
    )
    mirror_parser = add_command("mirror", _mirror, source)
    mirror_parser.add_argument("--mirror", required=True, help="folder of the mirror")
    edition_parser = add_command("edition", _edition, source, dates)
    edition_parser.add_argument(
        "--output", required=True, help="folder that keeps the editions"
    )
    edition_parser.add_argument(
        "--sql", help="Spark SQL file that uses :start and :end"
    )
    index_parser = add_command("index", _index, source, dates)
    index_parser.add_argument("--index", required=True, help="folder of the page index")
    run_parser = add_command("run", _run, source)
    run_parser.add_argument("job")
    run_parser.add_argument("--output", required=True, help="folder to create")
    run_parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    subparsers.add_parser("jobs", help="List the jobs that the run command takes.")
    return parser

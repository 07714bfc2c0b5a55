"""Intermediate report steps, for debugging where a row was dropped, duplicated or changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollbook.defaults import END, REPORTED_TYPES, START
from rollbook.functions.lists import (
    LENIENT_COLLATION,
    distinct_list_by_class,
    distinct_list,
)
from rollbook.operators.participants import (
    get_contact_details,
    contact_rows,
    get_activity_links,
    filter_primary,
)
from rollbook.operators.pruning import load_period, load_reported_activities
from rollbook.operators.ranking import page, row_count
from rollbook.operators.selection import filter_by_period, live, filter_by_types
from rollbook.operators.shaping import select_downstream_columns, with_headers
from rollbook.operators.spellings import (
    canonical_column_name,
    find_canonical_spellings,
    with_canonical_spelling,
)
from rollbook.periods import Period
from rollbook.plans.pages import PAGE_SIZE, ids_with_contacts
from rollbook.plans.report import (
    activity_report,
    get_participants,
    aggregate_role_lists,
)
from rollbook.plans.roles import target_detail, with_attributes
from rollbook.plans.staging import STAGED_COLUMNS, stacked_roles, stage, widened_targets
from rollbook.schemas import ACTIVITY_ATTRIBUTES, ROLES, TARGET
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import short_lived_scratch


def live_records(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return activities, excluding test, deleted and superseded records."""
    return live(Tables.of(spark, data)["activity"])


def time_window(
    spark: SparkSession, data: TableSource, start: str = START, end: str = END
) -> DataFrame:
    """Return activities in the date range, including non-live records."""
    period = Period.parse(start, end)
    return filter_by_period(Tables.of(spark, data).during(period)["activity"], period)


def activity_types(
    spark: SparkSession, data: TableSource, types: Sequence[int] = REPORTED_TYPES
) -> DataFrame:
    """Return activities of the given types, including non-live records."""
    return filter_by_types(Tables.of(spark, data)["activity"], types)


def role_links(
    spark: SparkSession,
    data: TableSource,
    start: str = START,
    end: str = END,
    role: int = TARGET,
) -> DataFrame:
    """Return the reported activities' links for one role, including duplicates and orphans."""
    tables, activities = load_period(spark, data, start, end)
    return get_activity_links(tables, activities.select("activity_id"), role)


def contact_lookup(
    spark: SparkSession, data: TableSource, start: str = START, end: str = END
) -> DataFrame:
    """Join the reported activities' links to contact names, dropping orphaned links."""
    tables, activities = load_period(spark, data, start, end)
    participants = contact_rows(
        tables, get_activity_links(tables, activities.select("activity_id"), *ROLES)
    )
    return participants.select(
        "activity_id", "record_type_id", "contact_id", "sort_name"
    )


def primary_email(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return one row per contact and primary email, with a null email if there is none."""
    return get_contact_details(Tables.of(spark, data), "email")[0]


def primary_address(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return one row per contact and primary address, with null address fields if there is none."""
    return get_contact_details(Tables.of(spark, data), "address")[0]


def target_name_lists(spark: SparkSession, data: TableSource) -> DataFrame:
    """List target names for every activity with a target, deduplicated by exact match."""
    return _aggregate_target_list(
        spark, data, distinct_list(col("sort_name")).alias("target_name")
    )


def target_id_lists(spark: SparkSession, data: TableSource) -> DataFrame:
    """List target ids for every activity with a target, sorted numerically."""
    return _aggregate_target_list(
        spark, data, distinct_list(col("contact_id")).alias("target_id")
    )


def collated_name_lists(spark: SparkSession, data: TableSource) -> DataFrame:
    """List target names for every activity with a target, deduplicating spelling variants."""
    tables = Tables.of(spark, data)
    canonicalized_tables = tables.replacing(
        contact=with_canonical_spelling(
            tables["contact"], "sort_name", LENIENT_COLLATION
        )
    )
    names = distinct_list_by_class(
        col("sort_name"), col(canonical_column_name("sort_name"))
    )
    return _aggregate_target_list(
        spark, canonicalized_tables, names.alias("target_name")
    )


def spelling_variants(spark: SparkSession, data: TableSource) -> DataFrame:
    """Map name and primary email variants to the paged report's canonical (minimum) spelling."""
    tables = Tables.of(spark, data)
    names, emails = (
        find_canonical_spellings(df, column, LENIENT_COLLATION).select(lit(column), "*")
        for column, df in (
            ("sort_name", tables["contact"]),
            ("email", filter_primary(tables["email"])),
        )
    )
    return names.union(emails).toDF("column_name", "spelling", "smallest")


def group_by_activity(
    spark: SparkSession, data: TableSource, start: str = START, end: str = END
) -> DataFrame:
    """Return the seven lists per reported activity with contacts, before joining its attributes."""
    return aggregate_role_lists(get_participants(*load_period(spark, data, start, end)))


def found_rows(
    spark: SparkSession, data: TableSource, start: str = START, end: str = END
) -> DataFrame:
    """Return the paged report's total row count across all pages."""
    return row_count(ids_with_contacts(*load_period(spark, data, start, end)))


def activity_page(
    spark: SparkSession,
    data: TableSource,
    start: str = START,
    end: str = END,
    offset: int = 0,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of reported activities, including those without contacts."""
    activities = load_reported_activities(
        Tables.of(spark, data), Period.parse(start, end)
    )
    activity_attributes = activities.select("activity_id", *ACTIVITY_ATTRIBUTES)
    return page(activity_attributes, "activity_id", offset, page_size)


def report_headers(
    spark: SparkSession, data: TableSource, start: str = START, end: str = END
) -> DataFrame:
    """Return the report with the source system's column headers, as used for export."""
    return with_headers(activity_report(spark, data, start, end))


def downstream_columns(
    spark: SparkSession, data: TableSource, start: str = START, end: str = END
) -> DataFrame:
    """Project the report to the nine downstream columns used as validation input."""
    return select_downstream_columns(activity_report(spark, data, start, end))


def staged_targets(
    spark: SparkSession,
    data: TableSource,
    start: str = START,
    end: str = END,
    view: str = "staged_targets",
) -> DataFrame:
    """Materialize the target detail as a temporary view and read it back as a later query would."""
    with short_lived_scratch(spark):
        stage(target_detail(spark, data, start, end), view)
    return spark.table(view)


def widened_target_rows(
    spark: SparkSession, data: TableSource, start: str = START, end: str = END
) -> DataFrame:
    """Return only the target rows of the staging table."""
    tables, activities = load_period(spark, data, start, end)
    targets = widened_targets(tables, activities)
    return with_attributes(tables, targets, activities).select(*STAGED_COLUMNS)


def stacked_role_rows(
    spark: SparkSession, data: TableSource, start: str = START, end: str = END
) -> DataFrame:
    """Return the union of staging rows for all three roles, before joining activity attributes."""
    return stacked_roles(*load_period(spark, data, start, end))


def _aggregate_target_list(
    spark: SparkSession, data: TableSource, agg_expr: Column
) -> DataFrame:
    tables = Tables.of(spark, data)
    links = get_activity_links(tables, tables.activities.select("activity_id"), TARGET)
    return contact_rows(tables, links).groupBy("activity_id").agg(agg_expr)

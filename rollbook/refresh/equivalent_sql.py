"""DuckDB reference queries for the refresh jobs. The tests use them as expected results."""

from __future__ import annotations

from rollbook.audits.equivalent_sql import DUPLICATE_CONTACT_CLUSTERS
from rollbook.plans.equivalent_sql import (
    ATTRIBUTES,
    DETAIL_HEADERS,
    DOWNSTREAM_COLUMNS,
    IN_2024,
    IS_REPORTED,
    IS_SELECTED,
    DOWNSTREAM_SELECT_LIST,
    REPORT_HEADERS,
    SEPARATOR,
    TARGET_DETAIL,
    linked,
    list_items,
    report,
)

IS_INVALID = "(status_id IS NULL OR coalesce(length(subject), 0) > 255)"


def _latest_changes(table_name: str) -> str:
    return f"""(
    SELECT * FROM {table_name}_change
    QUALIFY 1 = row_number()
        OVER (PARTITION BY {table_name}_id ORDER BY changed_at DESC, change_id DESC))"""


def _apply_changes(table_name: str, columns: str) -> str:
    return f"""(
    SELECT * FROM {table_name} WHERE id NOT IN (SELECT {table_name}_id FROM {table_name}_change)
    UNION ALL SELECT {table_name}_id, {columns} FROM {_latest_changes(table_name)} WHERE change_kind <> 'delete')"""


def _csv_round_trip(relation: str, text_columns: str) -> str:
    """Simulate a CSV round trip: convert empty strings to null and truncate times to seconds."""
    empty_to_null = ", ".join(
        f"nullif({column}, '') AS {column}" for column in text_columns.split()
    )
    truncated_time = "date_trunc('second', activity_date_time) AS activity_date_time"
    return f"(SELECT * REPLACE ({empty_to_null}, {truncated_time}) FROM {relation})"


def _target_after_refresh(report_sql: str, accept_condition: str) -> str:
    """Return SQL for the downstream table, refreshed only if an aggregate condition holds."""
    return f"""
    WITH fresh AS {report_sql}, verdict AS (SELECT {accept_condition} AS accepted FROM fresh)
    SELECT {DOWNSTREAM_SELECT_LIST} FROM fresh WHERE (FROM verdict)
    UNION ALL SELECT * FROM report_target WHERE NOT (FROM verdict)"""


def _parse_day(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{8}}') AND {column} >= '0001'
        THEN try_strptime({column}, '%Y%m%d') END"""


_IS_VALID = f"count(*) > 0 AND count(*) FILTER ({IS_INVALID}) = 0"
_REPORT_TEXT_COLUMNS = (
    "assignee_name target_name source_email target_email subject details"
)
_DETAIL_TEXT_COLUMNS = "target_name target_email subject details street_name street_address city postal_code"
MERGED_ACTIVITY = _apply_changes(
    "activity", f"{ATTRIBUTES}, is_test, is_deleted, is_current_revision"
)
MERGED_CONTACT = _apply_changes("contact", "sort_name")
ERASED_CONTACTS = f"""(
    SELECT contact_id AS gone FROM {_latest_changes("contact")} WHERE change_kind = 'delete')"""

REPORT_SYNC = _target_after_refresh(report(), _IS_VALID)

REPLACE_TABLE = _target_after_refresh(report(), "count(*) > 0")

ENSURE_TABLE = """
    SELECT * FROM report_target target(Assignee_Name_act, Target_Name_act, Source_Email_act,
        Target_Email_act, Activity_Type_act, Subject_act, Activity_Date_act, Activity_Status_act,
        Activity_Details_act)"""

SYNC_DRY_RUN = f"""
    WITH counts AS (
        SELECT count(*) AS report_rows, count(*) FILTER ({IS_INVALID}) AS invalid_rows,
            count(*) FILTER (length(source_email) > 255 OR length(target_email) > 255)
                AS wide_email_rows
        FROM {report()})
    SELECT CASE WHEN report_rows = 0 THEN 'empty' WHEN invalid_rows > 0 THEN 'invalid'
            ELSE 'dry_run' END AS outcome,
        *, 0::BIGINT AS rows_written, (SELECT count(*) FROM report_target) AS target_rows
    FROM counts"""

SYNC_SUMMARY = f"""
    SELECT * REPLACE (
        replace(outcome, 'dry_run', 'replaced') AS outcome,
        IF(outcome = 'dry_run', report_rows, 0) AS rows_written,
        IF(outcome = 'dry_run', report_rows, target_rows) AS target_rows)
    FROM ({SYNC_DRY_RUN})"""

DATABASE_SYNC = f"""
    WITH fresh AS {report("year(activity_date_time) IN (2023, 2024)")},
    valid AS (SELECT year(activity_date_time) AS year FROM fresh GROUP BY ALL HAVING {_IS_VALID})
    SELECT {DOWNSTREAM_SELECT_LIST} FROM fresh
    WHERE year(activity_date_time) = (SELECT max(year) FROM valid)"""

REPORT_CSV_EXPORT = (
    f"SELECT {REPORT_HEADERS} FROM {_csv_round_trip(report(), _REPORT_TEXT_COLUMNS)}"
)

DETAIL_CSV_EXPORT = f"""
    SELECT {DETAIL_HEADERS} FROM {_csv_round_trip(f"({TARGET_DETAIL})", _DETAIL_TEXT_COLUMNS)}"""

CSV_REFRESH = _target_after_refresh(
    _csv_round_trip(
        report("strftime(activity_date_time, '%Y%m') = '202502'"), _REPORT_TEXT_COLUMNS
    ),
    "count(*) > 0",
)

VALIDATE_EXPORT = f"""
    SELECT 'records' AS check_name, count(*) AS observed, observed > 0 AS passed
    FROM activity WHERE {IS_SELECTED}
    UNION ALL SELECT 'header_fields', 14, true"""

VALIDATE_NON_EMPTY = f"""
    SELECT 'row_count' AS check_name, count(*) AS observed, observed > 0 AS passed
    FROM activity WHERE {IS_REPORTED} AND activity_date_time::DATE = DATE '2022-01-01'"""

DAY_BOUNDS = f"""
    SELECT request_id, {_parse_day("start_text")} AS window_start,
        {_parse_day("end_text")} + INTERVAL 86399 SECOND AS window_end,
        CASE WHEN regexp_full_match(start_text || '/' || end_text, '[0-9]{{8}}/[0-9]{{8}}')
                IS NOT TRUE THEN 'malformed'
            WHEN window_start IS NULL OR window_end IS NULL THEN 'impossible'
            WHEN window_start > window_end THEN 'reversed' ELSE 'ok' END AS verdict
    FROM run_request"""

_IN_WINDOW = (
    "date_trunc('second', activity_date_time) BETWEEN window_start AND window_end"
)

REQUEST_WINDOW_SUMMARY = f"""
    SELECT request_id, count(DISTINCT id) AS activities, count(contact_id) AS target_pairs,
        count(DISTINCT contact_id) AS targets
    FROM ({DAY_BOUNDS})
    LEFT JOIN (SELECT * FROM activity WHERE {IS_REPORTED}) ON {_IN_WINDOW}
    LEFT JOIN (SELECT DISTINCT activity_id, contact_id FROM {linked("record_type_id = 3")})
        ON activity_id = id
    WHERE verdict = 'ok' GROUP BY request_id"""

SYNC_SCHEDULE = f"""
    WITH judged AS (
        SELECT request_id, requested_at, IF(verdict = 'ok', count(id), NULL) AS report_rows,
            CASE WHEN verdict <> 'ok' THEN 'rejected' WHEN count(id) = 0 THEN 'empty'
                WHEN bool_or({IS_INVALID}) THEN 'invalid' WHEN dry_run = 1 THEN 'dry_run'
                ELSE 'replaced' END AS outcome
        FROM run_request JOIN ({DAY_BOUNDS}) USING (request_id)
        LEFT JOIN (SELECT * FROM activity WHERE {IS_REPORTED}) ON {_IN_WINDOW}
        GROUP BY request_id, requested_at, verdict, dry_run)
    SELECT request_id, outcome, report_rows,
        coalesce(last_value(IF(outcome = 'replaced', report_rows, NULL) IGNORE NULLS)
            OVER (ORDER BY requested_at, request_id), (SELECT count(*) FROM report_target))
            AS target_rows
    FROM judged"""

QUARANTINE_LOAD = f"""
    SELECT activity_id, reasons IS NULL AS loaded, reasons FROM (
        SELECT activity_id, nullif(concat_ws(',',
            IF(status_id IS NULL, 'null_status', NULL),
            IF(length(subject) > 255, 'long_subject', NULL),
            IF(length(source_email) > 255, 'long_source_email', NULL),
            IF(length(target_email) > 255, 'long_target_email', NULL),
            IF(strlen(assignee_name) > 65535, 'long_assignee_name', NULL),
            IF(strlen(target_name) > 65535, 'long_target_name', NULL)), '') AS reasons
        FROM {report("true")})"""

MONTHLY_BACKFILL = f"""
    SELECT month::DATE AS month_start, count(activity_id) AS activities,
        count(target_id) AS with_targets,
        sum(length(concat(assignee_name, target_name, source_id, assignee_id, target_id,
            source_email, target_email)))::BIGINT AS list_chars
    FROM generate_series(DATE '2022-01-01', DATE '2025-03-01', INTERVAL 1 MONTH) months(month)
    LEFT JOIN {report("true")} ON date_trunc('month', activity_date_time) = month
    GROUP BY month"""

WINDOW_REFRESH = f"""
    WITH fresh AS {report(activity=MERGED_ACTIVITY)}
    SELECT * FROM fresh UNION ALL SELECT * FROM {report("true")}
    WHERE NOT EXISTS (FROM fresh)
        OR NOT ({IN_2024} OR activity_id IN (SELECT activity_id FROM fresh))"""

ACTIVITY_MERGE = f"SELECT * FROM {MERGED_ACTIVITY}"

INCREMENTAL_REPORT = f"""
    WITH stored AS {report()},
    fresh AS {report(activity=MERGED_ACTIVITY, contact=MERGED_CONTACT)},
    unchanged AS (FROM stored INTERSECT FROM fresh)
    SELECT *, CASE WHEN activity_id IN (SELECT activity_id FROM unchanged) THEN 'same'
        WHEN activity_id IN (SELECT activity_id FROM stored) THEN 'changed'
        ELSE 'added' END AS row_state
    FROM fresh"""

TARGET_DELTA = f"""
    SELECT * EXCLUDE (side), count(*) FILTER (side = 'before') AS copies_before,
        count(*) FILTER (side = 'after') AS copies_after
    FROM (SELECT *, 'before' AS side FROM ({DOWNSTREAM_COLUMNS})
        UNION ALL SELECT {DOWNSTREAM_SELECT_LIST}, 'after' FROM {report(activity=MERGED_ACTIVITY)})
    GROUP BY ALL HAVING copies_before <> copies_after"""

STATUS_HISTORY = """
    WITH states AS (
        SELECT DISTINCT activity_id, changed_at, change_id, status_id,
            IF(change_kind = 'delete', 'absent', coalesce(status_id::VARCHAR, 'none')) AS state
        FROM activity_change
        UNION ALL
        SELECT id, NULL, NULL, status_id, coalesce(status_id::VARCHAR, 'none') FROM activity),
    starts AS (
        SELECT * FROM states
        QUALIFY state IS DISTINCT FROM lag(state)
            OVER (PARTITION BY activity_id ORDER BY changed_at NULLS FIRST, change_id))
    SELECT activity_id, (count(*) FILTER (state <> 'absent') OVER runs)::INTEGER AS version_no,
        status_id, changed_at AS valid_from, lead(changed_at) OVER runs AS valid_to
    FROM starts
    WINDOW runs AS (PARTITION BY activity_id ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY state <> 'absent'"""

CONTACT_ERASURE = f"""
    WITH erased AS {ERASED_CONTACTS},
    kept AS (SELECT activity_id FROM activity_contact WHERE contact_id NOT IN (FROM erased))
    SELECT gone AS contact_id,
        (SELECT count(*) FROM contact WHERE id = gone) AS contact_rows,
        (SELECT count(*) FROM email WHERE contact_id = gone) AS email_rows,
        (SELECT count(*) FROM address WHERE contact_id = gone) AS address_rows,
        (SELECT count(*) FROM activity_contact WHERE contact_id = gone) AS link_rows,
        (SELECT count(DISTINCT activity_id) FROM activity_contact
            WHERE contact_id = gone AND activity_id NOT IN (FROM kept)) AS orphaned_activities
    FROM erased"""

_LISTS = f"""
    SELECT activity_id, list_name, string_agg(item, {SEPARATOR} ORDER BY number, item) AS list
    FROM {list_items(linked(IS_REPORTED))} GROUP BY ALL"""

CONTACT_MERGE = f"""
    WITH clusters AS ({DUPLICATE_CONTACT_CLUSTERS}),
    folded AS (
        SELECT cluster_id AS id, coalesce(
            first(sort_name ORDER BY contact_id) FILTER (trim(sort_name, ' ') <> ''),
            first(sort_name ORDER BY contact_id)) AS sort_name
        FROM contact JOIN clusters ON contact.id = contact_id GROUP BY cluster_id),
    moved AS (
        SELECT activity_id, cluster_id AS contact_id, record_type_id
        FROM activity_contact JOIN clusters USING (contact_id)),
    kept AS (
        SELECT cluster_id, email, is_primary FROM email JOIN clusters USING (contact_id)
        WHERE is_primary = 1
        QUALIFY contact_id = coalesce(min(contact_id) FILTER (trim(email, ' ') <> '')
            OVER (PARTITION BY cluster_id), contact_id)),
    earlier AS ({_LISTS}),
    later AS (
        WITH contact AS (FROM folded), activity_contact AS (FROM moved),
            email(contact_id, email, is_primary) AS (FROM kept)
        {_LISTS})
    SELECT activity_id, list_name, earlier.list AS list_before, later.list AS list_after
    FROM earlier FULL JOIN later USING (activity_id, list_name)
    WHERE earlier.list IS DISTINCT FROM later.list"""

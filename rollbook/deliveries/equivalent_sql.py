"""Reference DuckDB SQL for the delivered-file jobs. Tests compare job output with these queries."""

from __future__ import annotations

from rollbook.deliveries.records import expected_headers
from rollbook.plans.equivalent_sql import DOWNSTREAM_SELECT_LIST

_HEADERS = str(expected_headers())

DELIVERED_RECORDS = r"""
    WITH split AS (
        SELECT file_id, regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''),
            '(?:"[^"]*"?|[^"\r\n])+') AS records
        FROM export_file),
    numbered AS (
        SELECT file_id, (generate_subscripts(records, 1) - 1)::INTEGER AS record_no,
            regexp_extract_all(',' || unnest(records), ',((?:"[^"]*"?|[^",])*)', 1) AS raw
        FROM split)
    SELECT file_id, record_no,
        [nullif(IF(starts_with(field, '"'),
            replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), '')
            FOR field IN raw] AS fields
    FROM numbered"""

_WITH_HEADER = f"""(
    WITH records AS ({DELIVERED_RECORDS})
    SELECT f.* EXCLUDE (csv_text), coalesce(h.fields, []) AS header, r.record_no, r.fields
    FROM export_file f
    LEFT JOIN records h ON h.file_id = f.file_id AND h.record_no = 0
    LEFT JOIN records r ON r.file_id = f.file_id AND r.record_no > 0)"""


def _field_sql(header: str) -> str:
    return f"fields[list_position(header, 'crm_{header}')]"


def _number(header: str, max_digits: int, sql_type: str) -> str:
    return f"nullif(regexp_extract({_field_sql(header)}, '^[0-9]{{1,{max_digits}}}$'), '')::{sql_type}"


def _parse_timestamp_sql(text: str, fmt: str) -> str:
    """Build SQL that parses a timestamp, returning NULL unless it round-trips to the same text."""
    parsed = f"try_strptime({text}, '{fmt}')"
    return (
        f"IF(strftime({parsed}, '{fmt}') = {text} AND {text} >= '0001', {parsed}, NULL)"
    )


_DATE = _field_sql("activity_activity_date_time")


def judged(records: str) -> str:
    """Build SQL that parses ``fields`` by ``header`` into typed values and an ``accepted`` flag."""
    return f"""(
    SELECT *,
        {_field_sql("contact_contact_assignee")} AS assignee_name,
        {_field_sql("contact_contact_target")} AS target_name,
        {_field_sql("email_contact_source_email")} AS source_email,
        {_field_sql("email_contact_target_email")} AS target_email,
        {_field_sql("activity_activity_subject")} AS subject,
        {_field_sql("activity_details")} AS details,
        {_number("activity_id", 18, "BIGINT")} AS activity_id,
        {_number("activity_activity_type_id", 9, "INTEGER")} AS activity_type_id,
        {_number("activity_status_id", 9, "INTEGER")} AS status_id,
        coalesce({_parse_timestamp_sql(_DATE, "%Y-%m-%d %H:%M:%S")}, {_parse_timestamp_sql(_DATE, "%Y%m%d%H%M%S")})
            AS activity_date_time,
        coalesce(list_sort([h FOR h IN header IF h IN {_HEADERS}]) = list_sort({_HEADERS})
            AND len(fields) = len(header) AND activity_type_id IS NOT NULL
            AND status_id IS NOT NULL AND activity_date_time IS NOT NULL
            AND coalesce(length(subject), 0) <= 255, false) AS accepted
    FROM {records})"""


VALIDATED_RECORDS = judged(_WITH_HEADER)

CSV_VALIDATION = f"""
    SELECT file_id, len(header)::INTEGER AS header_fields, count(record_no) AS records,
        CASE WHEN len(header) = 0 THEN 'no_header' WHEN records = 0 THEN 'no_rows' ELSE 'ok' END
            AS outcome
    FROM {_WITH_HEADER} GROUP BY file_id, header"""

CSV_IMPORT = f"SELECT {DOWNSTREAM_SELECT_LIST} FROM {VALIDATED_RECORDS} WHERE accepted"

COMPACT_TIMESTAMP = f"""
    SELECT file_id, fields[1] AS id_text, fields[2] AS date_text,
        {_parse_timestamp_sql("date_text", "%Y%m%d%H%M%S")} AS activity_date_time
    FROM {_WITH_HEADER}
    WHERE header = ['crm_activity_id', 'crm_activity_activity_date_time'] AND len(fields) = 2"""

EXPORT_CONSOLIDATION = f"""
    SELECT office, activity_id, file_id, target_name, activity_type_id, subject,
        activity_date_time, status_id,
        count(*) OVER (PARTITION BY office, activity_id) AS deliveries
    FROM {VALIDATED_RECORDS} WHERE accepted AND activity_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY office, activity_id ORDER BY received_at DESC, file_id DESC, record_no DESC)"""

EXPORT_DRIFT_AUDIT = f"""
    WITH layouts AS (
        SELECT file_id,
            len([h FOR h IN {_HEADERS} IF NOT list_contains(header, h)])::INT AS missing_headers,
            len([h FOR h IN header IF h IS NULL OR h NOT IN {_HEADERS}])::INTEGER AS extra_headers,
            header IS NOT DISTINCT FROM {_HEADERS} AS exact_layout,
            count(*) FILTER (len(fields) < len(header)) AS short_records,
            count(*) FILTER (len(fields) > len(header)) AS long_records
        FROM {_WITH_HEADER} GROUP BY file_id, header)
    SELECT layouts.*, nullif(first_value(file_id)
        OVER (PARTITION BY office, csv_text ORDER BY received_at, file_id), file_id) AS resend_of
    FROM layouts JOIN export_file USING (file_id)"""

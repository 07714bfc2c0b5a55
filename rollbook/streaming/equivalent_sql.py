"""Reference DuckDB queries that the tests use as expected results for the streaming jobs."""

from rollbook.deliveries.equivalent_sql import VALIDATED_RECORDS
from rollbook.outreach.equivalent_sql import TOUCHES
from rollbook.plans.equivalent_sql import IS_LIVE, PREFERRED_EMAILS, linked, report
from rollbook.refresh.equivalent_sql import MERGED_ACTIVITY

FILE_LEDGER = f"""
    SELECT file_id, count(*) FILTER (accepted) AS loaded_records,
        count(record_no) FILTER (NOT accepted) AS rejected_records,
        max(activity_date_time) FILTER (accepted) AS newest_date
    FROM {VALIDATED_RECORDS} GROUP BY file_id"""

REPORT_AFTER_FEED = f"SELECT * FROM {report(activity=MERGED_ACTIVITY)}"

DAILY_COUNTS = f"""
    SELECT activity_date_time::DATE AS activity_day, activity_type_id, count(*) AS activities,
        count(*) FILTER (status_id = 2) AS completed, count(*) FILTER (status_id = 1) AS scheduled,
        max(activity_date_time) AS last_date
    FROM activity WHERE {IS_LIVE} AND activity_date_time IS NOT NULL GROUP BY ALL"""

ASSIGNMENT_NOTICES = f"""
    SELECT DISTINCT activity_id, contact_id AS assignee_id, mailbox AS assignee_email, subject,
        activity_date_time
    FROM {linked(f"{IS_LIVE} AND status_id = 1 AND record_type_id = 1")}
    LEFT JOIN {PREFERRED_EMAILS} USING (contact_id)"""

LAST_TOUCH = f"""
    SELECT contact_id, count(*) OVER (PARTITION BY contact_id) AS touches,
        activity_id AS last_activity_id, time AS last_touch, status_id AS last_status_id
    FROM {TOUCHES}
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY time DESC, activity_id DESC) = 1"""

EDIT_SESSIONS = """
    WITH edits AS (
        SELECT *, changed_at > lag(changed_at)
            OVER (PARTITION BY changed_by ORDER BY changed_at) + INTERVAL 30 MINUTE AS after_pause
        FROM (SELECT DISTINCT * FROM activity_change WHERE changed_by IS NOT NULL)),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause)
            OVER (PARTITION BY changed_by ORDER BY changed_at) AS session
        FROM edits)
    SELECT changed_by, min(changed_at) AS session_start, max(changed_at) AS session_end,
        count(*) AS changes, count(DISTINCT activity_id) AS activities,
        count(*) FILTER (change_kind = 'delete') AS deletes
    FROM numbered GROUP BY changed_by, session"""

FEED_LAG = """
    SELECT date_trunc('hour', changed_at) AS hour_start, count(*) AS deliveries,
        count(DISTINCT change_id) AS changes,
        count(DISTINCT change_id) FILTER (received_at > changed_at + INTERVAL 1 HOUR)
            AS late_changes,
        floor(max(epoch_us(received_at) - epoch_us(changed_at)) / 1000)::BIGINT AS max_lag_ms
    FROM activity_change GROUP BY ALL"""

"""Brute-force DuckDB reference queries that the tests use to validate the outreach jobs."""

from rollbook.plans.equivalent_sql import (
    AREAS,
    IS_LIVE,
    IS_SELECTED,
    PREFERRED_EMAILS,
    list_agg,
    linked,
)

TOUCHES = f"""(
    SELECT DISTINCT activity_id, contact_id, activity_date_time AS time, activity_type_id, status_id
    FROM {linked(f"{IS_LIVE} AND record_type_id = 3 AND activity_date_time IS NOT NULL")})"""
_TARGETS = f"""(
    SELECT DISTINCT activity_id, contact_id AS target FROM {linked("record_type_id = 3")})"""
_SELECTED_TARGETS = linked(f"{IS_SELECTED} AND record_type_id = 3")

ACTIVITY_ROLLUP = f"""
    SELECT grouping(month_start, activity_type_id, status_id)::INTEGER AS rolled_up,
        month_start, activity_type_id, status_id,
        count(DISTINCT id) AS activities, count(DISTINCT target) AS targets
    FROM (SELECT *, date_trunc('month', activity_date_time)::DATE AS month_start FROM activity)
    LEFT JOIN {_TARGETS} ON activity_id = id
    WHERE {IS_LIVE} AND month_start IS NOT NULL
    GROUP BY CUBE (month_start, activity_type_id, status_id) HAVING activities > 0"""

ASSIGNEE_WORKLOAD = f"""
    WITH assigned AS (
        SELECT activity_id, contact_id, sort_name, status_id, activity_date_time,
            status_id = 1 AND activity_date_time < DATE '2025-04-01' AS late
        FROM {linked(f"{IS_LIVE} AND record_type_id = 1")})
    SELECT contact_id AS assignee_id, sort_name AS assignee_name,
        count(DISTINCT activity_id) AS activities,
        count(DISTINCT activity_id) FILTER (status_id = 2) AS completed,
        count(DISTINCT activity_id) FILTER (late) AS overdue,
        first(activity_id ORDER BY activity_date_time, activity_id) FILTER (late)
            AS oldest_overdue_id,
        count(DISTINCT target) AS targets, rank() OVER (ORDER BY activities DESC) AS workload_rank
    FROM assigned LEFT JOIN {_TARGETS} USING (activity_id) GROUP BY contact_id, sort_name"""

SOURCE_DIGEST = f"""
    WITH created AS (
        SELECT DISTINCT contact_id, activity_id, activity_date_time, status_id,
            activity_id IN (SELECT activity_id FROM {linked("record_type_id = 1")}) AS staffed
        FROM {linked(f"{IS_SELECTED} AND record_type_id = 2")})
    SELECT contact_id AS source_id, date_trunc('week', activity_date_time)::DATE AS week_start,
        mailbox AS source_email, count(*) AS activities,
        count(*) FILTER (status_id = 1) AS scheduled, count(*) FILTER (NOT staffed) AS unassigned,
        array_to_string(
            list(activity_id ORDER BY activity_date_time DESC, activity_id DESC)[:3], ',')
            AS latest_ids
    FROM created LEFT JOIN {PREFERRED_EMAILS} USING (contact_id) GROUP BY 1, 2, 3"""

CONTACT_ENGAGEMENT = f"""
    SELECT id AS contact_id, mailbox AS primary_email, count(time) AS touches,
        count(*) FILTER (time >= DATE '2024-04-01') AS recent_touches,
        min(time) AS first_touch, max(time) AS last_touch,
        last(activity_id ORDER BY time, activity_id) AS last_activity_id,
        CASE WHEN touches = 0 THEN 'never' WHEN recent_touches = 0 THEN 'lapsed' ELSE 'active' END
            AS engagement
    FROM contact LEFT JOIN {PREFERRED_EMAILS} m ON m.contact_id = id
    LEFT JOIN {TOUCHES} t ON t.contact_id = id AND time < DATE '2025-04-01'
    GROUP BY id, mailbox"""

COHORT_RETENTION = f"""
    WITH visits AS (
        SELECT *,
            date_trunc('month', min(time) OVER (PARTITION BY contact_id))::DATE AS cohort_month
        FROM {TOUCHES}),
    cohorts AS (SELECT cohort_month, count(DISTINCT contact_id) AS size FROM visits GROUP BY ALL)
    SELECT cohort_month, date_diff('month', cohort_month, time)::INTEGER AS months_since,
        count(DISTINCT contact_id) AS active, size AS cohort_size, active / size AS retention
    FROM visits JOIN cohorts USING (cohort_month) GROUP BY 1, 2, size"""

FOLLOW_UP_GAPS = f"""
    WITH touches AS {TOUCHES}
    SELECT t.activity_id, t.contact_id, t.time AS attempted_at,
        first(done.activity_id ORDER BY done.time, done.activity_id) AS follow_up_id,
        (epoch_us(min(done.time)) - epoch_us(t.time)) // 1000000 AS wait_seconds
    FROM touches t LEFT JOIN (SELECT * FROM touches WHERE status_id = 2) done
        ON done.contact_id = t.contact_id AND done.time > t.time
    WHERE t.status_id IN (4, 5) GROUP BY 1, 2, 3"""

TOUCH_ATTRIBUTION = f"""
    WITH touches AS {TOUCHES},
    shares AS (
        SELECT cause.activity_id,
            1 / count(*) OVER (PARTITION BY outcome.activity_id, contact_id) AS share
        FROM touches outcome JOIN touches cause USING (contact_id)
        WHERE outcome.activity_type_id = 7 AND cause.activity_type_id IN (35, 36)
            AND cause.time < outcome.time AND cause.time >= outcome.time - INTERVAL 90 DAY)
    SELECT activity_id, count(*) AS outcomes, fsum(share) AS credit FROM shares GROUP BY ALL"""

AREA_COVERAGE = f"""
    SELECT area, count(DISTINCT id) AS contacts, count(DISTINCT t.contact_id) AS reached,
        count(DISTINCT activity_id) AS activities, reached / contacts AS reached_share
    FROM contact LEFT JOIN {AREAS} a ON a.contact_id = id
    LEFT JOIN {_SELECTED_TARGETS} t ON t.contact_id = id GROUP BY area"""

HOUSEHOLD_MAILING_LIST = f"""
    SELECT lower(trim(street_address, ' ')) AS street_key,
        lower(trim(postal_code, ' ')) AS postal_key, min(city) AS city,
        count(DISTINCT contact_id) AS members, {list_agg("sort_name")} AS member_names,
        count(DISTINCT activity_id) AS activities, max(activity_date_time) AS last_date
    FROM {_SELECTED_TARGETS} JOIN address USING (contact_id)
    WHERE is_primary = 1 AND street_key <> '' AND postal_key <> '' GROUP BY 1, 2"""

ACTIVITY_SEARCH = f"""
    WITH words AS (
        SELECT id AS activity_id,
            lower(unnest(regexp_extract_all(concat(subject, ' ', details), '[A-Za-z0-9]+'))) AS word
        FROM activity WHERE {IS_LIVE}),
    found AS (
        SELECT activity_id, count(*) AS hits,
            string_agg(DISTINCT word, ',' ORDER BY word) AS matched_words
        FROM words WHERE word IN ('damp', 'heating', 'lock') GROUP BY activity_id),
    names AS (
        SELECT activity_id, {list_agg("sort_name")} AS target_name
        FROM {linked("record_type_id = 3")} GROUP BY activity_id)
    SELECT * FROM found LEFT JOIN names USING (activity_id)"""

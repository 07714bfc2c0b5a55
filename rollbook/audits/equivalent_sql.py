"""Brute-force DuckDB reference queries for the audits. Tests compare job output against these."""

from rollbook.plans.equivalent_sql import (
    AREAS,
    IN_2024,
    IS_LIVE,
    IS_REPORTED,
    DOWNSTREAM_SELECT_LIST,
    SEPARATOR,
    cut,
    linked,
    list_items,
    report,
)

SOURCE_SMOKE_CHECK = f"""
    SELECT start_day, end_day, count(id) AS report_rows, report_rows > 0 AS passed
    FROM (VALUES (DATE '2022-01-01', DATE '2022-01-01'), (DATE '2023-06-01', DATE '2023-06-01'),
                 (DATE '2024-01-01', DATE '2024-12-31'), (DATE '2019-01-01', DATE '2019-12-31'))
        probes(start_day, end_day)
    LEFT JOIN (SELECT * FROM activity WHERE {IS_REPORTED})
        ON activity_date_time::DATE BETWEEN start_day AND end_day
    GROUP BY start_day, end_day"""

SELECTION_FUNNEL = f"""
    SELECT activity_type_id,
        CASE WHEN is_test IS DISTINCT FROM 0 THEN 'test'
            WHEN is_deleted IS DISTINCT FROM 0 THEN 'deleted'
            WHEN is_current_revision IS DISTINCT FROM 1 THEN 'old_revision'
            WHEN activity_date_time IS NULL THEN 'no_date'
            WHEN NOT {IN_2024} THEN 'outside_window'
            WHEN activity_type_id IN (35, 36, 7) THEN 'selected' ELSE 'other_type' END AS reason,
        count(*) AS activities
    FROM activity GROUP BY ALL"""

VOLUME_ANOMALIES = f"""
    WITH days AS (
        SELECT day::DATE AS day, count(id) AS n
        FROM generate_series(DATE '2021-12-01', DATE '2025-03-31', INTERVAL 1 DAY) calendar(day)
        LEFT JOIN (SELECT * FROM activity WHERE {IS_REPORTED}) ON activity_date_time::DATE = day
        GROUP BY ALL)
    SELECT d.day AS activity_day, d.n AS activities, median(earlier.n) AS baseline,
        CASE WHEN baseline = 0 THEN 'unknown' WHEN d.n < baseline / 3 THEN 'low'
            WHEN d.n > baseline * 3 THEN 'high' ELSE 'normal' END AS verdict
    FROM days d JOIN days earlier ON d.day - earlier.day IN (7, 14, 21, 28, 35, 42, 49, 56)
    WHERE d.day >= DATE '2022-02-01' GROUP BY d.day, d.n"""

LINK_INTEGRITY = f"""
    SELECT record_type_id, count(*) AS links,
        count(*) - count(DISTINCT (activity_id, contact_id)) AS repeated_links,
        count(*) - count(a.id) AS missing_activity, count(*) - count(c.id) AS missing_contact,
        count(DISTINCT (a.id, c.id)) FILTER (a.id IS NOT NULL AND c.id IS NOT NULL) AS sound_pairs,
        (SELECT count(*) FROM activity WHERE {IS_LIVE})
            - count(DISTINCT a.id) FILTER ({IS_LIVE} AND c.id IS NOT NULL) AS live_without_role
    FROM activity_contact
    LEFT JOIN activity a ON a.id = activity_id LEFT JOIN contact c ON c.id = contact_id
    GROUP BY record_type_id"""

PRIMARY_CONFLICTS = """
    WITH counted AS (
        SELECT contact_id AS id, kind, count(*) AS all_rows,
            count(*) FILTER (is_primary = 1) AS primary_rows
        FROM (SELECT contact_id, is_primary, 'email' AS kind FROM email
            UNION ALL SELECT contact_id, is_primary, 'address' FROM address)
        GROUP BY ALL)
    SELECT id AS contact_id, kind,
        IF(primary_rows = 0, 'no_primary', 'several_primaries') AS problem, all_rows, primary_rows,
        (SELECT count(DISTINCT activity_id) FROM activity_contact l WHERE l.contact_id = id)
            AS affected_activities
    FROM counted JOIN contact USING (id) WHERE primary_rows <> 1"""

DOUBLE_ENTRIES = f"""
    WITH entries AS (
        SELECT activity_id, activity_type_id, activity_date_time,
            lower(trim(coalesce(subject, ''), ' ')) AS title,
            list_sort(list(DISTINCT contact_id)) AS targets
        FROM {linked(f"{IS_LIVE} AND record_type_id = 3")}
        WHERE activity_type_id IS NOT NULL AND activity_date_time IS NOT NULL GROUP BY ALL)
    SELECT activity_id, min(activity_id) OVER alike AS first_id, count(*) OVER alike AS group_size
    FROM entries WINDOW alike AS (PARTITION BY activity_type_id, activity_date_time, title, targets)
    QUALIFY group_size > 1"""

# DuckDB computes edit distance on bytes, so each pair's characters are first mapped to single bytes.
SIMILAR_CONTACTS = f"""
    WITH named AS (
        SELECT id, area, lower(trim(sort_name, ' ')) AS name
        FROM contact JOIN {AREAS} ON contact_id = id WHERE name <> ''),
    pairs AS (
        SELECT DISTINCT a.id AS contact_id, b.id AS other_id,
            string_split(a.name, '') AS one, string_split(b.name, '') AS other,
            list_sort(list_distinct(one || other)) AS letters
        FROM named a JOIN named b ON a.area = b.area AND a.id < b.id
        WHERE abs(length(a.name) - length(b.name)) <= 2 AND levenshtein(a.name, b.name) <= 8)
    SELECT contact_id, other_id, levenshtein(
        array_to_string([chr(list_position(letters, c)) FOR c IN one], ''),
        array_to_string([chr(list_position(letters, c)) FOR c IN other], ''))::INTEGER AS edits
    FROM pairs WHERE edits <= 2"""

DUPLICATE_CONTACT_CLUSTERS = """
    WITH RECURSIVE mailboxes AS (
        SELECT * FROM (
            SELECT DISTINCT id, lower(trim(email, ' ')) AS mailbox
            FROM email JOIN contact ON id = contact_id WHERE mailbox <> '')
        QUALIFY count(*) OVER (PARTITION BY mailbox) <= 10),
    homes AS (
        SELECT id, lower(trim(sort_name, ' ')) AS name, lower(trim(street_address, ' ')) AS street,
            lower(trim(postal_code, ' ')) AS code
        FROM address JOIN contact ON id = contact_id
        WHERE is_primary = 1 AND name <> '' AND street <> '' AND code <> ''),
    matches AS (
        SELECT a.id AS one, b.id AS other FROM mailboxes a JOIN mailboxes b USING (mailbox)
        UNION SELECT a.id, b.id FROM homes a JOIN homes b USING (name, street, code)),
    connected(contact_id, reached) AS (
        SELECT id, id FROM contact
        UNION SELECT contact_id, other FROM connected JOIN matches ON one = reached)
    SELECT contact_id, min(reached) AS cluster_id, count(*) AS cluster_size
    FROM connected GROUP BY contact_id"""

VALIDATE_CONTRACT = """
    WITH counts AS (
        SELECT count(*) AS row_count, 0::BIGINT AS column_layout,
            count(*) - count(activity_type_act) AS null_type,
            count(*) - count(activity_date_act) AS null_date,
            count(*) - count(activity_status_act) AS null_status,
            count(*) FILTER (length(subject_act) > 255) AS long_subject,
            count(*) FILTER (length(source_email_act) > 255) AS long_source_email,
            count(*) FILTER (length(target_email_act) > 255) AS long_target_email,
            count(*) FILTER (strlen(assignee_name_act) > 65535) AS long_assignee_name,
            count(*) FILTER (strlen(target_name_act) > 65535) AS long_target_name
        FROM report_target)
    SELECT *, (observed > 0) = (check_name = 'row_count') AS passed
    FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE observed)"""

LIST_TRUNCATION = f"""
    WITH items AS (
        SELECT *, sum(strlen(item) + 3)
            OVER (PARTITION BY activity_id, list_name ORDER BY number, item) - 3 AS ends_at
        FROM {list_items(linked(IS_REPORTED))}),
    lists AS (
        SELECT activity_id, list_name, count(*) AS total_values,
            max(ends_at)::BIGINT AS total_bytes,
            count(*) FILTER (ends_at <= 1024) AS kept_values,
            string_agg(item, {SEPARATOR} ORDER BY number, item) AS text
        FROM items GROUP BY activity_id, list_name HAVING total_bytes > 1024)
    SELECT * EXCLUDE (text), {cut("text")} AS cut_text FROM lists"""

LIST_UNPACK = f"""
    WITH lists AS (
        UNPIVOT report_target
        ON assignee_name_act, target_name_act, source_email_act, target_email_act
        INTO NAME list_name VALUE text),
    items AS (
        SELECT list_name, unnest(list_distinct(string_split(text, {SEPARATOR}))) AS item,
            activity_date_act
        FROM lists)
    SELECT list_name, item, count(*) AS activities, min(activity_date_act) AS first_date,
        max(activity_date_act) AS last_date
    FROM items GROUP BY ALL"""

TARGET_RECONCILIATION = f"""
    WITH expected AS (SELECT {DOWNSTREAM_SELECT_LIST} FROM {report("true")})
    SELECT date_trunc('month', Activity_Date_act)::DATE AS month_start,
        count(*) FILTER (side = 'report') AS report_rows,
        count(*) FILTER (side = 'target') AS target_rows,
        count(*) FILTER (side = 'missing') AS missing_rows,
        count(*) FILTER (side = 'stale') AS stale_rows
    FROM (
        SELECT *, 'report' AS side FROM expected
        UNION ALL SELECT *, 'target' FROM report_target
        UNION ALL SELECT *, 'missing' FROM (FROM expected EXCEPT ALL FROM report_target)
        UNION ALL SELECT *, 'stale' FROM (FROM report_target EXCEPT ALL FROM expected))
    GROUP BY ALL"""

MAILBOX_AUDIT = f"""
    WITH held AS (
        SELECT contact_id, email, is_primary, lower(trim(email, ' ')) AS mailbox,
            count(DISTINCT contact_id) OVER (PARTITION BY mailbox) AS holders,
            string_split(mailbox, '@') AS halves, string_split(halves[2], '.') AS domain
        FROM email JOIN contact ON id = contact_id WHERE email IS NOT NULL),
    judged AS (
        SELECT DISTINCT contact_id, email,
            CASE WHEN regexp_matches(mailbox, '[^!-~]') OR len(halves) <> 2 OR halves[1] = ''
                    OR len(domain) < 2 OR list_contains(domain, '') THEN 'malformed'
                WHEN holders > 10 OR domain[-1] = 'invalid' THEN 'placeholder'
                WHEN holders > 1 THEN 'shared' END AS problem, holders
        FROM held WHERE is_primary = 1),
    listed AS (
        SELECT DISTINCT contact_id, activity_id,
            IF(record_type_id = 2, 'source_email', 'target_email') AS list_name
        FROM {linked(f"{IS_REPORTED} AND record_type_id IN (2, 3)")})
    SELECT * FROM judged LEFT JOIN listed USING (contact_id) WHERE problem IS NOT NULL"""

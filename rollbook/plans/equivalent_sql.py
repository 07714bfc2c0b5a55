"""Reference implementations of the reports in DuckDB SQL, used by tests to verify the jobs."""

from __future__ import annotations

SEPARATOR = "E'\\n\\n;'"
ATTRIBUTES = "source_record_id, activity_type_id, subject, activity_date_time, status_id, details"
ADDRESS = "street_name, street_number, street_address, city, postal_code"
DOWNSTREAM_SELECT_LIST = """
    assignee_name AS Assignee_Name_act, target_name AS Target_Name_act,
    source_email AS Source_Email_act, target_email AS Target_Email_act,
    activity_type_id AS Activity_Type_act, subject AS Subject_act,
    activity_date_time AS Activity_Date_act, status_id AS Activity_Status_act,
    details AS Activity_Details_act"""
_ACTIVITY_HEADERS = """
    activity_id AS crm_activity_id, source_record_id AS crm_activity_source_record_id,
    activity_type_id AS crm_activity_activity_type_id, subject AS crm_activity_activity_subject,
    activity_date_time AS crm_activity_activity_date_time, status_id AS crm_activity_status_id,
    details AS crm_activity_details"""
REPORT_HEADERS = f"""
    assignee_name AS crm_contact_contact_assignee, target_name AS crm_contact_contact_target,
    source_id AS crm_contact_contact_source_id, assignee_id AS crm_contact_contact_assignee_id,
    target_id AS crm_contact_contact_target_id, source_email AS crm_email_contact_source_email,
    target_email AS crm_email_contact_target_email, {_ACTIVITY_HEADERS}"""
DETAIL_HEADERS = f"""
    target_name AS crm_contact_contact_target, target_id AS crm_contact_contact_target_id,
    target_email AS crm_email_contact_target_email, {_ACTIVITY_HEADERS},
    street_name AS crm_address_street_name, street_number AS crm_address_street_number,
    street_address AS crm_address_street_address, city AS crm_address_city,
    postal_code AS crm_address_postal_code"""

IS_LIVE = "is_test = 0 AND is_deleted = 0 AND is_current_revision = 1"
IS_REPORTED = (
    f"{IS_LIVE} AND activity_type_id IN (35, 36, 7) AND activity_date_time IS NOT NULL"
)
IN_2024 = "year(activity_date_time) = 2024"
IS_SELECTED = f"{IS_REPORTED} AND {IN_2024}"

_PRIMARY_EMAIL = "(SELECT contact_id, email FROM email WHERE is_primary = 1)"
_PRIMARY_ADDRESS = f"(SELECT contact_id, {ADDRESS} FROM address WHERE is_primary = 1)"
PREFERRED_EMAILS = """(
    SELECT contact_id, min(email) AS mailbox FROM email
    WHERE is_primary = 1 AND email <> '' GROUP BY contact_id)"""
AREAS = """(
    SELECT DISTINCT contact_id, trim(split_part(postal_code, '-', 1), ' ') AS area
    FROM address WHERE is_primary = 1 AND area <> '')"""
_NORMALIZED_ITEM = "lower(strip_accents(rtrim(item, ' ')))"


def linked(condition: str, activity: str = "activity", contact: str = "contact") -> str:
    """Return a subquery inner-joining links to activities and contacts, filtered by a condition."""
    return f"""(
    SELECT l.*, a.* EXCLUDE (id), c.sort_name
    FROM activity_contact l
    JOIN {activity} a ON a.id = l.activity_id
    JOIN {contact} c ON c.id = l.contact_id
    WHERE {condition})"""


def list_items(links: str) -> str:
    """Return a subquery of distinct items per activity and list; ``number`` sorts the id lists."""
    return f"""(
    SELECT DISTINCT activity_id, list_name, IF(kind = 'id', contact_id, NULL) AS number,
        CASE kind WHEN 'id' THEN contact_id::VARCHAR WHEN 'name' THEN sort_name ELSE email END
            AS item
    FROM {links} LEFT JOIN {_PRIMARY_EMAIL} USING (contact_id)
    JOIN (VALUES ('assignee_name', 1, 'name'), ('assignee_id', 1, 'id'), ('source_id', 2, 'id'),
                 ('source_email', 2, 'email'), ('target_name', 3, 'name'), ('target_id', 3, 'id'),
                 ('target_email', 3, 'email')) lists(list_name, record_type_id, kind)
        USING (record_type_id)
    WHERE item IS NOT NULL)"""


def list_agg(column: str) -> str:
    """Return a SQL aggregate that concatenates the sorted, distinct, non-null values."""
    distinct_values = f"list(DISTINCT {column}) FILTER ({column} IS NOT NULL)"
    return f"array_to_string(list_sort({distinct_values}), {SEPARATOR})"


def cut(text: str) -> str:
    """Return a SQL expression that truncates a string to 1024 bytes on a character boundary."""
    return f"left({text}, list_max([n FOR n IN range(1025) IF strlen(left({text}, n)) <= 1024]))"


def report(
    date_filter: str = IN_2024, activity: str = "activity", contact: str = "contact"
) -> str:
    """Return the report subquery, using the Cartesian product of roles the Spark plan avoids."""
    return f"""(
    WITH chosen AS (SELECT * FROM {activity} WHERE {IS_REPORTED} AND {date_filter}),
    people AS (
        SELECT activity_id AS id, record_type_id AS role, contact_id, sort_name, email
        FROM {linked("true", "chosen", contact)} LEFT JOIN {_PRIMARY_EMAIL} USING (contact_id)),
    lists AS (
        SELECT {list_agg("a.sort_name")} AS assignee_name, {list_agg("t.sort_name")} AS target_name,
            {list_agg("s.contact_id")} AS source_id, {list_agg("a.contact_id")} AS assignee_id,
            {list_agg("t.contact_id")} AS target_id, {list_agg("s.email")} AS source_email,
            {list_agg("t.email")} AS target_email, chosen.id AS activity_id
        FROM chosen
        LEFT JOIN people a ON a.id = chosen.id AND a.role = 1
        LEFT JOIN people s ON s.id = chosen.id AND s.role = 2
        LEFT JOIN people t ON t.id = chosen.id AND t.role = 3
        GROUP BY chosen.id)
    SELECT lists.*, {ATTRIBUTES} FROM lists JOIN chosen ON id = activity_id)"""


def _list_aggregates() -> str:
    names = "assignee_name target_name source_id assignee_id target_id source_email target_email"
    template = f"string_agg(item, {SEPARATOR} ORDER BY number, item) FILTER (list_name = '{{}}')"
    return ", ".join(f"{template.format(name)} AS {name}" for name in names.split())


_LINKS = linked(IS_SELECTED)
_CONTACT_DETAILS = f"""(
    SELECT * FROM {_LINKS}
    LEFT JOIN {_PRIMARY_EMAIL} USING (contact_id)
    LEFT JOIN {_PRIMARY_ADDRESS} USING (contact_id))"""
_TARGET = "sort_name AS target_name, contact_id AS target_id, email AS target_email"

ACTIVITY_REPORT = f"SELECT * FROM {report()}"

NESTED_REPORT = f"""
    WITH people AS (
        SELECT activity_id, record_type_id, contact_id, sort_name,
            coalesce(list_sort(list(DISTINCT email) FILTER (email IS NOT NULL)), []) AS emails
        FROM {_CONTACT_DETAILS} WHERE record_type_id IN (1, 2, 3) GROUP BY ALL),
    nested AS (
        SELECT activity_id AS id, list(struct_pack(record_type_id, contact_id, sort_name, emails)
            ORDER BY record_type_id, contact_id) AS participants
        FROM people GROUP BY activity_id)
    SELECT id AS activity_id, activity_type_id, activity_date_time, status_id,
        coalesce(participants, []) AS participants
    FROM activity LEFT JOIN nested USING (id) WHERE {IS_SELECTED}"""

TARGET_CONTACTS = f"SELECT activity_id, {_TARGET}, {ADDRESS} FROM {_CONTACT_DETAILS} WHERE record_type_id = 3"

ASSIGNEE_CONTACTS = f"""
    SELECT activity_id, sort_name AS assignee_name, contact_id AS assignee_id
    FROM {_LINKS} WHERE record_type_id = 1"""

SOURCE_CONTACTS = f"""
    SELECT activity_id, contact_id AS source_id, email AS source_email
    FROM {_LINKS} LEFT JOIN {_PRIMARY_EMAIL} USING (contact_id) WHERE record_type_id = 2"""

TARGET_DETAIL = f"""
    SELECT {_TARGET}, activity_id, {ATTRIBUTES}, {ADDRESS} FROM {_CONTACT_DETAILS} WHERE record_type_id = 3"""

ATTACH_ROLES = f"""
    SELECT activity_id, target_id, target_name, target_email, city, postal_code,
        assignee_id, assignee_name, source_id, source_email
    FROM (SELECT id AS activity_id FROM activity WHERE {IS_SELECTED})
    LEFT JOIN ({TARGET_CONTACTS}) USING (activity_id)
    LEFT JOIN ({ASSIGNEE_CONTACTS}) USING (activity_id)
    LEFT JOIN ({SOURCE_CONTACTS}) USING (activity_id)"""

WIDENED_TARGET_ROWS = f"""
    SELECT * REPLACE (target_id::VARCHAR AS target_id),
        NULL::VARCHAR AS assignee_name, NULL::VARCHAR AS source_name,
        NULL::VARCHAR AS assignee_id, NULL::VARCHAR AS source_id,
        NULL::VARCHAR AS assignee_phone, NULL::VARCHAR AS source_phone,
        NULL::VARCHAR AS assignee_email, NULL::VARCHAR AS source_email
    FROM ({TARGET_DETAIL})"""

STAGED_ROLES = f"""
    {WIDENED_TARGET_ROWS}
    UNION ALL BY NAME
    SELECT activity_id, {ATTRIBUTES}, sort_name AS assignee_name, contact_id::VARCHAR AS assignee_id
    FROM {_CONTACT_DETAILS} WHERE record_type_id = 1
    UNION ALL BY NAME
    SELECT activity_id, {ATTRIBUTES}, contact_id::VARCHAR AS source_id, email AS source_email
    FROM {_CONTACT_DETAILS} WHERE record_type_id = 2"""

STAGED_JOIN_BACK = f"""
    WITH staged AS (
        SELECT activity_id, record_type_id, contact_id, count(*) AS staged_rows
        FROM {_CONTACT_DETAILS} WHERE record_type_id IN (1, 2, 3) GROUP BY ALL),
    links AS (
        SELECT activity_id, count(*) AS links, count(*) - count(id) AS dangling
        FROM activity_contact LEFT JOIN contact ON id = contact_id GROUP BY activity_id)
    SELECT staged.*, staged_rows * links AS joined_rows, staged_rows * dangling AS unmatched_rows
    FROM staged JOIN links USING (activity_id)"""

_COLLATED_REPORT = f"""(
    WITH items AS (
        SELECT activity_id, list_name, number, min(item) AS item FROM {list_items(_LINKS)}
        GROUP BY activity_id, list_name, number, {_NORMALIZED_ITEM}),
    lists AS (SELECT {_list_aggregates()}, activity_id FROM items GROUP BY activity_id)
    SELECT lists.*, {ATTRIBUTES} FROM lists JOIN activity ON id = activity_id)"""

PAGED_REPORT = f"""
    SELECT *, count(*) OVER () AS found_rows FROM {_COLLATED_REPORT}
    ORDER BY activity_id LIMIT 50"""

COLLATED_REPORT_PAGES = f"""
    SELECT (row_number() OVER ids - 1) // 50 + 1 AS page_no,
        ((row_number() OVER ids - 1) % 50 + 1)::INTEGER AS row_no, *
    FROM {_COLLATED_REPORT} WINDOW ids AS (ORDER BY activity_id)"""

SECOND_PAGE = f"{PAGED_REPORT} OFFSET 50"

PAGE_BOUNDARIES = f"""
    SELECT page_no, min(activity_id) AS first_id FROM ({COLLATED_REPORT_PAGES}) GROUP BY page_no"""

SPELLING_VARIANTS = f"""
    SELECT column_name, item AS spelling,
        min(item) OVER (PARTITION BY column_name, {_NORMALIZED_ITEM}) AS smallest
    FROM (SELECT 'sort_name' AS column_name, sort_name AS item FROM contact
        UNION SELECT 'email', email FROM {_PRIMARY_EMAIL} WHERE contact_id IS NOT NULL)
    QUALIFY spelling <> smallest"""

GLOBAL_LISTS = f"""
    WITH spellings AS (
        SELECT list_name, number, min(item) AS item FROM {list_items(_LINKS)}
        GROUP BY list_name, number, {_NORMALIZED_ITEM}),
    whole AS (
        SELECT list_name, string_agg(item, {SEPARATOR} ORDER BY number, item) AS text
        FROM spellings GROUP BY list_name)
    SELECT {_list_aggregates()}
    FROM (SELECT list_name, 0 AS number, {cut("text")} AS item FROM whole)"""

PARAMETERIZED_SQL = f"""
    SELECT window_start, window_end, count(activity_id) AS row_count,
        count(DISTINCT activity_id) AS activities, count(DISTINCT contact_id) AS targets
    FROM (VALUES (TIMESTAMP '2022-01-01', TIMESTAMP '2022-01-01 23:59:59'),
                 (TIMESTAMP '2023-06-01', TIMESTAMP '2023-06-01 23:59:59'),
                 (TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-31 23:59:59'))
        windows(window_start, window_end)
    LEFT JOIN (
        SELECT activity_id, contact_id, date_trunc('second', activity_date_time) AS second
        FROM {linked(f"{IS_REPORTED} AND record_type_id = 3")}
        LEFT JOIN {_PRIMARY_EMAIL} USING (contact_id)
        LEFT JOIN {_PRIMARY_ADDRESS} USING (contact_id)
    ) ON second BETWEEN window_start AND window_end
    GROUP BY window_start, window_end"""

LIVE_RECORDS = f"SELECT * FROM activity WHERE {IS_LIVE}"

TIME_WINDOW = f"SELECT * FROM activity WHERE {IN_2024}"

ACTIVITY_TYPES = "SELECT * FROM activity WHERE activity_type_id IN (35, 36, 7)"

ROLE_LINKS = f"""
    SELECT * FROM activity_contact
    WHERE record_type_id = 3 AND activity_id IN (SELECT id FROM activity WHERE {IS_SELECTED})"""

CONTACT_LOOKUP = f"""
    SELECT activity_id, record_type_id, contact_id, sort_name
    FROM {_LINKS} WHERE record_type_id IN (1, 2, 3)"""

PRIMARY_EMAIL = f"""
    SELECT id AS contact_id, sort_name, email
    FROM contact LEFT JOIN {_PRIMARY_EMAIL} e ON e.contact_id = id"""

PRIMARY_ADDRESS = f"""
    SELECT id AS contact_id, sort_name, {ADDRESS}
    FROM contact LEFT JOIN {_PRIMARY_ADDRESS} a ON a.contact_id = id"""

_ALL_TARGETS = linked("record_type_id = 3")

TARGET_NAME_LISTS = f"""
    SELECT activity_id, {list_agg("sort_name")} AS target_name FROM {_ALL_TARGETS} GROUP BY ALL"""

TARGET_ID_LISTS = f"""
    SELECT activity_id, {list_agg("contact_id")} AS target_id FROM {_ALL_TARGETS} GROUP BY ALL"""

COLLATED_NAME_LISTS = f"""
    WITH spellings AS (
        SELECT activity_id, min(item) AS name
        FROM (SELECT activity_id, sort_name AS item FROM {_ALL_TARGETS})
        GROUP BY activity_id, {_NORMALIZED_ITEM})
    SELECT activity_id, {list_agg("name")} AS target_name FROM spellings GROUP BY ALL"""

GROUP_BY_ACTIVITY = f"""
    SELECT activity_id, * EXCLUDE (activity_id, {ATTRIBUTES}) FROM {report()}
    WHERE coalesce(assignee_id, source_id, target_id) IS NOT NULL"""

FOUND_ROWS = f"SELECT count(DISTINCT activity_id) AS found_rows FROM ({CONTACT_LOOKUP})"

ACTIVITY_PAGE = f"""
    SELECT id AS activity_id, {ATTRIBUTES} FROM activity WHERE {IS_SELECTED} ORDER BY id LIMIT 50"""

REPORT_WITH_HEADERS = f"SELECT {REPORT_HEADERS} FROM {report()}"

DOWNSTREAM_COLUMNS = f"SELECT {DOWNSTREAM_SELECT_LIST} FROM {report()}"

STACKED_ROLE_ROWS = f"""
    SELECT activity_id, * EXCLUDE (activity_id, {ATTRIBUTES}, {ADDRESS}), {ADDRESS}
    FROM ({STAGED_ROLES})"""

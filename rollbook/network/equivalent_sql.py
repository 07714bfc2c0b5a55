"""Recursive DuckDB reference queries for testing the referral chain and outreach distance jobs."""

from rollbook.plans.equivalent_sql import IS_LIVE, IS_SELECTED, linked

REFERRAL_CHAINS = f"""
    WITH RECURSIVE links AS
        {linked(f"{IS_LIVE} AND activity_date_time IS NOT NULL AND record_type_id IN (2, 3)")},
    debuts AS (
        SELECT contact_id, first(activity_id ORDER BY activity_date_time, activity_id) AS debut
        FROM links GROUP BY contact_id),
    referrals AS (
        SELECT d.contact_id,
            IF(bool_or(s.contact_id = d.contact_id), NULL, min(s.contact_id)) AS referrer_id
        FROM debuts d LEFT JOIN links s ON s.activity_id = debut AND s.record_type_id = 2
        GROUP BY d.contact_id),
    chains(contact_id, ancestor, steps) AS (
        SELECT contact_id, contact_id, 0 FROM referrals
        UNION ALL
        SELECT chains.contact_id, referrer_id, steps + 1
        FROM chains JOIN referrals r ON r.contact_id = ancestor WHERE referrer_id IS NOT NULL)
    SELECT * FROM referrals
    JOIN (SELECT contact_id, arg_max(ancestor, steps) AS root_id, max(steps) AS depth
        FROM chains GROUP BY ALL) USING (contact_id)
    JOIN (SELECT ancestor AS contact_id, count(*) - 1 AS descendants
        FROM chains GROUP BY ALL) USING (contact_id)"""

OUTREACH_DISTANCE = f"""
    WITH RECURSIVE links AS {linked(IS_SELECTED)},
    steps AS (
        SELECT DISTINCT s.contact_id AS source, t.contact_id AS target
        FROM links s JOIN links t USING (activity_id)
        WHERE s.record_type_id = 2 AND t.record_type_id = 3),
    reached(id, hops, staff) USING KEY (id) AS (
        SELECT DISTINCT contact_id, 0, contact_id FROM links WHERE record_type_id = 1
        UNION ALL
        SELECT target, min(hops) + 1, min(staff) FROM reached JOIN steps ON source = id
        WHERE target NOT IN (SELECT id FROM recurring.reached) GROUP BY target)
    SELECT id AS contact_id, hops, staff AS nearest_staff_id
    FROM contact LEFT JOIN reached USING (id)"""

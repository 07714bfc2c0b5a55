"""Test source databases, backed by the embedded Derby bundled with Spark."""

from __future__ import annotations
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from tests.tables import activity, write_tables

RowsByTable = dict[str, list[tuple]]

_NO_LOCK_WAIT_SQL = (
    "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '0')"
)
_JAVA_FUNCTIONS = {
    "md5(text VARCHAR(32000)) RETURNS VARCHAR(32)": (
        "org.apache.commons.codec.digest.DigestUtils.md5Hex(java.lang.String)"
    ),
    "parsed(text VARCHAR(32), radix INT) RETURNS BIGINT": "java.lang.Long.parseLong",
}


def office() -> RowsByTable:
    """Return a small source dataset with ids in several ranges and one activity outside 2024."""
    return {
        "activity": [
            activity(1),
            activity(5000, "2024-03-10 02:30"),
            activity(9, "2023-05-01"),
        ],
        "activity_contact": [
            (1, 1, 3),
            (1, 1, 3),
            (5000, 7000, 3),
            (5000, 1, 1),
            (9, 1, 3),
        ],
        "contact": [(1, "Ash, Ann"), (7000, "Birch, Bo"), (-3000, None)],
        "email": [(1, "ann@example.test", 1), (None, "", 1), (7000, None, 1)],
        "address": [(1, "Elm", 1, "1 Elm", "Town", "01234", 1)],
    }


def build_insert_sql(table: str, row: tuple) -> str:
    def to_sql_literal(value: object) -> str:
        if isinstance(value, datetime):
            return f"TIMESTAMP(CAST('{value}' AS VARCHAR(29)))"
        return (
            "NULL"
            if value is None
            else f"'{value}'" if isinstance(value, str) else str(value)
        )

    return f"INSERT INTO {table} VALUES ({', '.join(map(to_sql_literal, row))})"


# One transaction that modifies every table. ``write_reassigned_tables`` writes the resulting state.
REASSIGNMENT_STATEMENTS = (
    "UPDATE activity SET activity_date_time = TIMESTAMP('2024-05-01 00:00:00') WHERE id = 9",
    build_insert_sql("activity", activity(90_000)),
    build_insert_sql("activity_contact", (90_000, 7000, 3)),
    "UPDATE contact SET sort_name = 'Cedar, Ann' WHERE id = 1",
    "UPDATE email SET email = 'cedar@example.test' WHERE contact_id = 1",
    "DELETE FROM address",
)


def write_reassigned_tables(folder: Path) -> str:
    rows = office() | {"address": []}
    rows["activity"][2:] = [activity(9, "2024-05-01"), activity(90_000)]
    rows["activity_contact"].append((90_000, 7000, 3))
    rows["contact"][0], rows["email"][0] = (1, "Cedar, Ann"), (
        1,
        "cedar@example.test",
        1,
    )
    return write_tables(folder, **rows)

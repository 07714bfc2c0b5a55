"""Test job output against hand-computed rows. Names and emails are fictitious."""

from __future__ import annotations

from collections import Counter

import pytest

from rollbook.audits.lists import list_truncation
from rollbook.audits.mailboxes import mailbox_audit
from rollbook.deliveries.records import compact_timestamp
from rollbook.functions.lists import SEPARATOR
from rollbook.plans import report
from rollbook.refresh.history import status_history
from rollbook.refresh.merge import target_delta
from rollbook.refresh.schedule import day_bounds, request_window_summary
from tests.tables import activity, at, make_change_row, write_tables

NOON = at("2024-06-01 12:00")
VISIT_ATTRIBUTES = (None, 35, "Visit", NOON, 2, None)
ELM = ("Elm St", 1, "1 Elm St", "Ayton", "01234")
NOWHERE = (None,) * 5


def assert_rows_equal(actual_df, *expected_rows):
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected_rows)


def join_items(*items):
    return SEPARATOR.join(items)


@pytest.fixture(scope="module")
def office(tmp_path_factory):
    """Activity 1 has all roles, 2 has a duplicate link, 3 only an orphaned link; 4 is deleted."""
    return write_tables(
        tmp_path_factory.mktemp("office"),
        activity=[activity(1), activity(2), activity(3), activity(4, is_deleted=1)],
        activity_contact=[
            *[(1, 9, 3), (1, 10, 3), (1, 20, 1), (1, 9, 2), (1, 99, 3), (1, 20, None)],
            *[(2, 20, 1), (2, 20, 1), (2, 10, 2), (3, 99, 1), (4, 9, 3)],
        ],
        contact=[(9, "Doe"), (10, "doe "), (20, "Staff")],
        email=[(9, "a@x.test", 1), (9, "b@x.test", 1), (10, "old@x.test", 0)],
        address=[(9, *ELM, 1), (10, *ELM, 0)],
        run_request=[
            (1, NOON, "20240601", "20240601", 0),
            (2, NOON, "20240602", "20240601", 0),
            (3, NOON, "20230229", "20240229", 0),
            (4, NOON, "20230229", "2024-6-1", 0),
            (5, NOON, "20190101", "20191231", 1),
        ],
        activity_change=[
            make_change_row(1, "update", "2025-04-01", activity(2, subject="Call")),
            *[make_change_row(2, "update", "2025-04-02", activity(2, status_id=3))] * 2,
            make_change_row(4, "insert", "2025-04-03", activity(3)),
            make_change_row(3, "delete", "2025-04-03", activity(3)),
            make_change_row(5, "insert", "2025-04-04", activity(5)),
        ],
    )


def test_nested_report_groups_participants_by_activity(spark, office):
    doe = (9, "Doe", ["a@x.test", "b@x.test"])
    doe_variant = (10, "doe ", [])
    staff = (20, "Staff", [])
    assert sorted(report.nested_report(spark, office).collect()) == [
        (1, 35, NOON, 2, [(1, *staff), (2, *doe), (3, *doe), (3, *doe_variant)]),
        (2, 35, NOON, 2, [(1, *staff), (2, *doe_variant)]),
        (3, 35, NOON, 2, []),
    ]


def test_request_window_bounds_and_counts(spark, office):
    assert_rows_equal(
        day_bounds(spark, office),
        (1, at("2024-06-01"), at("2024-06-01 23:59:59"), "ok"),
        (2, at("2024-06-02"), at("2024-06-01 23:59:59"), "reversed"),
        (3, None, at("2024-02-29 23:59:59"), "impossible"),
        (4, None, None, "malformed"),
        (5, at("2019-01-01"), at("2019-12-31 23:59:59"), "ok"),
    )
    assert_rows_equal(request_window_summary(spark, office), (1, 3, 2, 2), (5, 0, 0, 0))


def test_status_history_tracks_validity_intervals(spark, office):
    april_2, april_3, april_4 = (at(f"2025-04-0{day}") for day in (2, 3, 4))
    assert_rows_equal(
        status_history(spark, office),
        *[(1, 1, 2, None, None), (4, 1, 2, None, None), (5, 1, 2, april_4, None)],
        *[(2, 1, 2, None, april_2), (2, 2, 3, april_2, None)],
        *[(3, 1, 2, None, april_3), (3, 2, 2, april_3, None)],
    )


def test_target_delta_reports_rows_added_and_removed_by_change_feed(spark, office):
    assert_rows_equal(
        target_delta(spark, office),
        ("Staff", None, None, None, 35, "Visit", NOON, 2, None, 1, 0),
        ("Staff", None, None, None, 35, "Visit", NOON, 3, None, 0, 1),
        (None, None, None, None, 35, "Visit", NOON, 2, None, 1, 2),
    )


def test_compact_timestamp_parses_snapshot_file_timestamps(spark, tmp_path):
    header = "crm_activity_id,crm_activity_activity_date_time"
    text = f"{header}\n7,20240310023000\n8,20240101240000\n,\n9\n"
    files = [
        (1, "north", "a.csv", NOON, text),
        (2, "north", "b.csv", NOON, "a,b\n1,20240101000000"),
    ]
    assert_rows_equal(
        compact_timestamp(spark, write_tables(tmp_path, export_file=files)),
        (1, "7", "20240310023000", at("2024-03-10 02:30")),
        (1, "8", "20240101240000", None),
        (1, None, None, None),
    )


def with_targets(data_dir, names, emails=()):
    return write_tables(
        data_dir,
        activity=[activity(1)],
        activity_contact=[(1, n, 3) for n in range(len(names))],
        contact=enumerate(names),
        email=[(n, email, 1) for n, email in enumerate(emails)],
    )


def test_list_truncation_reports_list_truncated_mid_value(spark, tmp_path):
    data_dir = with_targets(tmp_path, ["a" * 1000, "é" * 20, "ü"])
    truncated = join_items("a" * 1000, "é" * 10)
    assert_rows_equal(
        list_truncation(spark, data_dir), (1, "target_name", 3, 1048, 1, truncated)
    )


def test_mailbox_audit_reports_email_issues_and_affected_lists(spark, tmp_path):
    malformed = [
        "",
        "a@b",
        "@x.test",
        "a@@x.test",
        "a@x..test",
        "a b@x.test",
        "é@x.test",
        "a@x.y\n",
    ]
    data_dir = write_tables(
        tmp_path,
        activity=[activity(1, "1999-01-01"), activity(2, None)],
        activity_contact=[(1, 1, 2), (1, 1, 3), (1, 1, 3), (1, 3, 1), (2, 3, 3)],
        contact=[(n, None) for n in range(20)],
        email=[
            *[
                (1, " Us@x.test", 1),
                (1, " Us@x.test", 1),
                (1, "us@x.test", 0),
                (2, "US@X.TEST", 0),
            ],
            *[
                (3, "no@x.invalid", 1),
                (4, "own@x.test", 1),
                (99, "own@x.test", 1),
                (4, None, 1),
            ],
            *[(n, "none@x.test", int(n == 5)) for n in range(11)],
            *[(6, email, 1) for email in malformed],
        ],
    )
    assert_rows_equal(
        mailbox_audit(spark, data_dir),
        *[
            (1, " Us@x.test", "shared", 2, 1, name)
            for name in ("source_email", "target_email")
        ],
        (3, "no@x.invalid", "placeholder", 1, None, None),
        (5, "none@x.test", "placeholder", 11, None, None),
        *[(6, email, "malformed", 1, None, None) for email in malformed],
    )

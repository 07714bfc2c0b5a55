"""Test audit and outreach jobs against hand-computed results. Names and emails are fictitious."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from rollbook.audits.links import link_integrity, primary_conflicts
from rollbook.audits.lists import list_unpack
from rollbook.audits.volumes import selection_funnel, volume_anomalies
from rollbook.deliveries.checks import export_drift_audit
from rollbook.deliveries.records import expected_headers
from rollbook.outreach.members import cohort_retention, contact_engagement
from rollbook.outreach.places import household_mailing_list
from rollbook.outreach.staff import activity_rollup, source_digest
from rollbook.plans.steps import spelling_variants
from rollbook.streaming.changes import stream_feed_lag
from tests.tables import activity, at, csv_text, record, write_tables
from tests.test_worked_examples import assert_rows_equal, join_items

# A Monday, the Sunday of the same week, and a Saturday.
MONDAY = at("2024-01-08 09:00")
SUNDAY = at("2024-01-14 23:00")
IN_JUNE = at("2024-06-01 12:00")
JANUARY, JUNE = date(2024, 1, 1), date(2024, 6, 1)


@pytest.fixture(scope="module")
def club(tmp_path_factory):
    """Contacts 9 and 10 share an address, 20 is staff; contact 99 and activity 77 do not exist."""
    return write_tables(
        tmp_path_factory.mktemp("club"),
        activity=[
            activity(1, str(MONDAY)),
            activity(2, str(SUNDAY), status_id=1),
            activity(3, str(IN_JUNE), status_id=None),
            activity(4, is_test=None, is_deleted=1),
            activity(5, is_deleted=1, activity_type_id=None),
            activity(6, None),
        ],
        activity_contact=[
            *[
                (1, 9, 3),
                (1, 9, 3),
                (1, 10, 3),
                (3, 9, 3),
                (4, 10, 3),
                (77, 99, 3),
                (77, 10, 3),
            ],
            *[(1, 20, 1), (2, 99, 1), (1, 20, 2), (2, 20, 2), (3, 9, 2), (6, 9, None)],
        ],
        contact=[(9, "Doe"), (10, "döe "), (20, "Staff")],
        email=[
            (9, "b@x.test", 1),
            (9, "a@x.test", 1),
            (9, "", 1),
            (10, "old@x.test", None),
        ],
        address=[
            (9, None, None, "1 Elm St", "Byton", "01234", 1),
            *[(10, None, None, " 1 ELM st", "Ayton", "01234 ", 1)] * 2,
            (20, None, None, "2 Oak St", "Ayton", "01234", 1),
        ],
    )


def test_link_integrity_counts_violations_per_role(spark, club):
    assert_rows_equal(
        link_integrity(spark, club),
        (1, 2, 0, 0, 1, 1, 3),
        (2, 3, 0, 0, 0, 3, 1),
        (3, 7, 1, 2, 1, 4, 2),
        (None, 1, 0, 0, 0, 1, 3),
    )


def test_primary_conflicts_flags_missing_and_multiple_primaries(spark, club):
    assert_rows_equal(
        primary_conflicts(spark, club),
        (9, "email", "several_primaries", 3, 3, 3),
        (10, "email", "no_primary", 1, 0, 3),
        (10, "address", "several_primaries", 2, 2, 3),
    )


def test_selection_funnel_counts_activities_by_first_failed_rule(spark, club):
    assert_rows_equal(
        selection_funnel(spark, club),
        (35, "selected", 3),
        (35, "test", 1),
        (35, "no_date", 1),
        (None, "deleted", 1),
    )


def test_activity_rollup_distinguishes_null_status_from_subtotals(spark, club):
    by_status = [(JANUARY, 2, 1, 2), (JANUARY, 1, 1, 0), (JUNE, None, 1, 1)]
    groups = [(0, *group) for group in by_status] + [
        (4, None, *group[1:]) for group in by_status
    ]
    groups += [(1, JANUARY, None, 2, 2), (1, JUNE, None, 1, 1), (5, None, None, 3, 2)]
    assert_rows_equal(
        activity_rollup(spark, club),
        *[(level, month, 35, *rest) for level, month, *rest in groups],
        *[(level + 2, month, None, *rest) for level, month, *rest in groups],
    )


def test_source_digest_aggregates_by_source_and_week(spark, club):
    assert_rows_equal(
        source_digest(spark, club),
        (20, MONDAY.date(), None, 2, 1, 1, "2,1"),
        (9, date(2024, 5, 27), "a@x.test", 1, 0, 1, "3"),
    )


def test_contact_engagement_classifies_active_lapsed_and_never_reached(spark, club):
    assert_rows_equal(
        contact_engagement(spark, club),
        (9, "a@x.test", 2, 1, MONDAY, IN_JUNE, 3, "active"),
        (10, None, 1, 0, MONDAY, MONDAY, 1, "lapsed"),
        (20, None, 0, 0, None, None, None, "never"),
    )


def test_cohort_retention_computes_monthly_rate(spark, club):
    assert_rows_equal(
        cohort_retention(spark, club), (JANUARY, 0, 2, 2, 1.0), (JANUARY, 5, 1, 2, 0.5)
    )


def test_household_mailing_list_deduplicates_address_variants(spark, club):
    assert_rows_equal(
        household_mailing_list(spark, club),
        ("1 elm st", "01234", "Ayton", 2, join_items("Doe", "döe "), 2, IN_JUNE),
    )


def test_spelling_variants_lists_only_non_canonical_spellings(spark, club):
    assert_rows_equal(spelling_variants(spark, club), ("sort_name", "döe ", "Doe"))


def test_volume_anomalies_flags_drops_and_spikes_against_weekday_baseline(
    spark, tmp_path
):
    monday = date(2024, 3, 4)
    days = [monday + timedelta(days=offset) for offset in range(4)]
    baseline = [
        day - timedelta(weeks=n)
        for day in days[:3]
        for n in range(1, 9)
        for _ in range(n)
    ]
    all_dates = baseline + days[:1] + days[1:2] * 14 + days[2:3] * 13 + days[3:]
    data_dir = write_tables(
        tmp_path, activity=[activity(n, str(day)) for n, day in enumerate(all_dates)]
    )
    assert_rows_equal(
        volume_anomalies(spark, data_dir, "20240304", "20240307"),
        (days[0], 1, 4.5, "low"),
        (days[1], 14, 4.5, "high"),
        (days[2], 13, 4.5, "normal"),
        (days[3], 1, 0.0, "unknown"),
    )


def test_list_unpack_splits_only_on_full_separator(spark, tmp_path):
    rows = [
        (join_items("a;b", "", "a;b"), None, "", None, 35, None, MONDAY, 2, None)
    ] * 2
    rows.append(("a;b", "x\n;y", None, None, 35, None, SUNDAY, 2, None))
    assert_rows_equal(
        list_unpack(spark, write_tables(tmp_path, report_target=rows)),
        ("assignee_name_act", "a;b", 3, MONDAY, SUNDAY),
        ("assignee_name_act", "", 2, MONDAY, MONDAY),
        ("source_email_act", "", 2, MONDAY, MONDAY),
        ("target_name_act", "x\n;y", 1, SUNDAY, SUNDAY),
    )


def test_export_drift_audit_detects_schema_drift_and_resent_files(spark, tmp_path):
    ragged_csv = csv_text(record(), record()[1:], *[[*record(), "more"]] * 2)
    files = [
        (1, "north", "a", SUNDAY, ragged_csv),
        (2, "north", "b", MONDAY, ragged_csv),
        (3, "south", "a", IN_JUNE, ragged_csv),
        (4, "south", "a", MONDAY, csv_text(header=[*expected_headers()[2:], "note"])),
        (5, "south", "a", MONDAY, ""),
    ]
    assert_rows_equal(
        export_drift_audit(spark, write_tables(tmp_path, export_file=files)),
        *[
            (n, 0, 0, True, 1, 2, original_id)
            for n, original_id in ((1, 2), (2, None), (3, None))
        ],
        (4, 2, 1, False, 0, 0, None),
        (5, 14, 0, False, 0, 0, None),
    )


def test_feed_lag_handles_redelivered_late_and_early_changes(spark, tmp_path):
    def make_delivery(change_id, changed_at, **lag):
        return (
            change_id,
            1,
            "update",
            changed_at,
            changed_at + timedelta(**lag),
            1,
            *activity(1)[1:],
        )

    late = make_delivery(2, MONDAY + timedelta(minutes=59), hours=1, microseconds=1500)
    feed = [
        make_delivery(1, MONDAY, hours=1),
        late,
        late,
        make_delivery(3, SUNDAY, microseconds=-1),
    ]
    assert_rows_equal(
        stream_feed_lag(spark, write_tables(tmp_path, activity_change=feed)),
        (MONDAY, 3, 2, 1, 3_600_001),
        (SUNDAY, 1, 1, 0, -1),
    )

"""Test that estimates match exact results within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import mean

import pytest

from rollbook.estimates.profiles import approx_heavy_contacts, approx_width_profile
from rollbook.estimates.reach import approx_reach, approx_rolling_reach
from rollbook.estimates.sampling import audit_sample
from rollbook.outreach.equivalent_sql import TOUCHES
from rollbook.plans.equivalent_sql import report
from tests.compare import query_duckdb, query_duckdb_rows, collect_row_counts
from tests.tables import activity, write_tables


@pytest.fixture(params=["medium", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_reach_by_month_and_type(spark, folder):
    exact = query_duckdb_rows(
        folder,
        f"""SELECT grouping(month, activity_type_id), month, activity_type_id,
            count(DISTINCT activity_id), count(DISTINCT contact_id)
        FROM (SELECT *, date_trunc('month', time)::DATE AS month FROM {TOUCHES})
        GROUP BY CUBE (month, activity_type_id)""",
    )
    estimated = {row[:4]: row.reach for row in approx_reach(spark, folder).collect()}
    assert estimated == pytest.approx(
        {row[:4]: row[4] for row in exact}, rel=0.03, abs=1
    )


def test_rolling_reach(spark, folder):
    exact = query_duckdb_rows(
        folder,
        f"""SELECT day::DATE, count(DISTINCT contact_id)
        FROM generate_series(DATE '2022-01-01', DATE '2025-03-31', INTERVAL 1 DAY) days(day)
        LEFT JOIN {TOUCHES} ON time::DATE BETWEEN day::DATE - 89 AND day::DATE GROUP BY ALL""",
    )
    estimated = dict(approx_rolling_reach(spark, folder).collect())
    assert estimated == pytest.approx(dict(exact), rel=0.03)


def test_width_profile(spark, folder):
    report_columns = query_duckdb(folder, f"FROM {report('true')}").to_pydict()
    profile = approx_width_profile(spark, folder).collect()
    assert len(profile) == 9
    for row in profile:
        lengths = sorted(
            len(text) for text in report_columns[row.column_name] if text is not None
        )
        assert row[1:4] == (
            len(lengths),
            sum(length > 255 for length in lengths),
            lengths[-1],
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            rank = quantile * len(lengths)
            assert estimate in lengths
            assert (
                bisect_left(lengths, estimate) - 1
                <= rank
                <= bisect_right(lengths, estimate) + 1
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    true_counts = {-1: 30_000, -2: 200, -3: 150, -4: 99}
    links = [
        (1, contact_id, 3)
        for contact_id, count in true_counts.items()
        for _ in range(count)
    ]
    links += [(1, contact_id, 3) for contact_id in range(100_000 - len(links))]
    links += [(1, 5, 1), (1, 5, None)]
    actual = approx_heavy_contacts(
        spark, write_tables(tmp_path, activity_contact=links)
    ).collect()

    assert [row for row in actual if row.record_type_id != 3] == [(1, 5, 1, 1)]
    target_estimates = {
        row.contact_id: row.estimated_links
        for row in actual
        if row.role_links == 100_000
    }
    assert {-1, -2} <= target_estimates.keys() <= {-1, -2, -3}
    assert all(
        abs(count - true_counts[contact_id]) <= 100
        for contact_id, count in target_estimates.items()
    )


def test_stratified_sample_is_unbiased_and_deterministic_per_seed(spark, tmp_path):
    rows = [
        activity(n, f"2024-{n % 11 + 1:02}-15", activity_type_id=(35, 36, 7)[n % 3])
        for n in range(3300)
    ] + [
        activity(5000, "2024-12-01"),
        activity(5001, None),
        activity(5002, is_test=None),
    ]
    source = write_tables(tmp_path / "forwards", activity=rows)
    reversed_source = write_tables(tmp_path / "backwards", activity=rows[::-1])

    sample_df = audit_sample(spark, source)

    sampled_rows = sample_df.collect()
    assert Counter((row.stratum_size, row.weight) for row in sampled_rows) == {
        (100, 10): 330,
        (1, 1): 1,
    }
    assert (
        0.45
        < mean(row.activity_id / 3300 for row in sampled_rows if row.weight > 1)
        < 0.55
    )
    assert collect_row_counts(sample_df) == collect_row_counts(
        audit_sample(spark, reversed_source)
    )
    assert collect_row_counts(sample_df) != collect_row_counts(
        audit_sample(spark, source, seed=1)
    )

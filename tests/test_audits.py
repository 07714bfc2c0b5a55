"""Test audits of the source and downstream tables. All names and email addresses are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import lit

from rollbook.audits import duplicates, links, lists, mailboxes, reconciliation, volumes
from rollbook.audits import equivalent_sql as sql
from rollbook.errors import ValidationError
from rollbook.operators.shaping import select_downstream_columns
from rollbook.operators.similarity import find_pairs_within_two_edits
from rollbook.plans.report import activity_report
from rollbook.sources.tables import Tables
from tests.compare import assert_matches, parametrize_jobs
from tests.tables import activity, at, write_tables, written_plans


@parametrize_jobs(
    (volumes.source_smoke_check, sql.SOURCE_SMOKE_CHECK),
    (volumes.selection_funnel, sql.SELECTION_FUNNEL),
    (volumes.volume_anomalies, sql.VOLUME_ANOMALIES),
    (links.link_integrity, sql.LINK_INTEGRITY),
    (links.primary_conflicts, sql.PRIMARY_CONFLICTS),
    (mailboxes.mailbox_audit, sql.MAILBOX_AUDIT),
    (duplicates.double_entries, sql.DOUBLE_ENTRIES),
    (duplicates.similar_contacts, sql.SIMILAR_CONTACTS),
    (duplicates.duplicate_contact_clusters, sql.DUPLICATE_CONTACT_CLUSTERS),
    (lists.validate_contract, sql.VALIDATE_CONTRACT),
    (lists.list_truncation, sql.LIST_TRUNCATION),
    (lists.list_unpack, sql.LIST_UNPACK),
    (reconciliation.target_reconciliation, sql.TARGET_RECONCILIATION),
)
def test_audit_matches_equivalent_sql(spark, folder, job, expected):
    assert_matches(job(spark, folder), folder, expected)


def test_smoke_check_raises_clear_error_for_empty_date_range(spark, tmp_path):
    source = write_tables(tmp_path, activity=[activity(1, "2022-01-01 09:00")])
    volumes.require_report_rows(spark, source)
    with pytest.raises(ValidationError, match="no rows for 2019-01-01 to 2019-12-31"):
        volumes.require_report_rows(spark, source, "20190101", "20191231")


@pytest.mark.parametrize(
    "spoil, named",
    [
        (
            lambda df: df.drop("Activity_Date_act"),
            r"column_layout \(3\), null_date \(1\)$",
        ),
        (
            lambda df: df.withColumn("Activity_Status_act", lit("2")),
            r"column_layout \(1\)$",
        ),
        (
            lambda df: df.withColumn("Subject_act", lit("s" * 256)),
            r": long_subject \(1\)$",
        ),
        (lambda df: df.where("false"), r": row_count \(0\)$"),
    ],
)
def test_contract_error_lists_failed_checks(spark, tmp_path, spoil, named):
    report_df = select_downstream_columns(
        activity_report(spark, write_tables(tmp_path, activity=[activity(1)]))
    )
    lists.enforce_contract(report_df)
    with pytest.raises(ValidationError, match=named):
        lists.enforce_contract(spoil(report_df))


def test_reconciliation_counts_duplicates_and_distinguishes_null_from_empty(
    spark, tmp_path
):
    row = (None, None, None, None, 35, "Visit", at("2024-06-01 12:00"), 2, None)
    source = write_tables(
        tmp_path,
        activity=map(activity, range(3)),
        report_target=[row, row, (*row[:-1], "")],
    )
    [june_row] = reconciliation.target_reconciliation(spark, source).collect()
    assert june_row[1:] == (3, 3, 1, 1)


def test_duplicate_activities_require_identical_target_sets(spark, tmp_path):
    targets = {1: [1, 4], 2: [4, 1, 1, 99], 3: [2, 3], 4: [1], 5: [99], 6: [99]}
    source = write_tables(
        tmp_path,
        activity=[
            activity(activity_id, subject=[None, " "][activity_id % 2])
            for activity_id in targets
        ],
        activity_contact=[
            (activity_id, contact_id, 3)
            for activity_id, ids in targets.items()
            for contact_id in ids
        ],
        contact=[(contact_id, "A") for contact_id in range(1, 5)],
    )
    assert sorted(duplicates.double_entries(spark, source).collect()) == [
        (1, 1, 2),
        (2, 1, 2),
    ]


def test_finds_all_similar_name_pairs_regardless_of_length(spark, tmp_path):
    rng, names = random.Random(1), []
    for length in (1, 2, 3, 5, 8, 11, 14, 17, 23, 30, 31, 32, *range(62, 69), 400):
        original = rng.choices("abя🙂", k=length)
        for _ in range(14):
            name = list(original)
            for _ in range(rng.randint(0, 2)):
                pos = rng.randrange(len(name) + 1)
                name[pos : pos + rng.randint(0, 1)] = rng.choices(
                    "abя", k=rng.randint(0, 1)
                )
            names.append("".join(name))
    source = write_tables(
        tmp_path,
        contact=enumerate(names),
        address=[
            (contact_id, None, None, None, None, "01234", 1)
            for contact_id in range(len(names))
        ],
    )
    assert_matches(
        duplicates.similar_contacts(spark, source), source, sql.SIMILAR_CONTACTS
    )
    contacts_df = Tables.from_parquet(spark, source)["contact"].where("sort_name <> ''")
    large_block_pairs_df = find_pairs_within_two_edits(
        contacts_df.select("id", lit(1), "sort_name"), crowded=0
    )
    assert_matches(
        large_block_pairs_df.withColumnRenamed("id", "contact_id"),
        source,
        sql.SIMILAR_CONTACTS,
    )


@pytest.mark.parametrize("holders, clusters", [(10, 1), (11, 11)])
def test_clustering_ignores_email_shared_by_too_many_contacts(
    spark, tmp_path, holders, clusters
):
    source = write_tables(
        tmp_path,
        contact=[(contact_id, None) for contact_id in range(holders)],
        email=[(contact_id, "desk@x.test", 0) for contact_id in range(20)] * 2,
    )
    result_df = duplicates.duplicate_contact_clusters(spark, source)
    assert result_df.select("cluster_id").distinct().count() == clusters


def test_skewed_join_is_salted_for_long_names_sharing_a_segment(spark):
    names = [(n, "area", "x" * 60 + chr(0x4E00 + n) * 9) for n in range(200)]
    names.append((200, "area", names[7][2] + "y"))
    names_df = spark.createDataFrame(names, "id long, block string, text string")
    with written_plans() as plans:
        assert find_pairs_within_two_edits(names_df, crowded=50).collect() == [
            (7, 200, 1)
        ]
    assert any(
        re.search(r"hashpartitioning\(signature#\w+, _lane", plan) for plan in plans
    )

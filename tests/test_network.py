"""Test contact graph jobs against SQL and pure Python reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import pytest

from rollbook.network import equivalent_sql as sql
from rollbook.network import reach
from rollbook.plans.equivalent_sql import IS_LIVE, linked
from tests.compare import assert_matches, query_duckdb_rows, parametrize_jobs
from tests.tables import activity, append_parquet_file, write_tables, written_plans


@parametrize_jobs(
    (reach.referral_chains, sql.REFERRAL_CHAINS),
    (reach.outreach_distance, sql.OUTREACH_DISTANCE),
)
def test_job_matches_equivalent_sql(spark, folder, job, expected):
    assert_matches(job(spark, folder), folder, expected)


def test_influence_matches_pagerank_over_all_pairs(spark, folder):
    edges = query_duckdb_rows(
        folder,
        f"""WITH links AS {linked(IS_LIVE)}
        SELECT t.contact_id AS target, s.contact_id AS source, count(DISTINCT activity_id)
        FROM links t JOIN links s USING (activity_id)
        WHERE t.record_type_id = 3 AND s.record_type_id = 2 AND target <> source GROUP BY ALL""",
    )
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = Counter()
    for target, _, weight in edges:
        out_weights[target] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for target, source, weight in edges:
            next_scores[source] += 0.85 * scores[target] * weight / out_weights[target]
        scores = next_scores

    assert dict(reach.contact_influence(spark, folder).collect()) == pytest.approx(
        scores, rel=1e-9
    )


def write_activities_with_roles(folder, participants):
    """Write one activity for each (assignee, source, target) tuple."""
    links = [
        (activity_id, contact, role)
        for activity_id, contacts in enumerate(participants)
        for role, contact in enumerate(contacts, start=1)
        if contact is not None
    ]
    return write_tables(
        folder,
        activity=map(activity, range(len(participants))),
        activity_contact=links,
        contact=[(contact, None) for contact in {link[1] for link in links}],
    )


def test_long_chain_with_cycles_is_fully_traversed(spark, tmp_path):
    chain = [(None, person, person + 1) for person in range(1, 300)]
    extra_edges = [(None, 300, 3), (None, 40, 47), (None, 90, 20), (400, 400, 280)]
    source = write_activities_with_roles(
        tmp_path, [(0, 0, 1), *chain, *extra_edges, (None, 500, 501)]
    )
    assert_matches(
        reach.outreach_distance(spark, source), source, sql.OUTREACH_DISTANCE
    )
    chains = {
        row.contact_id: row[1:]
        for row in reach.referral_chains(spark, source).collect()
    }
    assert (chains[0], chains[300]) == ((None, 0, 0, 300), (299, 0, 300, 0))


def test_long_chain_with_hubs_converges_in_logarithmic_iterations(spark, tmp_path):
    edges = [(person, person + 1) for person in [*range(300), *range(600, 640)]]
    source = write_activities_with_roles(
        tmp_path, [(0, None, None), *[(None, *edge) for edge in edges]]
    )
    events = {
        1000: ([150, 401, 402, 403, 404], [160, 600]),
        1001: (range(401, 406), [406, 290]),
    }
    append_parquet_file(source, "activity", map(activity, events))
    append_parquet_file(
        source, "contact", [(person, None) for person in range(401, 407)]
    )
    for event, (sources, targets) in events.items():
        links = [(event, contact, 2) for contact in sources] + [
            (event, contact, 3) for contact in targets
        ]
        append_parquet_file(source, "activity_contact", links)
        edges += product(sources, targets)
    hops, queue = {0: 0}, [0]
    for person in queue:
        for neighbor in [
            end for start, end in edges if start == person and end not in hops
        ]:
            hops[neighbor] = hops[person] + 1
            queue.append(neighbor)

    with written_plans() as plans:
        result = reach.outreach_distance(spark, source).dropna().collect()

    assert sorted(result) == sorted(
        (person, distance, 0) for person, distance in hops.items()
    )
    assert sum("FullOuter" in plan for plan in plans) <= math.log2(300) + 4

"""Test models against simple baselines on held-out data and check for data leakage.

All people in the hand-built tables are fictional.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, year

from rollbook.errors import RollbookError
from rollbook.models.completion import completion_model
from rollbook.models.forecast import volume_forecast
from rollbook.models.lapse import lapse_model
from rollbook.models.matching import learned_contact_matching
from rollbook.models.notes import note_topics, get_top_terms, type_classifier
from rollbook.models.recommendation import assignee_recommendation
from rollbook.models.segments import contact_segments
from rollbook.outreach.equivalent_sql import TOUCHES
from rollbook.plans.equivalent_sql import IS_LIVE, IS_REPORTED, IS_SELECTED, linked
from rollbook.sources.tables import Tables
from tests.compare import assert_matches, query_duckdb_rows
from tests.tables import activity, write_tables


def frame(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def load_tables_before(spark, folder, cutoff_date):
    tables = Tables.from_parquet(spark, folder)
    before_cutoff = f"activity_date_time < TIMESTAMP_NTZ '{cutoff_date}'"
    return tables.replacing(activity=tables["activity"].where(before_cutoff))


def test_completion_model_beats_per_type_rate_baseline(spark, medium, tmp_path):
    rates = query_duckdb_rows(
        medium,
        f"""SELECT activity_type_id, avg((status_id = 2)::INT) FROM activity
        WHERE {IS_LIVE} AND year(activity_date_time) < 2025 GROUP BY ALL""",
    )
    types = dict(query_duckdb_rows(medium, "SELECT id, activity_type_id FROM activity"))
    scored = frame(completion_model(spark, medium, model_path=str(tmp_path / "model")))
    baseline = pd.Series(
        [dict(rates)[types[activity_id]] for activity_id in scored.activity_id]
    )
    assert list(tmp_path.glob("model/models/*/metadata"))
    assert compute_roc_auc(
        scored.completed, scored.p_completed
    ) > 0.01 + compute_roc_auc(scored.completed, baseline)


def test_completion_model_has_no_label_leakage(spark, awkward):
    tables = Tables.from_parquet(spark, awkward)
    status = col("status_id")
    flipped = when(year("activity_date_time") > 2024, 5 - status).otherwise(status)
    altered = tables.replacing(
        activity=tables["activity"].withColumn("status_id", flipped)
    )
    scored = completion_model(spark, tables)
    assert_matches(
        scored.where("p_completed BETWEEN 0 AND 1").drop("p_completed"),
        awkward,
        f"""SELECT id AS activity_id, status_id = 2 AS completed FROM activity
        WHERE {IS_LIVE} AND completed IS NOT NULL
            AND date_trunc('quarter', activity_date_time) = DATE '2025-01-01'""",
    )
    rescored = completion_model(spark, altered).drop("completed").collect()
    assert dict(rescored) == pytest.approx(
        dict(scored.drop("completed").collect()), abs=1e-6
    )


def test_lapse_model_matches_or_beats_recency_baseline(spark, medium):
    scored = frame(lapse_model(spark, medium))
    recency_auc = compute_roc_auc(
        scored.lapsed, scored.last_touch.max() - scored.last_touch
    )
    assert compute_roc_auc(scored.lapsed, scored.p_lapse) >= recency_auc


def test_lapse_model_ignores_data_on_or_after_cutoff(spark, awkward):
    scored = lapse_model(spark, awkward)
    assert_matches(
        scored.where("p_lapse BETWEEN 0 AND 1").drop("p_lapse"),
        awkward,
        f"""SELECT contact_id, max(time) FILTER (time < DATE '2024-10-01') AS last_touch,
            NOT bool_or(time >= DATE '2024-10-01' AND time < DATE '2025-04-01') AS lapsed
        FROM {TOUCHES} GROUP BY contact_id HAVING last_touch >= DATE '2023-10-01'""",
    )
    pre_cutoff = lapse_model(spark, load_tables_before(spark, awkward, "2024-10-01"))
    scores = [
        dict(df.select("contact_id", "p_lapse").collect())
        for df in (scored, pre_cutoff)
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_saved_model_is_versioned_and_scores_without_retraining(spark, small, tmp_path):
    def predict_lapse(**options):
        scored = lapse_model(spark, small, model_path=str(tmp_path), **options)
        return dict(scored.select("contact_id", "p_lapse").collect())

    with pytest.raises(RollbookError, match="no model"):
        predict_lapse(retrain=False)
    first = predict_lapse()
    second = predict_lapse(months=3)
    assert predict_lapse(retrain=False) == second != first
    assert sorted(file.name for file in tmp_path.glob("versions/[0-9]")) == ["1", "2"]


def test_type_classifier_is_accurate_and_calibrated(spark, medium):
    scored = frame(type_classifier(spark, medium)).dropna()
    accuracy = (scored.activity_type_id == scored.predicted_type_id).mean()
    assert accuracy > 0.35 + scored.activity_type_id.value_counts(normalize=True).max()
    assert scored.confidence.mean() == pytest.approx(accuracy, abs=0.08)


@pytest.mark.parametrize(
    "past, expected", [([], None), ([activity(9, activity_type_id=7)], 7)]
)
def test_type_classifier_handles_minimal_training_data(spark, tmp_path, past, expected):
    to_score = [activity(1, None, subject=None), activity(2, activity_type_id=None)]
    result = type_classifier(
        spark, write_tables(tmp_path, activity=past + to_score)
    ).collect()
    assert [row.predicted_type_id for row in result] == [expected] * 2
    assert [row.confidence for row in result] == [expected and 1.0] * 2


def test_note_topics_detects_topic_shift(spark, tmp_path):
    rng = random.Random(0)
    terms_by_month = {
        "01": ["boiler", "leak", "mould", "radiator"],
        "02": ["raffle", "stall", "prize", "cake"],
    }
    rows = [
        activity(
            n,
            f"2024-{month}-15",
            details=f"<p>The {' and '.join(rng.sample(words, 3))}</p>",
        )
        for n, (month, words) in enumerate(list(terms_by_month.items()) * 600)
    ]
    rows += [
        activity(5000, "2024-01-01", subject=None),
        activity(5001, None, details="leak"),
    ]

    result = note_topics(spark, write_tables(tmp_path, activity=rows), topics=2)

    january, february = sorted(result.where("share > 0.95").collect())
    assert set(january.terms.split(", ")[:4]) == set(terms_by_month["01"])
    assert set(february.terms.split(", ")[:4]) == set(terms_by_month["02"])
    assert (january.activities, january.shift) == (600, None) and february.shift > 0.9


def test_topics_are_fitted_on_all_notes_with_bounded_partition_size(
    spark, tmp_path, monkeypatch
):
    original_fit, sizes = KMeans.fit, []

    def spy_fit(kmeans, notes):
        sizes.extend(
            dict(notes.groupBy(spark_partition_id()).count().collect()).values()
        )
        return original_fit(kmeans, notes)

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    monkeypatch.setattr(
        "rollbook.models.notes._PARTITION_BYTES", 16 * 1024, raising=False
    )
    rows = [
        activity(n, subject=text)
        for n, text in enumerate(["boiler leak", "raffle"] * 1000)
    ]

    result = note_topics(spark, write_tables(tmp_path, activity=rows), topics=2).where(
        "share > 0"
    )

    assert sum(sizes) == 2000 and max(sizes) <= 125
    topics = sorted(result.select("terms", "activities").collect())
    assert topics == [("boiler, leak", 1000), ("raffle", 1000)]


def test_terms_present_in_every_note_form_a_topic(spark, tmp_path):
    rows = [activity(n, subject="Winter appeal") for n in range(40)]
    [topic] = (
        note_topics(spark, write_tables(tmp_path, activity=rows))
        .where("share > 0")
        .collect()
    )
    assert topic.topic_id >= 0 and (topic.terms, topic.activities) == (
        "appeal, winter",
        40,
    )


def test_shared_terms_rank_below_specific_terms_even_in_largest_topic(spark):
    topics = [(0, ["boiler", "leak"])] * 9 + [(1, ["raffle"])]
    rows = [
        (topic, words + filler)
        for topic, words in topics
        for filler in (["said"], [], [])
    ]
    notes = spark.createDataFrame(
        [*rows * 10, (-1, [])], "topic_id int, words array<string>"
    )
    assert dict(get_top_terms(notes).collect()) == {
        0: "boiler, leak, said",
        1: "raffle, said",
    }


def test_topic_counts_sum_to_monthly_activity_count(spark, small):
    topics = note_topics(spark, small)
    assert (
        topics.where("topic_id = -1 AND terms IS NULL AND activities > 0").count() > 0
    )
    assert_matches(
        topics.groupBy("month_start").agg(
            *[F.sum(name).alias(name) for name in ("activities", "share")]
        ),
        small,
        f"""SELECT date_trunc('month', activity_date_time)::DATE AS month_start,
            count(*) AS activities, 1::DOUBLE AS share
        FROM activity WHERE {IS_LIVE} AND month_start IS NOT NULL GROUP BY ALL""",
    )


def get_target_assignee_history(folder):
    """Return assignee counts per target for two periods: before 2025 and from 2025 onward."""
    train = defaultdict(Counter)
    holdout = defaultdict(Counter)
    for target, assignee, _, is_train in query_duckdb_rows(
        folder,
        f"""WITH links AS {linked(f"{IS_LIVE} AND activity_date_time IS NOT NULL")}
        SELECT DISTINCT t.contact_id AS target, a.contact_id AS assignee, activity_id,
            year(t.activity_date_time) < 2025
        FROM links t JOIN links a USING (activity_id)
        WHERE t.record_type_id = 3 AND a.record_type_id = 1 AND target <> assignee ORDER BY ALL""",
    ):
        (train if is_train else holdout)[target][assignee] += 1
    return train, holdout


def collect_recommendations(spark, folder):
    recommendations = defaultdict(list)
    for contact, rank, assignee in sorted(
        assignee_recommendation(spark, folder).collect()
    ):
        recommendations[contact].append(assignee)
        assert rank == len(recommendations[contact])
    return recommendations


def test_recommendations_beat_most_frequent_assignee_baseline(spark, medium):
    (train, holdout), result = get_target_assignee_history(
        medium
    ), collect_recommendations(spark, medium)
    baseline = {target: dict(counts.most_common(3)) for target, counts in train.items()}

    def count_hits(suggested):
        return sum(
            any(person in holdout[target] for person in suggested[target])
            for target in train
        )

    assert count_hits(result) > count_hits(baseline)


def test_each_target_gets_three_known_assignees_excluding_self(
    spark, awkward, as_if_large
):
    (train, _), result = get_target_assignee_history(awkward), collect_recommendations(
        spark, awkward
    )
    known_assignees = set().union(*train.values())
    assert result.keys() == train.keys()
    assert all(
        len(set(result[target]) & known_assignees - {target}) == 3 for target in result
    )


def test_recommends_event_assignees_to_members_with_no_other_history(spark, tmp_path):
    event_links = [(1, person, 1) for person in range(20)] + [(1, 0, 3), (1, 30, 3)]
    isolated_links = [(2, 31, 1), (2, 31, 3), (3, 32, 1)]
    source = write_tables(
        tmp_path,
        activity=map(activity, (1, 2, 3)),
        activity_contact=event_links + isolated_links,
        contact=[(person, None) for person in range(40)],
    )
    assert collect_recommendations(spark, source) == {0: [1, 2, 3], 30: [0, 1, 2]}


def test_own_team_of_any_size_outranks_more_active_unrelated_assignees(spark, tmp_path):
    teams = {size: range(1000 * size, 1001 * size) for size in (8, 9, 200)}
    visits = [*list(teams.items()) * 3, *[(1, (2, 3, 4))] * 20]
    # Member 5 also met two of the nine-person team separately: one alone, one in another large team.
    visits += [(5, teams[9]), (5, [9008]), (5, [9007, *range(9100, 9110)])]
    links = [(n, member, 3) for n, (member, _) in enumerate(visits)]
    links += [(n, person, 1) for n, (_, team) in enumerate(visits) for person in team]
    source = write_tables(
        tmp_path,
        activity=map(activity, range(len(visits))),
        activity_contact=links,
        contact={(person, None) for _, person, _ in links},
    )
    expected = {member: list(team[:3]) for member, team in teams.items()}
    assert collect_recommendations(spark, source) == expected | {
        1: [2, 3, 4],
        5: [9008, 9007, 9000],
    }


def test_recommendations_match_pairwise_reference_for_large_teams(spark, tmp_path):
    rng = random.Random(0)
    teams = [range(30), range(20, 45), range(50, 57)]
    visits = [
        (rng.sample(range(120), rng.randint(1, 9)), rng.choice(teams))
        for _ in range(40)
    ]
    visits += [([rng.randrange(120)], rng.sample(range(60), 3)) for _ in range(70)]
    visits += [(range(8), teams[0])]
    member_scores = defaultdict(Counter)
    cohort_scores = defaultdict(Counter)
    for members, team in visits:
        affinity = round(1e7 / (len(members) * len(team)) ** 0.5)
        for member in members:
            member_scores[member].update(
                {person: affinity for person in team if person != member}
            )

    def get_top_three(scores):
        return sorted(scores, key=lambda person: (-scores[person], person))[:3]

    for scores in member_scores.values():
        cohort_scores[get_top_three(scores)[0]].update(scores)
    links = [
        (n, member, 3) for n, (members, _) in enumerate(visits) for member in members
    ]
    links += [(n, person, 1) for n, (_, team) in enumerate(visits) for person in team]
    source = write_tables(
        tmp_path,
        activity=map(activity, range(len(visits))),
        activity_contact=links,
        contact=[(person, None) for person in range(120)],
    )

    result = collect_recommendations(spark, source)

    assert result.keys() == member_scores.keys()
    for member, scores in member_scores.items():
        cohort = cohort_scores[get_top_three(scores)[0]]
        shares = {
            person: cohort[person] / cohort.total()
            for person in cohort
            if person != member
        }
        expected = get_top_three(
            {person: scores[person] / 1e7 + 5 * shares[person] for person in shares}
        )
        assert result[member][: len(expected)] == expected


def test_segments_are_compact(spark, medium):
    members = frame(contact_segments(spark, medium))
    points = np.log1p(members.filter(like="touches").to_numpy())
    centroids = np.array(
        [points[members.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == members.segment).mean() > 0.97
    assert (
        distances.min(axis=1).sum() < 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_segments_count_touches_by_type(spark, awkward):
    assert_matches(
        contact_segments(spark, awkward)
        .where("segment BETWEEN 0 AND 4")
        .drop("segment"),
        awkward,
        f"""SELECT contact_id, count(*) FILTER (activity_type_id = 35) AS touches_35,
            count(*) FILTER (activity_type_id = 36) AS touches_36,
            count(*) FILTER (activity_type_id = 7) AS touches_7,
            count(*) - touches_35 - touches_36 - touches_7 AS touches_other
        FROM {TOUCHES} GROUP BY contact_id""",
    )


def test_forecast_beats_prior_year_mean_baseline(spark, medium):
    mean_sql = f"SELECT activity_type_id, count(*) / 366 FROM activity WHERE {IS_SELECTED} GROUP BY 1"
    daily = frame(volume_forecast(spark, medium))
    baseline = daily.activity_type_id.map(dict(query_duckdb_rows(medium, mean_sql)))
    assert (daily.actual - daily.forecast).abs().mean() < 0.9 * (
        daily.actual - baseline
    ).abs().mean()


def test_forecast_ignores_data_in_forecast_horizon(spark, awkward):
    daily = volume_forecast(spark, awkward)
    assert_matches(
        daily.where("actual > 0").drop("forecast"),
        awkward,
        f"""SELECT activity_type_id, activity_date_time::DATE AS activity_day, count(*) AS actual
        FROM activity WHERE {IS_REPORTED} AND activity_day BETWEEN '2025-01-01' AND '2025-03-31'
        GROUP BY ALL""",
    )
    pre_cutoff = volume_forecast(
        spark, load_tables_before(spark, awkward, "2025-01-01")
    )
    forecasts = [
        [row.forecast for row in sorted(df.collect())] for df in (daily, pre_cutoff)
    ]
    assert forecasts[0] == pytest.approx(forecasts[1])
    assert len(forecasts[0]) == 270 and min(forecasts[0]) >= 0


def test_forecast_uses_full_history_and_is_robust_to_placeholder_dates(spark, tmp_path):
    days = [date(2018, 1, 1) + timedelta(n) for n in range(730)] * 2 + [
        date(1970, 1, 1)
    ] * 500
    source = write_tables(
        tmp_path, activity=[activity(n, str(day)) for n, day in enumerate(days)]
    )
    forecasts = frame(volume_forecast(spark, source, types=[35])).forecast
    assert list(forecasts) == pytest.approx([2] * 90, abs=0.01)


def test_matching_scores_duplicates_when_earlier_contacts_share_their_attributes(
    spark, tmp_path
):
    other_ids = range(20, 60)
    address = (None, None, "1 Elm St", None, "01234", 1)
    source = write_tables(
        tmp_path,
        contact=[
            *[(n, "Doe, Sam") for n in (1, 5, 9)],
            (2, "Roe"),
            *[(n, str(n) * 3) for n in other_ids],
        ],
        address=[(n, *address) for n in (2, 5, 9)],
        email=[(n, "none@x.test", 1) for n in other_ids],
    )
    pairs = {
        row[:2]: row
        for row in learned_contact_matching(spark, source, rare_holders=2).collect()
    }
    assert pairs[5, 9].p_same_person > 0.9 > 0.1 > pairs[2, 5].p_same_person
    assert pairs[20, 21].email == "common" and pairs[20, 21].p_same_person < 0.01


def test_matching_scores_all_pairs_sharing_a_common_name_email_or_address(
    spark, tmp_path
):
    same_name_ids, same_email_ids, same_address_ids = groups = (
        range(12),
        range(20, 32),
        range(40, 52),
    )
    source = write_tables(
        tmp_path,
        contact=[
            (n, "Doe, Sam" if n in same_name_ids else str(n) * 4) for n in range(200)
        ],
        email=[(n, "none@x.test", 1) for n in same_email_ids],
        address=[
            (n, None, None, "1 Elm St", None, "01234", 1) for n in same_address_ids
        ],
        activity_contact=[(1, 5, 3), (1, 9, 3)],
    )
    pairs = {row[:2]: row for row in learned_contact_matching(spark, source).collect()}
    assert pairs.keys() == {
        (a, b) for group in groups for a in group for b in group if a < b
    }
    assert pairs[5, 9][2:6] == ("same", "none", "none", "shared")
    assert pairs[25, 29][2:6] == ("different", "common", "none", "none")
    assert pairs[45, 49][2:6] == ("different", "none", "same_home", "none")


def test_matching_scores_placeholder_email_by_class_and_preserves_other_evidence(
    spark, tmp_path
):
    all_ids = range(3000)
    recipient_ids = range(100, 300)
    rng = random.Random(0)
    names = {n: "".join(rng.choices(ascii_lowercase, k=12)) for n in all_ids}
    names |= {1: "Doe, Sam", 2: "Doe, Pam", 3: "Doe, Pam"}
    source = write_tables(
        tmp_path,
        contact=names.items(),
        email=[(n, "none@x.test", 1) for n in all_ids],
        address=[
            (n, None, None, f"{n} Elm St", None, "01234", 1) for n in (7, 100, 101)
        ],
        activity_contact=[(1, 5, 3), (1, 9, 3), *[(2, n, 3) for n in recipient_ids]],
    )

    result = learned_contact_matching(spark, source).collect()

    assert sorted(row[:6] for row in result if row.class_id is None) == [
        (1, 2, "close", "common", "none", "none"),
        (1, 3, "close", "common", "none", "none"),
        (2, 3, "same", "common", "none", "none"),
        (5, 9, "different", "common", "none", "shared"),
        (7, 100, "different", "common", "same_area", "none"),
        (7, 101, "different", "common", "same_area", "none"),
        (100, 101, "different", "common", "same_area", "shared"),
    ]
    members = [row for row in result if row.class_id is not None]
    assert sorted(
        (row.class_size, row.activities, row.contact_id) for row in members
    ) == [
        *[(len(recipient_ids), "shared", n) for n in recipient_ids],
        *[(len(all_ids), "none", n) for n in all_ids],
    ]
    assert all(row.email == "common" and row.p_same_person < 0.01 for row in members)


def test_matching_scores_every_pair_with_same_name_and_address(spark, large):
    expected_pairs = query_duckdb_rows(
        large,
        """WITH homes AS (
            SELECT id, lower(trim(sort_name)) AS name, lower(trim(street_address)) AS street,
                trim(split_part(postal_code, '-', 1)) AS area
            FROM contact JOIN address ON id = contact_id WHERE '' NOT IN (name, street, area))
        SELECT DISTINCT a.id AS one, b.id AS other
        FROM homes a JOIN homes b USING (name, street, area) WHERE one < other""",
    )
    scored = learned_contact_matching(spark, large).where(
        "name = 'same' AND address = 'same_home'"
    )
    assert sorted(row[:2] for row in scored.collect()) == sorted(expected_pairs) != []


def test_matching_distinguishes_duplicates_from_household_members(spark, tmp_path):
    rng = random.Random(0)

    def generate_word():
        return "".join(rng.choices(ascii_lowercase, k=7))

    contacts = [(0, None), (1, "")]
    emails = []
    addresses = []
    true_matches = set()

    def add_contact(name, email, address):
        contacts.append((len(contacts), name))
        emails.append((contacts[-1][0], email, 1))
        addresses.append((contacts[-1][0], None, None, address[0], None, address[1], 1))
        return contacts[-1][0]

    for _ in range(400):
        surname, address = generate_word(), (generate_word(), f"{rng.randrange(20):05}")
        for _ in range(rng.randint(1, 3)):
            name, email = f"{surname}, {generate_word()}", f"{generate_word()}@x.test"
            original_id = add_contact(
                name, rng.choice([email] * 9 + ["none@x.test"]), address
            )
            if rng.random() < 0.2:
                name_variant = rng.choice([name.upper(), name[:3] + name[4:]])
                new_address = (generate_word(), rng.choice([address[1], "99999"]))
                duplicate_id = add_contact(
                    name_variant, *rng.choice([(email, new_address), (None, address)])
                )
                true_matches.add((original_id, duplicate_id))
    source = write_tables(tmp_path, contact=contacts, email=emails, address=addresses)

    pairs = learned_contact_matching(spark, source).collect()

    predicted = {row[:2] for row in pairs if row.p_same_person > 0.5}
    assert len(pairs) > 3 * len(true_matches)
    assert len(predicted & true_matches) > 0.95 * max(len(predicted), len(true_matches))


def test_matching_detects_shared_activities_in_edge_case_data(
    spark, awkward, as_if_large
):
    cooccurring_pairs = query_duckdb_rows(
        awkward,
        """SELECT DISTINCT a.contact_id AS one, b.contact_id AS other
        FROM activity_contact a JOIN activity_contact b USING (activity_id)""",
    )
    pairs = learned_contact_matching(spark, awkward).collect()
    assert pairs and len({row[:2] for row in pairs}) == len(pairs)
    assert all(
        row.contact_id < row.other_id and 0 <= row.p_same_person <= 1 for row in pairs
    )
    shared_activity_pairs = {row[:2] for row in pairs if row.activities == "shared"}
    assert shared_activity_pairs == {row[:2] for row in pairs} & set(cooccurring_pairs)

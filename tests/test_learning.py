"""Tests that evaluate the models on held-out data."""

import math
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest

from orgweave.learning import names, topics
from orgweave.session import create_local_df
from tests.helpers import run_reference_sql

RECORD_SCHEMA = (
    "siret string, name string, enseigne string, naf string, is_association boolean"
)


def join_records_by_siret(predictions_df, data_dir) -> pd.DataFrame:
    records = run_reference_sql("unique_records", data_dir).to_pandas()[
        ["siret", "name", "enseigne", "naf"]
    ]
    predictions = predictions_df.toPandas()
    assert sorted(predictions.siret) == sorted(records.siret)
    assert predictions.held_out.equals(predictions.siret.str[8].isin(["0", "1"]))
    assert predictions.probability.between(0, 1).all()
    return predictions.merge(records, on="siret")


def test_term_in_single_training_row_is_used_as_feature(spark):
    naf_by_name = {"FOURNIL": "10", "ZINGUERIE": "43"}
    rows = [
        (f"11111111{fold}000{naf}", name, None, naf, False)
        for name, naf in naf_by_name.items()
        for fold in (0, 2)
    ]
    held_out = (
        names.predict_activity_divisions(create_local_df(spark, rows, RECORD_SCHEMA))
        .where("held_out")
        .collect()
    )
    assert sorted((row.division, row.predicted_division) for row in held_out) == [
        ("10", "10"),
        ("43", "43"),
    ]


def test_held_out_sites_are_excluded_from_training(spark):
    records = create_local_df(
        spark, [("11111111000011", "BOULANGERIE", None, "10.71C", True)], RECORD_SCHEMA
    )
    assert tuple(names.predict_activity_divisions(records).first())[1:] == (
        "10",
        True,
        None,
        None,
    )
    assert names.predict_association_scores(records).first().probability == 0.5


@pytest.mark.parametrize("label", [True, False])
def test_trains_on_single_row_with_null_name(spark, label):
    rows = [
        ("11111111200011", None, None, "1", label),
        ("11111111100011", "CLUB", "?", None, not label),
    ]
    records = create_local_df(spark, rows, RECORD_SCHEMA)
    assert [
        row.predicted_division
        for row in names.predict_activity_divisions(records).collect()
    ] == ["1", "1"]
    assert [
        round(row.probability)
        for row in names.predict_association_scores(records).collect()
    ] == [label, label]


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(0)
    rows = [("W-none", None), ("W-empty", " ?! "), (None, "theme0word0")]
    for i in range(800):
        words = (f"theme{i % 4}word{rng.randrange(25)}" for _ in range(7))
        rows += [(f"W{i}", "Promouvoir " + ", ".join(words)), (f"W{i}", "bref")]
    assignments = topics.assign_purpose_topics(
        create_local_df(spark, rows, "id_rna string, objet string"), topics=8
    ).collect()
    assert len(assignments) == 802
    assert {row.id_rna for row in assignments if row.topic is None} == {
        "W-none",
        "W-empty",
    }
    label_counts_by_topic = defaultdict(Counter)
    for row in assignments:
        if row.topic is not None:
            label_counts_by_topic[row.topic_words][
                f"theme{int(row.id_rna[1:]) % 4}"
            ] += 1
    assert (
        sum(counts[words[:6]] for words, counts in label_counts_by_topic.items())
        >= 0.9 * 800
    )


def test_assigns_topics_to_purposes_with_frequent_rare_or_short_terms(spark):
    rows = [
        (f"W{n}", "pratique du football" if n < 200 else f"sujet{n % 40} but{n % 40}")
        for n in range(998)
    ]
    purposes = create_local_df(
        spark,
        [*rows, ("W998", "go"), ("W999", "unique")],
        "id_rna string, objet string",
    )
    assignments = topics.assign_purpose_topics(purposes).collect()
    assert len(assignments) == 1_000 and None not in {row.topic for row in assignments}
    assert all(
        "football" in row.topic_words
        for row in assignments
        if int(row.id_rna[1:]) < 200
    )

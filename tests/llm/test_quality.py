import random

import numpy as np
import pytest

from orgweave.llm import jobs, quality
from tests.helpers import read_table, collect_sorted_tuples
from tests.llm.corpora import (
    LANGUAGES,
    with_extra_columns,
    documents,
    generate_junk,
    make_edge_case_rows,
    generate_prose,
)


def make_mixed_corpus(seed, count):
    """Generate prose rows with even IDs and junk rows with odd IDs."""
    rng = random.Random(seed)
    prose_rows = [
        (2 * i, generate_prose(rng, rng.randint(3, 300), rng.choice(list(LANGUAGES))))
        for i in range(count)
    ]
    return prose_rows + [(2 * i + 1, generate_junk(rng, i)) for i in range(count // 5)]


@pytest.fixture(scope="module")
def model(spark):
    return quality.fit(
        with_extra_columns(
            documents(spark, make_mixed_corpus(0, 300) + make_edge_case_rows()),
            "votes key",
        )
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55, 0.3])
    true_labels = np.where(rng.random(50_000) < 0.8, 1, -1)
    is_correct, has_vote = (
        rng.random((len(true_labels), 5)) < probability
        for probability in (accuracies, 0.7)
    )
    votes = np.where(is_correct, 1, -1) * true_labels[:, None] * has_vote
    label_model = quality.LabelModel.estimate(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert label_model.good_share == pytest.approx(0.8, abs=0.02)
    assert np.mean((label_model.posterior(votes) > 0.5) == (true_labels > 0)) > np.mean(
        np.sign(votes.sum(axis=1)) == true_labels
    )


def test_separates_held_out_prose_from_junk(spark, model):
    rows = quality.classify(
        documents(spark, make_mixed_corpus(1, 200)), model
    ).collect()
    assert [row.doc_id for row in rows if row.accepted == row.doc_id % 2] == []


def test_job_agrees_with_held_out_labels(spark, sample_dir):
    kept_by_id = {
        row.doc_id: row.kept for row in jobs.quality_scores(spark, sample_dir).collect()
    }
    labels = read_table(sample_dir, "labels")
    assert len(kept_by_id) == len(read_table(sample_dir, "documents"))
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if row["quality"]]) >= 0.99
    )
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if not row["quality"]])
        <= 0.1
    )


def test_handles_edge_case_rows(spark, model):
    docs_df = with_extra_columns(
        documents(spark, make_edge_case_rows()), "quality_score"
    )
    classified_df = quality.classify(docs_df, model)
    assert classified_df.columns == [*docs_df.columns, "accepted"]
    rows = classified_df.collect()
    assert [row[:2] for row in rows] == make_edge_case_rows()
    assert all(0 <= row.quality_score <= 1 for row in rows)
    assert [row.quality_score for row in rows[:4]] == [0] * 4
    assert rows[14].accepted


def test_training_sample_is_independent_of_order_and_partitioning(spark):
    rows = make_mixed_corpus(2, 100)
    first_model, second_model = (
        quality.fit(
            documents(spark, ordered_rows).repartition(num_partitions),
            training_texts=60,
        )
        for ordered_rows, num_partitions in ((rows, 1), (rows[::-1], 5))
    )
    assert (
        np.array_equal(first_model.weights, second_model.weights)
        and first_model.weights.any()
    )


def test_handles_empty_table(spark):
    empty_df = documents(spark, [])
    model = quality.fit(empty_df)
    assert quality.classify(empty_df, model).isEmpty()
    assert collect_sorted_tuples(
        quality.classify(documents(spark, [(1, "a b")]), model)
    ) == [(1, "a b", 0.5, True)]

import itertools
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orgweave.llm import bigrams, jobs, language_model, seating, varints
from orgweave.llm.batches import lengths_to_offsets
from orgweave.llm.language_model import SamplerConfig
from tests.helpers import read_table, collect_sorted_tuples
from tests.llm.corpora import (
    with_extra_columns,
    documents,
    make_edge_case_rows,
    generate_prose,
    split_on_whitespace,
)

FAST_SAMPLER = SamplerConfig(burn_in=0, samples=2)


def word_bigrams(text):
    return list(itertools.pairwise([None, *split_on_whitespace(text), None]))


class ChineseRestaurantProcess:
    """Reference Pitman-Yor Chinese restaurant process that adds or removes one customer at a time."""

    def __init__(self, sampler, parent, rng):
        self.sampler = sampler
        self.parent = parent
        self.chance = rng
        self.sizes = defaultdict(list)
        self.customers = 0
        self.tables = 0

    def opening(self, word):
        base_prob = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.probability(word)
        )
        return (self.sampler.strength + self.sampler.discount * self.tables) * base_prob

    def probability(self, word):
        discounted_count = sum(self.sizes[word]) - self.sampler.discount * len(
            self.sizes[word]
        )
        return (discounted_count + self.opening(word)) / (
            self.sampler.strength + self.customers
        )

    def move(self, word, delta):
        sizes = self.sizes[word]
        weights = (
            sizes
            if delta < 0
            else [*(size - self.sampler.discount for size in sizes), self.opening(word)]
        )
        (table,) = self.chance.choices(range(len(weights)), weights)
        new_sizes = [
            size + delta * (index == table) for index, size in enumerate([*sizes, 0])
        ]
        self.sizes[word], self.customers = [
            size for size in new_sizes if size
        ], self.customers + delta
        if len(self.sizes[word]) != len(sizes):
            self.tables += delta
            if isinstance(self.parent, ChineseRestaurantProcess):
                self.parent.move(word, delta)


def reference_scores(train_texts, texts, sampler):
    rng = random.Random(0)
    train_bigrams = [pair for text in train_texts for pair in word_bigrams(text)]
    root = ChineseRestaurantProcess(
        sampler, 1 / (len({word for _, word in train_bigrams}) + 1), rng
    )
    restaurants = defaultdict(lambda: ChineseRestaurantProcess(sampler, root, rng))
    mean_probs = Counter()
    for sweep in range(40):
        for context, word in train_bigrams:
            for delta in (-1, 1) if sweep else (1,):
                restaurants[context].move(word, delta)
        for context, word in {
            pair for text in texts for pair in word_bigrams(text) if sweep >= 20
        }:
            mean_probs[context, word] += restaurants[context].probability(word) / 20
    return [
        sum(math.log10(mean_probs[pair]) for pair in word_bigrams(text))
        for text in texts
    ]


def assert_base_metrics(scored_df, docs, is_train):
    counts = Counter(
        word
        for doc_id, text in docs
        if is_train(doc_id)
        for _, word in word_bigrams(text)
    )
    denominator = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text in docs:
        word_counts = [counts[word] for _, word in word_bigrams(text)]
        base_score = math.fsum(
            math.log10((count + 1) / denominator) for count in word_counts
        )
        expected.append(
            (
                doc_id,
                len(word_counts),
                sum(map(bool, word_counts)),
                counts.total(),
                pytest.approx(base_score, rel=1e-11),
            )
        )
    metrics_df = scored_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert collect_sorted_tuples(metrics_df) == sorted(expected, key=repr)


@settings(deadline=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 2**62), min_size=1), min_size=1), st.booleans())
def test_varint_lists_round_trip(lists, ascending):
    lists = [sorted(items) if ascending else items for items in lists]
    values = np.concatenate(lists)
    offsets = lengths_to_offsets(list(map(len, lists)))
    packed = varints.pack(values, offsets, ascending)
    assert varints.unpack(packed, ascending).tolist() == values.tolist()
    assert varints.list_offsets(packed).tolist() == offsets.tolist()
    assert varints.unpack(packed[-1:], ascending).tolist() == lists[-1]


def test_table_counts_match_exact_distribution_for_three_customers():
    # Weights: 0.4 * 1.4 for one table; three partitions of 0.4 each for two. Each table adds a factor of the rate.
    weights = np.array([0.4 * 1.4 * 2, 3 * 0.4 * 2**2, 2**3])
    table_counts = seating.sample_table_counts(
        np.full(100_000, 3), np.full(100_000, 2.0), 0.6, np.random.default_rng(0)
    )
    assert np.bincount(table_counts)[1:] / 100_000 == pytest.approx(
        weights / weights.sum(), abs=0.005
    )


@pytest.mark.parametrize(
    "discount, rate", [(0.8, 0.01), (0.8, 5), (0.8, 300), (0.3, 40), (0.5, 10**6)]
)
def test_table_counts_approximate_exact_distribution_for_many_customers(discount, rate):
    num_customers, support = 700, np.arange(701)
    log_weights = seating.log_stirling(num_customers, discount)[
        num_customers
    ] + support * math.log(rate)
    pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    table_counts = seating.sample_table_counts(
        np.full(20_000, num_customers),
        np.full(20_000, rate),
        discount,
        np.random.default_rng(0),
    )
    assert table_counts.mean() == pytest.approx(pmf @ support, rel=0.02)
    assert table_counts.std() == pytest.approx(
        math.sqrt(pmf @ (support - pmf @ support) ** 2), rel=0.1, abs=0.05
    )


def test_scores_match_sequential_gibbs_sampler(spark):
    rng = random.Random(6)
    sampler = SamplerConfig(discount=0.6, strength=2.0)
    texts = [
        generate_prose(rng, 150) + " yours most truly and most humbly"
        for _ in range(30)
    ] + ["quite unseen words"]
    actual = collect_sorted_tuples(
        language_model.score(
            documents(spark, enumerate(texts)), F.col("doc_id") < 24, sampler
        )
    )
    assert [row[5] for row in sorted(actual)] == pytest.approx(
        reference_scores(texts[:24], texts, sampler), rel=0.01
    )


def test_edge_case_scores_are_independent_of_partitioning(spark):
    rows = make_edge_case_rows(30_000)
    docs_df = with_extra_columns(documents(spark, rows), "trained score block")
    is_train = F.col("doc_id") % 3 != 2
    single_partition_df = language_model.score(
        docs_df.coalesce(1), is_train, FAST_SAMPLER, shard_tokens=2_000
    )
    assert_base_metrics(
        single_partition_df, rows, lambda doc_id: doc_id is not None and doc_id % 3 != 2
    )
    repartitioned_df = language_model.score(
        docs_df.repartition(3),
        is_train,
        FAST_SAMPLER,
        block_bytes=40,
        shard_tokens=2_000,
    )
    scores = collect_sorted_tuples(single_partition_df.select("doc_id", "score"))
    assert collect_sorted_tuples(repartitioned_df.select("doc_id", "score")) == scores
    assert all(-math.inf < score < 0 for _, score in scores)


def test_handles_empty_training_set(spark):
    sampler = SamplerConfig(burn_in=0, samples=1)
    scored_df = language_model.score(
        documents(spark, [(1, "a b")]), F.lit(False), sampler
    )
    assert collect_sorted_tuples(scored_df) == [(1, False, 3, 0, 0, 0, 0, 1)]
    assert language_model.score(documents(spark, []), F.lit(True), sampler).isEmpty()


def test_shards_stay_balanced_with_skewed_word_frequencies(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "concat('the w', id, ' the v', id) AS text"
    )
    shards = bigrams.count(docs_df, F.lit(True), shard_tokens=5_000).bigrams.toArrow()
    sizes = np.diff(varints.list_offsets(shards["words"]))
    assert (
        len(sizes) == 20 and sizes.sum() == 80_001 and sizes.max() < 1.2 * sizes.mean()
    )


def test_job_outperforms_unigram_baseline_on_held_out_text(spark, tiny_dir):
    def is_train(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    scored_df = jobs.language_model_scores(spark, tiny_dir)
    assert_base_metrics(
        scored_df,
        [(doc["doc_id"], doc["text"]) for doc in read_table(tiny_dir, "documents")],
        is_train,
    )
    rows = scored_df.collect()
    assert all(row.held_out != is_train(row.doc_id) for row in rows)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0

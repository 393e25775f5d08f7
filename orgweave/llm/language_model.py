"""Document scoring with a hierarchical Pitman-Yor language model (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens that follow it
and whose dishes are word types. Each table adds one customer to a parent restaurant shared by all contexts. The
parent's base distribution is uniform over the vocabulary plus one unknown word.

A Gibbs sweep is one Spark job. The `bigrams` shards resample their table counts and emit partial counts per word. Each
word's `home` partition sums them, resamples the parent restaurant, and emits updates with the next sweep's weights.
Every sweep is materialised and every draw is seeded by its sweep and group, so task retries are deterministic.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orgweave.llm import bigrams
from orgweave.llm.batches import lengths_to_offsets, segment_sums
from orgweave.llm.bigrams import costs_by_block, group_by_destination, sum_by_index
from orgweave.llm.seating import sample_new_table_weights, sample_table_counts
from orgweave.llm.varints import list_offsets, pack, unpack
from orgweave.operators.joins import repartition_by_keys
from orgweave.sources.scratch import freeing_shuffles, stage

# Counts aggregated per word: the customers and tables of its own restaurant, and its customers in the parent.
COUNT_COLUMNS = ("customers", "tables", "parent_customers")


@dataclass(frozen=True)
class SamplerConfig:
    """The Pitman-Yor prior shared by all restaurants, and the numbers of burn-in sweeps and sweeps to average."""

    discount: float = 0.8
    strength: float = 10.0
    burn_in: int = 5
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.discount < 1
            and self.strength > 0
            and self.burn_in >= 0
            and self.samples > 0
        ):
            raise ValueError(
                "the discount must lie between 0 and 1, and strength and samples must be positive"
            )

    def predict(
        self,
        dish_counts: tuple,
        restaurant_counts: tuple,
        parent_probability: np.ndarray | float,
    ) -> np.ndarray:
        """Return a dish's predictive probability from the (customers, tables) counts of the dish and its restaurant."""
        backoff_mass = (
            self.strength + self.discount * restaurant_counts[1]
        ) * parent_probability
        return (dish_counts[0] - self.discount * dish_counts[1] + backoff_mass) / (
            self.strength + restaurant_counts[0]
        )


class ParentTotals(NamedTuple):
    """The totals of the parent restaurant after a sweep."""

    sweep: int
    customers: int
    tables: int


def score(
    docs: DataFrame,
    trained: Column,
    sampler: SamplerConfig = SamplerConfig(),
    **layout: int,
) -> DataFrame:
    """Train on the documents for which `trained` is true, then score every document.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Returns `doc_id`,
    `trained`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10 probability under an
    add-one unigram model), `score` (log10 probability under this model) and `perplexity`. `layout` may set the group
    sizes of `bigrams.count`. The result doesn't depend on how the input is partitioned.

    A null or empty text has only the end token, and texts are never truncated. A null `trained` is treated as false.
    Duplicate rows are counted and returned each time, and null ids are preserved. Word frequency ties are broken
    lexicographically. Other columns are ignored. Both scores are 0 without training texts; empty input returns no rows.
    """
    with freeing_shuffles(docs.sparkSession):
        corpus = bigrams.count(docs, trained, **layout)
        sweeps = [
            _run_gibbs_sweep(
                corpus, sampler, ParentTotals(-1, corpus.words, corpus.words), None
            )
        ]
        for _ in range(sampler.burn_in + sampler.samples):
            sweeps.append(_run_gibbs_sweep(corpus, sampler, *sweeps[-1]))
    parent_totals, (updates, *later_updates) = zip(
        *sweeps[sampler.burn_in :], strict=True
    )
    for sweep_updates in later_updates:
        updates = updates.union(sweep_updates)

    num_shards = corpus.shards
    uniform_prob = 1 / (corpus.words + 1)
    costs = (
        corpus.bigrams.groupBy("shard")
        .cogroup(updates.groupBy("shard"))
        .applyInArrow(
            lambda shard, shard_updates: _averaged_costs(
                sampler, parent_totals, uniform_prob, num_shards, shard, shard_updates
            ),
            "block long, shard long, costs binary",
        )
    )
    return bigrams.score_documents(corpus, costs).withColumns(
        {
            "train_tokens": F.lit(corpus.tokens).cast("long"),
            "perplexity": F.expr("pow(10, -score / n_tokens)"),
        }
    )


def _run_gibbs_sweep(
    corpus: bigrams.Corpus,
    sampler: SamplerConfig,
    previous: ParentTotals,
    updates: DataFrame | None,
) -> tuple[ParentTotals, DataFrame]:
    """Resample the table counts at both levels. If there are no earlier updates, start from a heuristic estimate."""
    num_shards = corpus.shards
    uniform_prob = 1 / (corpus.words + 1)
    by_shard = corpus.bigrams.drop("blocks", "places").groupBy("shard")
    count_fields = ", ".join(f"{name} binary" for name in COUNT_COLUMNS)
    schema = f"home long, shard long, ranks binary, unsettled binary, {count_fields}"
    if updates is None:
        shard_counts = by_shard.applyInArrow(
            lambda shard: _resample_shard(sampler, previous, num_shards, shard, None),
            schema,
        )
    else:
        weights = updates.select(
            "shard", "home", "opening_weights", "dish_weights"
        ).groupBy("shard")
        shard_counts = by_shard.cogroup(weights).applyInArrow(
            lambda shard, shard_updates: _resample_shard(
                sampler, previous, num_shards, shard, shard_updates
            ),
            schema,
        )
    updates = (
        repartition_by_keys(shard_counts, "home")
        .groupBy("home")
        .applyInArrow(
            lambda counts: _resample_parent(sampler, previous, uniform_prob, counts),
            f"shard long, home long, opening_weights binary, dish_weights binary, {count_fields}, parent_tables binary, "
            "new_customers long, new_tables long",
        )
    )
    totals, sweep = Observation(), previous.sweep + 1
    updates = updates.observe(
        totals,
        F.sum("new_customers").alias("customers"),
        F.sum("new_tables").alias("tables"),
    )
    updates = stage(
        updates.drop("new_customers", "new_tables").withColumn("sweep", F.lit(sweep))
    )
    return (
        ParentTotals(sweep, totals.get["customers"] or 0, totals.get["tables"] or 0),
        updates,
    )


class ShardBigrams:
    """The unpacked bigrams of one shard. Each bigram is a dish in its context's restaurant."""

    def __init__(self, shard: pa.Table):
        self.shard = shard["shard"][0].as_py()
        self.vocabulary = unpack(shard["vocabulary"], ascending=True)
        self.contexts = unpack(shard["contexts"], ascending=True)
        self.words = unpack(shard["words"])
        self.customers = unpack(shard["counts"])
        # A singleton bigram always has exactly one table, so only the words of repeated bigrams need weights.
        self.shared = np.flatnonzero(self.customers > 1)
        self.unsettled = np.zeros(len(self.vocabulary), bool)
        self.unsettled[self.contexts[self.shared]] = self.unsettled[
            self.words[self.shared]
        ] = True

    def seat(
        self,
        sampler: SamplerConfig,
        previous: ParentTotals,
        order: np.ndarray,
        updates: pa.Table,
    ) -> np.ndarray:
        """Sample each bigram's table count for the sweep after `previous`, whose `updates` list words in `order`."""
        new_table_weights, dish_weights = np.zeros((2, len(order)))
        active_words = order[self.unsettled[order]]
        updates = updates.sort_by("home")
        new_table_weights[active_words] = (
            unpack(updates["opening_weights"]).astype(np.uint32).view(np.float32)
        )
        dish_weights[active_words] = (
            unpack(updates["dish_weights"]).astype(np.uint32).view(np.float32)
        )
        rates = (
            new_table_weights[self.contexts[self.shared]]
            * dish_weights[self.words[self.shared]]
        )
        rng = np.random.default_rng([sampler.seed, previous.sweep + 1, 0, self.shard])
        tables = self.customers.copy()
        tables[self.shared] = sample_table_counts(
            tables[self.shared],
            rates / (sampler.strength + previous.customers),
            sampler.discount,
            rng,
        )
        return tables


def _resample_shard(
    sampler: SamplerConfig,
    previous: ParentTotals,
    num_shards: int,
    shard: pa.Table,
    updates: pa.Table | None,
) -> pa.Table:
    """Resample a shard's table counts and emit partial per-word counts for each `home` partition."""
    shard_bigrams = ShardBigrams(shard)
    order, home_ids, offsets = group_by_destination(
        shard_bigrams.vocabulary % num_shards
    )
    if updates is None:
        tables = np.rint(shard_bigrams.customers**sampler.discount).astype(np.int64)
    else:
        tables = shard_bigrams.seat(sampler, previous, order, updates)
    sum_args = (
        (shard_bigrams.contexts, shard_bigrams.customers),
        (shard_bigrams.contexts, tables),
        (shard_bigrams.words, tables),
    )
    return pa.table(
        {
            "home": home_ids,
            "shard": np.full(len(home_ids), shard_bigrams.shard),
            "ranks": pack(
                shard_bigrams.vocabulary[order] // num_shards, offsets, ascending=True
            ),
            "unsettled": pack(shard_bigrams.unsettled[order], offsets),
        }
        | {
            name: pack(sum_by_index(*args, len(order))[order], offsets)
            for name, args in zip(COUNT_COLUMNS, sum_args, strict=True)
        }
    )


def _resample_parent(
    sampler: SamplerConfig,
    previous: ParentTotals,
    uniform_prob: float,
    shard_counts: pa.Table,
) -> pa.Table:
    """Aggregate a `home` partition's counts, resample its words' parent table counts, and sample their weights.

    The dish weights are Gamma samples centred on the parent's predictive weights; together they form one Dirichlet
    sample of its distribution. The aggregated counts are only sent back to the shards after burn-in.
    """
    sweep = previous.sweep + 1
    discount = sampler.discount
    strength = sampler.strength
    ranks, offsets = unpack(shard_counts["ranks"], ascending=True), list_offsets(
        shard_counts["ranks"]
    )
    totals = {
        name: sum_by_index(ranks, unpack(shard_counts[name]), ranks.max() + 1)
        for name in COUNT_COLUMNS
    }
    shared_rng = np.random.default_rng([sampler.seed, sweep, 1])
    rate = (
        sample_new_table_weights(previous.tables, discount, strength, shared_rng)
        * uniform_prob
    )
    rng = np.random.default_rng(
        [sampler.seed, sweep, 2, shard_counts["home"][0].as_py()]
    )
    customers = totals["parent_customers"]
    totals["parent_tables"] = tables = sample_table_counts(
        customers, np.full(len(customers), rate), discount, rng
    )
    weights = {
        "opening_weights": sample_new_table_weights(
            totals["tables"], discount, strength, rng
        ),
        "dish_weights": rng.gamma(customers - discount * tables + rate),
    }

    needs_weights = unpack(shard_counts["unsettled"]) > 0
    active_ranks = ranks[needs_weights]
    active_offsets = lengths_to_offsets(segment_sums(needs_weights, offsets))
    if sweep <= sampler.burn_in:
        ranks, offsets = ranks[:0], np.zeros_like(offsets)
    is_first_row = np.arange(len(shard_counts)) == 0
    return pa.table(
        {"shard": shard_counts["shard"], "home": shard_counts["home"]}
        | {
            name: pack(
                values[active_ranks].astype(np.float32).view(np.uint32), active_offsets
            )
            for name, values in weights.items()
        }
        | {name: pack(values[ranks], offsets) for name, values in totals.items()}
        | {
            "new_customers": is_first_row * customers.sum(),
            "new_tables": is_first_row * tables.sum(),
        }
    )


def _averaged_costs(
    sampler: SamplerConfig,
    parent_totals: tuple[ParentTotals, ...],
    uniform_prob: float,
    num_shards: int,
    shard: pa.Table,
    updates: pa.Table,
) -> pa.Table:
    """Average each bigram's predictive probability over the sweeps, regenerating their table counts from the seeds."""
    shard_bigrams = ShardBigrams(shard)
    order = group_by_destination(shard_bigrams.vocabulary % num_shards)[0]
    inverse_order = np.argsort(order)
    probs = np.zeros(len(shard_bigrams.words))
    by_sweep = {
        totals: updates.filter(pc.equal(updates["sweep"], totals.sweep)).sort_by("home")
        for totals in parent_totals
    }
    for previous, current in pairwise(parent_totals):
        customers, tables, *parent_counts = (
            unpack(by_sweep[current][name])[inverse_order]
            for name in (*COUNT_COLUMNS, "parent_tables")
        )
        parent_probs = sampler.predict(
            parent_counts, (current.customers, current.tables), uniform_prob
        )[shard_bigrams.words]
        dish_counts = shard_bigrams.customers, shard_bigrams.seat(
            sampler, previous, order, by_sweep[previous]
        )
        probs += sampler.predict(
            dish_counts,
            (customers[shard_bigrams.contexts], tables[shard_bigrams.contexts]),
            parent_probs,
        )
    return costs_by_block(shard, probs / sampler.samples)

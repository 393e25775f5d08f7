"""Distributed bigram counts, partitioned for iterative model training and subsequent document scoring.

The data is partitioned in three ways, each with bounded group sizes, so the vocabulary is never broadcast:

- a *block* holds the tokens of consecutive documents;
- a *word shard* (the `home` column) counts its words and assigns their ids;
- a *bigram shard* (the `shard` column) counts its bigrams. A bigram goes to the shard of its rarer word or, if both
  words are common, is partitioned by a hash of the pair. This avoids skew: the bigrams of a word that makes up a
  third of the corpus are spread over all shards.

Only distinct keys are shuffled, as one row of packed lists per source and destination. Responses preserve request
order, so they can omit the keys. Blocks and bigram shards are stored bucketed and are never reshuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orgweave.llm.batches import (
    mix64,
    lengths_to_offsets,
    segment_sums,
    run_starts,
    iter_slices,
    text_bytes,
)
from orgweave.llm.varints import list_offsets, pack, unpack
from orgweave.llm.words import WHITESPACE_SPLIT_TABLE, Words
from orgweave.operators.joins import repartition_by_keys
from orgweave.sources.scratch import stage, stage_bucketed

BLOCK_BYTES = 10 * 1024 * 1024
SHARD_TOKENS = 1_500_000
MIN_SHARDS = 8
# Number of top words per word shard treated as common. Any other word has under 1/16 of its shard's tokens.
COMMON_WORDS = 16
# End-of-document token, also used as the context of the first word. This byte never occurs in valid UTF-8.
BOUNDARY = b"\xff"
# Costs (negative log10 probabilities) are quantised to multiples of this value for the shuffle.
COST_UNIT = 2.0**-17


@dataclass(frozen=True)
class Corpus:
    """Staged token blocks, their word ids and counts, sharded bigram counts, and training set totals."""

    blocks: DataFrame
    numbering: DataFrame
    bigrams: DataFrame
    shards: int
    tokens: int
    words: int


def count(
    docs: DataFrame,
    trained: Column,
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> Corpus:
    """Count the bigrams in the `trained` documents. Bigrams found only in other documents get a count of 0.

    `bigrams` has one row per `shard`, with its `vocabulary` of sorted word ids and, for each bigram, the vocabulary
    indices of its two words (`contexts`, `words`) and its count (`counts`). `places` holds the bigram indices for
    each of the shard's `blocks`.
    """
    texts = docs.select(
        "doc_id",
        F.coalesce(trained, F.lit(False)).alias("trained"),
        text_bytes().alias("text"),
    )
    blocks = texts.mapInArrow(
        lambda batches: map(_tokenise_block, _rebatch(batches, block_bytes)),
        f"doc_ids array<{texts.schema['doc_id'].dataType.simpleString()}>, trained array<boolean>, lengths binary, "
        "tokens binary, spellings binary, frequencies binary, size long",
    )
    sizes, totals = Observation(), Observation()
    blocks = blocks.withColumn("block", F.monotonically_increasing_id()).observe(
        sizes, F.sum("size").alias("size")
    )
    blocks = stage_bucketed(blocks, "block")
    n_shards = max(MIN_SHARDS, -(-(sizes.get["size"] or 0) // shard_tokens))

    word_counts = blocks.select("block", "spellings", "frequencies").mapInArrow(
        lambda batches: (
            _partition_words(n_shards, batch.slice(i, 1))
            for batch in batches
            for i in range(len(batch))
        ),
        "home long, block long, spellings binary, counts binary",
    )
    word_lookup = (
        repartition_by_keys(word_counts, "home")
        .groupBy("home")
        .applyInArrow(
            lambda group: _assign_word_ids(n_shards, group),
            "block long, home long, ids binary, counts binary, new_tokens long, new_words long",
        )
    )
    word_lookup = word_lookup.observe(
        totals, F.sum("new_tokens").alias("tokens"), F.sum("new_words").alias("words")
    )
    word_lookup = stage(word_lookup.drop("new_tokens", "new_words"))

    grouped_blocks = blocks.select(
        "block", "trained", "lengths", "tokens", "spellings"
    ).groupBy("block")
    partial_counts = grouped_blocks.cogroup(
        word_lookup.drop("counts").groupBy("block")
    ).applyInArrow(
        lambda block, lookup: _partition_bigrams(n_shards, block, lookup),
        "shard long, block long, contexts binary, words binary, counts binary",
    )
    bigrams = (
        repartition_by_keys(partial_counts, "shard")
        .groupBy("shard")
        .applyInArrow(
            _merge_bigram_counts,
            "shard long, vocabulary binary, contexts binary, words binary, counts binary, "
            "blocks array<long>, places array<binary>",
        )
    )
    n_tokens, n_words = (totals.get[name] or 0 for name in ("tokens", "words"))
    return Corpus(
        blocks,
        word_lookup,
        stage_bucketed(bigrams, "shard"),
        n_shards,
        n_tokens,
        n_words,
    )


def costs_by_block(shard: pa.Table, probabilities: np.ndarray) -> pa.Table:
    """Convert a shard's bigram probabilities to quantised costs, with one (`block`, `shard`, `costs`) row per block."""
    indices = shard["places"][0].values
    blocks = shard["blocks"][0].values
    costs = np.rint(np.maximum(-np.log10(probabilities), 0) / COST_UNIT).astype(
        np.int64
    )
    packed = pack(costs[unpack(indices, ascending=True)], list_offsets(indices))
    return pa.table(
        {
            "block": blocks,
            "shard": pa.repeat(shard["shard"][0], len(blocks)),
            "costs": packed,
        }
    )


def score_documents(corpus: Corpus, costs: DataFrame) -> DataFrame:
    """Compute each document's bigram score from `costs_by_block` rows, and an add-one smoothed unigram baseline."""
    n_shards = corpus.shards
    smoothed_total = corpus.tokens + corpus.words + 1

    def score_block(block: pa.Table, lookups: pa.Table) -> pa.Table:
        word_lookup = lookups.filter(lookups["home"].is_valid())
        tokens = unpack(block["tokens"])
        offsets = lengths_to_offsets(unpack(block["lengths"]))
        word_ids, counts = _align_to_block_vocabulary(
            n_shards, block, word_lookup, "ids", "counts"
        )
        bigram_indices, contexts, words = _distinct_bigrams(tokens, word_ids)
        log_probs = np.empty(len(words))
        log_probs[
            group_by_destination(_assign_bigram_shards(n_shards, contexts, words))[0]
        ] = -COST_UNIT * unpack(
            lookups.filter(lookups["shard"].is_valid()).sort_by("shard")["costs"]
        )
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "trained": block["trained"][0].values,
                "n_tokens": np.diff(offsets),
                "n_known": segment_sums((counts > 0)[tokens], offsets),
                "base_score": segment_sums(
                    np.log10((counts + 1) / smoothed_total)[tokens], offsets
                ),
                "score": segment_sums(log_probs[bigram_indices], offsets),
            }
        )

    id_type = corpus.blocks.schema["doc_ids"].dataType.elementType.simpleString()
    grouped_lookups = corpus.numbering.unionByName(
        costs, allowMissingColumns=True
    ).groupBy("block")
    return (
        corpus.blocks.drop("frequencies")
        .groupBy("block")
        .cogroup(grouped_lookups)
        .applyInArrow(
            score_block,
            f"doc_id {id_type}, trained boolean, n_tokens long, n_known long, base_score double, score double",
        )
    )


def group_by_destination(
    destinations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order by destination, the distinct destinations, and their group offsets."""
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max())), kind="stable"
    )
    starts = run_starts(destinations[order])
    return order, destinations[order[starts]], np.append(starts, len(order))


def sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    totals = np.zeros(size, np.int64)
    np.add.at(totals, indices, values)
    return totals


def _rebatch(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.Table]:
    pending, pending_bytes = [], 0
    for batch in batches:
        for row_slice in iter_slices(batch["text"], max(block_bytes // 16, 1)):
            pending.append(batch[row_slice])
            pending_bytes += pending[-1].nbytes
            if pending_bytes >= block_bytes:
                yield pa.Table.from_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def _as_single_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _tokenise_block(docs: pa.Table) -> pa.RecordBatch:
    words = Words(
        [text + b" " + BOUNDARY for text in docs["text"].to_pylist()],
        WHITESPACE_SPLIT_TABLE,
    )
    encoded = words.strings().dictionary_encode()
    tokens = encoded.indices.to_numpy()
    train_mask = np.repeat(docs["trained"].to_numpy(), words.counts)
    return pa.record_batch(
        {
            "doc_ids": _as_single_list(docs["doc_id"].combine_chunks()),
            "trained": _as_single_list(docs["trained"].combine_chunks()),
            "lengths": pack(words.counts),
            "tokens": pack(tokens),
            "spellings": [b" ".join(encoded.dictionary.to_pylist())],
            "frequencies": pack(
                np.bincount(tokens[train_mask], minlength=len(encoded.dictionary))
            ),
            "size": [len(tokens)],
        }
    )


def _parse_spellings(rows: pa.Table | pa.RecordBatch) -> Words:
    return Words(rows["spellings"].to_pylist(), WHITESPACE_SPLIT_TABLE)


def _assign_word_shards(n_shards: int, words: Words) -> np.ndarray:
    """Hash-partition words on all their bytes, so long words differing only in the middle (e.g. URLs) spread out."""
    data = np.frombuffer(words.data, np.uint8).astype(np.uint64)
    hash_sums = np.add.reduceat(
        mix64(data[:-1] << 8 | data[1:]),
        np.stack([words.starts, words.ends], axis=1).ravel(),
    )
    return ((hash_sums[::2] + words.hashes()) % n_shards).astype(np.int64)


def _partition_words(n_shards: int, block: pa.RecordBatch) -> pa.RecordBatch:
    words = _parse_spellings(block)
    order, shard_ids, offsets = group_by_destination(
        _assign_word_shards(n_shards, words)
    )
    words_by_shard = pa.ListArray.from_arrays(
        offsets, words.strings().take(order).cast(pa.binary())
    )
    return pa.record_batch(
        {
            "home": shard_ids,
            "block": pa.repeat(block["block"][0], len(shard_ids)),
            "spellings": pc.binary_join(words_by_shard, b" "),
            "counts": pack(unpack(block["frequencies"])[order], offsets),
        }
    )


def _assign_word_ids(n_shards: int, word_counts: pa.Table) -> pa.Table:
    """Assign each word in a shard the id `rank * n_shards + shard`, ranking by descending count."""
    encoded = _parse_spellings(word_counts).strings().dictionary_encode()
    offsets = list_offsets(word_counts["counts"])
    indices = encoded.indices.to_numpy()
    counts = sum_by_index(
        indices, unpack(word_counts["counts"]), len(encoded.dictionary)
    )
    lexical_order = pc.sort_indices(encoded.dictionary).to_numpy()
    word_ids = np.empty(len(counts), np.int64)
    word_ids[lexical_order[np.argsort(-counts[lexical_order], kind="stable")]] = (
        np.arange(len(counts)) * n_shards
    )
    is_first_row = np.arange(len(word_counts)) == 0
    return pa.table(
        {
            "block": word_counts["block"],
            "home": word_counts["home"],
            "ids": pack(word_ids[indices] + word_counts["home"][0].as_py(), offsets),
            "counts": pack(counts[indices], offsets),
            "new_tokens": is_first_row * counts.sum(),
            "new_words": is_first_row * np.count_nonzero(counts),
        }
    )


def _align_to_block_vocabulary(
    n_shards: int, block: pa.Table, lookup: pa.Table, *columns: str
) -> list[np.ndarray]:
    """Unpack the given word lookup columns and reorder them to match the block's vocabulary."""
    order = group_by_destination(
        _assign_word_shards(n_shards, _parse_spellings(block))
    )[0]
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    lookup = lookup.sort_by("home")
    return [unpack(lookup[column])[inverse_order] for column in columns]


def _distinct_bigrams(
    tokens: np.ndarray, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's bigram index, and the context and word ids of the sorted distinct bigrams."""
    vocabulary, indices = np.unique(word_ids, return_inverse=True)
    bigram_indices, contexts, words = _distinct_pairs(
        indices[np.roll(tokens, 1)], indices[tokens]
    )
    return bigram_indices, vocabulary[contexts], vocabulary[words]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, indices = np.unique(left << 32 | right, return_inverse=True)
    return indices, pairs >> 32, pairs & 0xFFFFFFFF


def _assign_bigram_shards(
    n_shards: int, contexts: np.ndarray, words: np.ndarray
) -> np.ndarray:
    shard_keys = np.maximum(contexts, words)
    both_common = np.flatnonzero(shard_keys < COMMON_WORDS * n_shards)
    shard_keys[both_common] = (
        mix64(contexts[both_common] << 32 | words[both_common]) >> 1
    )
    return shard_keys % n_shards


def _partition_bigrams(n_shards: int, block: pa.Table, lookup: pa.Table) -> pa.Table:
    (word_ids,) = _align_to_block_vocabulary(n_shards, block, lookup, "ids")
    bigram_indices, contexts, words = _distinct_bigrams(
        unpack(block["tokens"]), word_ids
    )
    train_mask = np.repeat(block["trained"][0].as_py(), unpack(block["lengths"]))
    order, shard_ids, offsets = group_by_destination(
        _assign_bigram_shards(n_shards, contexts, words)
    )
    return pa.table(
        {
            "shard": shard_ids,
            "block": pa.repeat(block["block"][0], len(shard_ids)),
            "contexts": pack(contexts[order], offsets, ascending=True),
            "words": pack(words[order], offsets),
            "counts": pack(
                np.bincount(bigram_indices[train_mask], minlength=len(words))[order],
                offsets,
            ),
        }
    )


def _merge_bigram_counts(counted: pa.Table) -> pa.Table:
    word_ids = np.concatenate(
        [unpack(counted["contexts"], ascending=True), unpack(counted["words"])]
    )
    word_ids, vocabulary = pd.factorize(word_ids, sort=True, size_hint=1024)
    bigram_indices, contexts, words = _distinct_pairs(*np.split(word_ids, 2))
    return pa.table(
        {
            "shard": counted["shard"][:1],
            "vocabulary": pack(vocabulary, ascending=True),
            "contexts": pack(contexts, ascending=True),
            "words": pack(words),
            "counts": pack(
                sum_by_index(bigram_indices, unpack(counted["counts"]), len(words))
            ),
            "blocks": _as_single_list(counted["block"].combine_chunks()),
            "places": _as_single_list(
                pack(bigram_indices, list_offsets(counted["counts"]), ascending=True)
            ),
        }
    )

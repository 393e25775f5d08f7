"""Benchmark contamination detection using a prefix-filtered set similarity join (Xiao, Wang, Lin and Yu, 2008).

The corpus is scanned once and is not shuffled. A bounded-size Bloom filter selects the *excerpts* of each document
that share shingles with the benchmark. Deduplicated excerpts are then joined with deduplicated benchmark *passages*,
so text repeated across a third of the corpus is verified only once. Neither side is collected or broadcast.
"""

import math
import string
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgweave.llm.batches import annotate, mix64, text_bytes, text_or_empty
from orgweave.llm.words import PUNCTUATION_SPLIT_TABLE, Words, shingle_hashes
from orgweave.operators.joins import skew_join
from orgweave.sources.scratch import stage

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The Bloom filter has 2^14 to 2^22 64-bit cells (32 MB at most). Overfilling it only adds false positives.
FILTER_SIZE_BITS = (14, 22)
BITS_PER_SHINGLE = 4
EXCERPT_STRIDE = 64


class PassageStats(NamedTuple):
    """Passage statistics for one shingle width: maximum word count, minimum required overlap and total shingles."""

    width: int
    longest: int
    least_overlap: int
    shingles: int


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    passage_words: int | None = None,
    shingle_words: int = 5,
    threshold: float = 0.8,
    verbatim: bool = False,
) -> DataFrame:
    """Find the spans of each document that match text in the benchmark (`item_id`, `text`).

    A passage is a whole item or, if `passage_words` is set, each word n-gram of that length. A shorter item is a
    single passage, and a passage shorter than a shingle is a single shingle. A passage-length window of a document
    matches if it contains at least `threshold` of the passage's distinct shingles and, with `verbatim`, equals it
    word for word. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.

    Returns `doc_id`, `n_words`, `spans` (merged [`start`, `end`) word ranges from the first to the last shared
    shingle of each matching window), `n_hit` (the number of words in those spans), the sorted `item_ids`, and the
    maximum `containment`.

    Each input row produces one output row, including duplicates and rows with a null id; other columns are ignored.
    Null or empty text on either side has no words and matches nothing. Texts are never truncated. Item ids are
    deduplicated, and an item with a null id contributes spans but isn't listed. Ties in shingle frequency are
    broken by hash. An empty benchmark produces no matches.
    """
    if (
        not 0 < threshold <= 1
        or shingle_words < 1
        or (passage_words is not None and passage_words < 1)
    ):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and lengths must be positive"
        )
    passages = stage(
        _build_passages(benchmark, passage_words, shingle_words, threshold)
    )
    scanned = stage(_scan_documents(docs, passages))
    locations = scanned.select("placement", F.inline("excerpts")).distinct()
    locations = stage(
        locations.withColumn("excerpt", _digest(F.concat_ws(" ", "width", "words")))
    )
    excerpts = locations.select("excerpt", "width", "words").distinct()

    pairs = _find_candidate_pairs(passages, excerpts)
    pairs = skew_join(
        pairs, excerpts.select("excerpt", F.col("words").alias("found")), "excerpt"
    )
    matches = annotate(
        skew_join(pairs, passages, "passage"),
        [F.col(name) for name in ("found", "words", "width", "overlap")],
        "spans array<struct<start: long, end: long>>, containment double",
        lambda: partial(_verify_candidates, verbatim),
    )
    by_excerpt = _merge_matches(matches.filter(F.size("spans") > 0), "excerpt")
    doc_spans = F.expr(
        "transform(spans, span -> named_struct('start', span.start + start, 'end', span.end + start))"
    )
    by_placement = _merge_matches(
        skew_join(locations, by_excerpt, "excerpt").withColumn("spans", doc_spans),
        "placement",
    )

    candidate_docs = skew_join(
        scanned.filter("placement IS NOT NULL"), by_placement, "placement", "left"
    )
    report = candidate_docs.unionByName(
        scanned.filter("placement IS NULL"), allowMissingColumns=True
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "coalesce(spans, array()) AS spans",
        "coalesce(aggregate(spans, 0L, (total, span) -> total + span.end - span.start), 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(containment, 0) AS containment",
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _word_ngrams(length: Column) -> Column:
    """Return the space-joined n-grams of the given length from the `tokens` column."""
    starts = F.sequence(F.lit(1), F.size("tokens") - length + 1)
    return F.transform(
        starts, lambda start: F.array_join(F.slice("tokens", start, length), " ")
    )


def _build_passages(
    benchmark: DataFrame,
    passage_words: int | None,
    shingle_words: int,
    threshold: float,
) -> DataFrame:
    """Return the distinct passages with their item ids, shingle width and the minimum `overlap` for a match."""
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    items = benchmark.select(
        "item_id", F.regexp_extract_all(lowercased, F.lit(WORD), 0).alias("tokens")
    )
    ngrams = _word_ngrams(F.least(F.size("tokens"), F.lit(passage_words).cast("int")))
    passages = items.filter(F.size("tokens") > 0).select(
        "item_id", F.explode(ngrams).alias("words")
    )
    passages = passages.groupBy("words").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    width = F.least(F.size("tokens"), F.lit(shingle_words))
    # The tolerance stops floating-point error from rounding a product such as 0.8 * 15 up to 13.
    min_overlap = F.ceil(
        F.size(F.array_distinct(_word_ngrams(width))) * (threshold * (1 - 1e-12))
    )
    return passages.withColumn("tokens", F.split("words", " ")).select(
        _digest(F.col("words")).alias("passage"),
        "words",
        "item_ids",
        F.size("tokens").alias("length"),
        width.alias("width"),
        min_overlap.alias("overlap"),
    )


def _scan_documents(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each document's word count, excerpts and `placement`, a digest of the excerpts and their offsets."""
    aggregates = (
        F.max("length"),
        F.min("overlap"),
        F.sum(F.col("length") - F.col("width") + 1),
    )
    stats = [
        PassageStats(*row)
        for row in sorted(passages.groupBy("width").agg(*aggregates).collect())
    ]
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(passages, sum(s.shingles for s in stats))
    )
    scanned = annotate(
        docs.select("doc_id", "text"),
        [text_bytes()],
        "n_words long, excerpts array<struct<width: int, start: long, words: string>>",
        lambda: partial(_extract_excerpts, bloom.value, stats),
    )
    return scanned.drop("text").withColumn(
        "placement", F.when(F.size("excerpts") > 0, _digest(F.to_json("excerpts")))
    )


def _bloom_positions(hashes: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter cell index and bitmask for each shingle hash."""
    hashes = mix64(hashes)
    masks = np.zeros(len(hashes), np.uint64)
    for i in range(BITS_PER_SHINGLE):
        masks |= np.uint64(1) << ((hashes >> (6 * i)) & 63)
    return ((hashes >> 32) & (n_cells - 1)).view(np.int64), masks.view(np.int64)


def _build_bloom_filter(passages: DataFrame, n_shingles: int) -> np.ndarray:
    n_cells = 2 ** int(np.clip(math.ceil(math.log2(n_shingles + 1)), *FILTER_SIZE_BITS))

    def hash_passages(texts: pa.Array, widths: pa.Array) -> list[pa.Array]:
        words = Words(texts.to_pylist(), PUNCTUATION_SPLIT_TABLE)
        hashes = np.split(words.hashes(), words.offsets[1:-1])
        shingles = pa.array(
            [
                shingle_hashes(*passage)
                for passage in zip(hashes, widths.to_pylist(), strict=True)
            ]
        )
        positions = _bloom_positions(shingles.values.to_numpy(), n_cells)
        return [
            pa.ListArray.from_arrays(shingles.offsets, values) for values in positions
        ]

    inputs = [F.col("words").cast("binary"), F.col("width")]
    hashed = annotate(
        passages, inputs, "cell array<long>, bits array<long>", lambda: hash_passages
    )
    cell_masks = (
        hashed.select(F.inline(F.arrays_zip("cell", "bits")))
        .groupBy("cell")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    bloom = np.zeros(n_cells, np.int64)
    bloom[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return bloom


def _extract_excerpts(
    bloom: np.ndarray, reaches: list[PassageStats], texts: pa.Array
) -> tuple[np.ndarray, list[list[tuple]]]:
    """Extract the spans with Bloom filter hits, splitting long spans into chunks that overlap by one window."""
    words = Words(texts.to_pylist(), PUNCTUATION_SPLIT_TABLE)
    hashes = words.hashes()
    doc_indices = words.owners()
    excerpts = [[] for _ in range(len(texts))]
    for width, max_length, min_overlap, _ in reaches:
        cells, masks = _bloom_positions(shingle_hashes(hashes, width), len(bloom))
        hits = np.flatnonzero(bloom[cells] & masks == masks)
        hits = hits[doc_indices[hits] == doc_indices[hits + width - 1]]
        is_boundary = (np.diff(hits) > max_length - width) | (
            np.diff(doc_indices[hits]) > 0
        )
        stride = max(EXCERPT_STRIDE, 2 * max_length)
        for low, high in pairwise(
            [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(hits)]
        ):
            if high - low < min_overlap:
                continue
            span_start = hits[low]
            span_end = hits[high - 1] + width
            doc_index = doc_indices[hits[low]]
            for start in range(
                span_start, max(span_start, span_end - max_length) + 1, stride
            ):
                excerpt_text = words.joined(
                    start, min(start + stride + max_length - 1, span_end)
                )
                excerpts[doc_index].append(
                    (width, start - words.offsets[doc_index], excerpt_text)
                )
    return words.counts, excerpts


def _find_candidate_pairs(passages: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Return the (`passage`, `excerpt`) pairs that could meet the required shingle overlap.

    Both sets are sorted in the same global order, rarest shingle first. If they share `overlap` shingles, the first
    shared shingle is followed by at least `overlap - 1` others in both. This gives a prefix filter on the passage
    side, and length and positional filters on the excerpt side.
    """
    sets = passages.select(
        F.col("passage").alias("owner"), "width", "words", "overlap"
    ).unionByName(
        excerpts.withColumnRenamed("excerpt", "owner"), allowMissingColumns=True
    )
    shingles = F.transform(
        F.array_distinct(_word_ngrams(F.col("width"))),
        lambda shingle: F.xxhash64(shingle),
    )
    sets = sets.withColumn("tokens", F.split("words", " "))
    postings = stage(
        sets.select("owner", "overlap", F.explode(shingles).alias("shingle"))
    )
    # Excerpt rows have a null overlap. A shingle missing from either side sorts first and has no join matches.
    pair_count = F.count("overlap").cast("double") * F.count_if(F.isnull("overlap"))
    frequencies = postings.groupBy("shingle").agg(pair_count.alias("frequency"))
    window = Window.partitionBy("owner", "overlap")
    rank_cols = {
        "size": F.count("*").over(window),
        "rank": F.row_number().over(window.orderBy("frequency", "shingle")),
    }
    ranked = stage(
        skew_join(postings, frequencies, "shingle")
        .withColumns(rank_cols)
        .filter("frequency > 0")
    )

    prefixes = ranked.filter("rank <= size - overlap + 1").selectExpr(
        "shingle", "owner AS passage", "overlap"
    )
    excerpt_shingles = ranked.filter("overlap IS NULL").selectExpr(
        "shingle", "owner AS excerpt", "size", "rank"
    )
    length_filter = F.expr("size >= overlap")
    position_filter = F.expr("size - rank >= overlap - 1")
    pairs = skew_join(excerpt_shingles, prefixes, "shingle").filter(
        length_filter & position_filter
    )
    return pairs.select("passage", "excerpt").distinct()


def _verify_candidates(verbatim: bool, *columns: pa.Array) -> tuple[list, list]:
    spans, max_containments = [], []
    for excerpt, passage, width, min_overlap in zip(
        *(column.to_pylist() for column in columns), strict=True
    ):
        windows = list(
            _matching_windows(
                excerpt.split(" "), passage.split(" "), width, min_overlap, verbatim
            )
        )
        spans.append(sorted({span for span, _ in windows}))
        max_containments.append(
            max((containment for _, containment in windows), default=0.0)
        )
    return spans, max_containments


def _matching_windows(
    excerpt: list[str], passage: list[str], width: int, min_overlap: int, verbatim: bool
) -> Iterator[tuple[tuple[int, int], float]]:
    """Slide a passage-length window over the excerpt and yield the span and containment of each match."""
    passage_shingles = set(zip(*(passage[shift:] for shift in range(width))))
    excerpt_shingles = zip(*(excerpt[shift:] for shift in range(width)))
    shared = [
        (position, shingle)
        for position, shingle in enumerate(excerpt_shingles)
        if shingle in passage_shingles
    ]
    window_counts, left = Counter(), 0
    for position, shingle in shared:
        window_counts[shingle] += 1
        while position + width - shared[left][0] > len(passage):
            evicted = shared[left][1]
            window_counts[evicted] -= 1
            if not window_counts[evicted]:
                del window_counts[evicted]
            left += 1
        start, end = shared[left][0], position + width
        if len(window_counts) >= min_overlap and (
            not verbatim or excerpt[start:end] == passage
        ):
            yield (start, end), len(window_counts) / len(passage_shingles)


def _merge_matches(matches: DataFrame, key: str) -> DataFrame:
    """Aggregate matches to one row per key, collecting item ids and merging adjacent or overlapping spans."""
    aggregated = matches.groupBy(key).agg(
        F.flatten(F.collect_set("spans")).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
        F.max("containment").alias("containment"),
    )
    # With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
    bounds = aggregated.withColumns(
        {"starts": F.sort_array("spans.start"), "ends": F.sort_array("spans.end")}
    )
    merge_sql = """zip_with(
        filter(starts, (place, i) -> coalesce(place > get(ends, i - 1), true)),
        filter(ends, (place, i) -> coalesce(place < get(starts, i + 1), true)),
        (low, high) -> named_struct('start', low, 'end', high))"""
    return bounds.select(
        key, F.expr(merge_sql).alias("spans"), "item_ids", "containment"
    )

"""Find the documents in which every query word is a prefix of some term.

The larger the batch, the more query words each document matches, so documents are not shuffled once per word.
Instead, the postings are shuffled once to collect each document's terms. Candidate join keys are then derived within
each row, and documents that are equivalent for matching are pre-aggregated before the join with the queries.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgweave.operators.joins import (
    repartition_by_range,
    repartition_by_keys,
    skew_join,
    tiled_join,
)
from orgweave.operators.membership import bloom_filter, prefilter_by_keys
from orgweave.operators.text_matching import prefix_join
from orgweave.search.index import FILTER_COLUMNS, SearchIndex, term_frequency
from orgweave.search.requests import areas_for_postal_code
from orgweave.session import run_concurrently
from orgweave.sources.scratch import stage

# Query-document join key: the query's two rarest words in alphabetical order (or its only word twice) and its area.
ANCHOR_KEY = ("first_word", "second_word", "area")
# Documents with equal values in these columns match the same queries, with the same frequency for every word.
ANCHOR_TERMS_KEY = (*ANCHOR_KEY, "terms")

# Each document explodes into many rows within a task. These sizes keep the sort from spilling to disk.
DOCUMENTS_PER_TASK = 250_000
HOLDERS_PER_FILE = 25_000


def prefix_frequency(word: Column) -> Column:
    """Count the entries in a row's `terms` that start with `word`."""
    return F.octet_length("terms") - F.octet_length(
        F.replace("terms", F.concat(F.lit(" "), word), word)
    )


def _find_prefix_matches(words: DataFrame, index: SearchIndex) -> DataFrame:
    """Return documents with a prefix match and their matching `words` and `terms`. Each may include false positives.

    An element of `terms` contains every occurrence of one term, each preceded by a space. Documents are
    range-partitioned by postal code so that each area spans few tasks, which makes partial aggregation effective.
    """
    vocabulary = repartition_by_keys(
        index.vocabulary.holding(words.selectExpr("word AS term")).select("term")
    )
    matching_terms, is_query_word, word_lengths = run_concurrently(
        words.sparkSession,
        lambda: stage(prefix_join(words, vocabulary).select("term")),
        lambda: bloom_filter(words),
        lambda: words.agg(F.sort_array(F.collect_set(F.length("word")))).first()[0],
    )
    document_key = ["postal_code", "siret"]
    postings = prefilter_by_keys(index.postings.holding(matching_terms), matching_terms)
    hits = (
        repartition_by_range(
            postings, document_key, at_least=index.document_count // DOCUMENTS_PER_TASK
        )
        .withColumn(
            "length",
            F.explode(
                F.slice(F.lit(word_lengths).cast("array<int>"), 1, F.length("term"))
            ),
        )
        .filter("length <= length(term)")
        .withColumn("word", F.left("term", "length"))
        .filter(is_query_word("word"))
    )
    # A window sorts the hits once, whereas aggregating into arrays would sort and serialize them twice.
    document_window = Window.partitionBy(*document_key).orderBy("length")
    unbounded_window = document_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    array_elements = {
        "words": F.col("word"),
        "terms": F.repeat(F.concat(F.lit(" "), "term"), term_frequency()),
    }
    array_columns = (
        F.sort_array(F.collect_set(element).over(unbounded_window)).alias(name)
        for name, element in array_elements.items()
    )
    with_arrays = hits.select(
        "siret",
        "doc_length",
        *FILTER_COLUMNS,
        *array_columns,
        F.row_number().over(document_window).alias("turn"),
    )
    return stage(
        with_arrays.filter("turn = 1").drop("turn"), maxRecordsPerFile=HOLDERS_PER_FILE
    )


def _assign_anchors(query_words: DataFrame, documents: DataFrame) -> DataFrame:
    """Add `ANCHOR_KEY` and per-word `doc_counts` to each query, dropping queries with an unmatched word."""
    doc_counts = (
        documents.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    counts = F.sort_array(F.collect_list(F.struct("count", "word"))).alias("counts")
    with_counts = (
        skew_join(query_words, doc_counts, "word").groupBy("words", "area").agg(counts)
    )
    return with_counts.filter("size(counts) = size(array_distinct(words))").selectExpr(
        "words",
        "area",
        "array_min(slice(counts.word, 1, 2)) AS first_word",
        "array_max(slice(counts.word, 1, 2)) AS second_word",
        "map_from_arrays(counts.word, counts.count) AS doc_counts",
    )


def _generate_candidates(
    documents: DataFrame, anchored_queries: DataFrame
) -> DataFrame:
    """Return one row per document and matching `ANCHOR_KEY`, with the relevant `terms`. May include false positives."""
    pair_key = ANCHOR_KEY[:2]
    key_dfs = (
        anchored_queries.select(*pair_key),
        anchored_queries.select(*ANCHOR_KEY),
        anchored_queries.filter("size(doc_counts) > 2").select(*ANCHOR_KEY),
    )
    is_anchor_pair, is_anchor, has_more_words = run_concurrently(
        documents.sparkSession, *(partial(bloom_filter, df) for df in key_dfs)
    )
    candidates = (
        documents.withColumn("first_word", F.explode("words"))
        .withColumn("second_word", F.explode("words"))
        .filter(
            (F.col("first_word") <= F.col("second_word")) & is_anchor_pair(*pair_key)
        )
        .withColumn("area", F.explode(areas_for_postal_code("postal_code")))
        .filter(is_anchor(*ANCHOR_KEY))
    )
    anchor_terms = F.expr(
        "filter(terms, term -> startswith(term, ' ' || first_word) OR startswith(term, ' ' || second_word))"
    )
    terms = F.array_join(
        F.when(has_more_words(*ANCHOR_KEY), F.col("terms")).otherwise(anchor_terms), ""
    )
    return candidates.withColumn("terms", terms).drop("words")


def matches(
    queries: DataFrame,
    index: SearchIndex,
    pre_aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join each distinct (`words`, `area`) query to its matching documents, as reduced by `pre_aggregate`.

    `pre_aggregate` receives documents with `siret`, `doc_length` and `FILTER_COLUMNS`. It may aggregate or filter rows
    within each `ANCHOR_TERMS_KEY` group and must preserve those key columns. Each output row includes `doc_counts`,
    a map from each query word to its document frequency across the whole corpus.
    """
    query_words = stage(
        queries.withColumn("word", F.explode(F.array_distinct("words")))
    )
    documents = _find_prefix_matches(query_words.select("word").distinct(), index)
    anchored_queries = stage(_assign_anchors(query_words, documents))
    pairs = tiled_join(
        stage(pre_aggregate(_generate_candidates(documents, anchored_queries))),
        anchored_queries,
        ANCHOR_KEY,
    )
    return pairs.filter(
        "size(doc_counts) <= 2 OR forall(words, word -> contains(terms, ' ' || word))"
    )

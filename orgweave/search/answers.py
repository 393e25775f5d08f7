"""Run name searches in batches. Duplicate queries are evaluated only once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgweave.functions.identifiers import dept_of
from orgweave.functions.text import is_blank
from orgweave.operators.joins import skew_join
from orgweave.operators.membership import prefilter_by_keys
from orgweave.operators.ranking import top_per_key
from orgweave.operators.text_matching import substring_join
from orgweave.registry.lookups import INVALID_FORMAT
from orgweave.search.index import SearchIndex
from orgweave.search.matching import ANCHOR_TERMS_KEY, prefix_frequency, matches
from orgweave.search.requests import (
    LITERAL_MARKER_PATTERN,
    NATIONWIDE_AREA,
    areas_for_postal_code,
    get_requested_departments,
    get_literal_requests,
    plain,
)
from orgweave.session import run_concurrently
from orgweave.sources.scratch import stage

MAX_HITS = 10
RESULT_COLUMNS = ["siret", "name", "city", "is_association"]

# BM25 parameters: term-frequency saturation, document length normalization and IDF floor.
K1, B, MIN_IDF = 1.2, 0.75, 1e-6


def _bm25_score(index: SearchIndex) -> Column:
    length_norm = K1 * (
        1 - B + B * F.try_divide("doc_length", F.lit(index.mean_length))
    )

    def add_word_score(score: Column, word: Column) -> Column:
        doc_freq = F.col("doc_counts")[word]
        term_freq = prefix_frequency(word)
        idf = F.greatest(
            F.ln((index.document_count - doc_freq + 0.5) / (doc_freq + 0.5)),
            F.lit(MIN_IDF),
        )
        return score + idf * (K1 + 1) * term_freq / (term_freq + length_norm)

    return F.aggregate("words", F.lit(0.0), add_word_score)


def ranked(
    requests: DataFrame, index: SearchIndex, max_hits: int = MAX_HITS
) -> DataFrame:
    """Return the top documents for each plain request, ranked by BM25 over prefix matches."""

    def prune_tied_documents(documents: DataFrame) -> DataFrame:
        """Keep the first `max_hits` by siret among documents with equal anchor, terms and length, as their scores tie."""
        projected = documents.select(
            *ANCHOR_TERMS_KEY,
            "doc_length",
            "siret",
            dept_of("postal_code").alias("dept")
        )
        return top_per_key(
            projected, [*ANCHOR_TERMS_KEY, "doc_length"], ["siret"], max_hits, "turn"
        ).drop("turn")

    query_key = ["words", "area"]
    plain_requests = plain(requests).filter("area IS NOT NULL")
    matched = matches(
        plain_requests.select(*query_key).distinct(), index, prune_tied_documents
    )
    scored = matched.select(
        *query_key, "siret", "dept", _bm25_score(index).alias("score")
    )
    # Compare scores at nine decimal places so that floating-point error doesn't break ties.
    top_hits = stage(
        top_per_key(
            scored,
            query_key,
            [F.rint(F.col("score") * 1e9).desc(), "siret"],
            max_hits,
            "hit_rank",
        )
    )
    results = skew_join(
        top_hits,
        prefilter_by_keys(
            index.documents.holding(top_hits).select(*RESULT_COLUMNS),
            top_hits.select("siret"),
        ),
        "siret",
    )
    return skew_join(plain_requests, results, query_key).select(
        "request_id", "hit_rank", *RESULT_COLUMNS, "score"
    )


def substring(
    requests: DataFrame, documents: DataFrame, max_hits: int = MAX_HITS
) -> DataFrame:
    """For each literal request, return the first documents by siret whose name or trade name contains its text."""
    query_key = ["needle", "area"]
    literal_requests = stage(get_literal_requests(requests).filter("area IS NOT NULL"))
    texts = documents.select(
        *RESULT_COLUMNS,
        "postal_code",
        F.explode(F.array_distinct(F.array("name", "enseigne"))).alias("text")
    )
    matched = substring_join(
        literal_requests, texts, LITERAL_MARKER_PATTERN
    ).withColumn("area", F.explode(areas_for_postal_code("postal_code")))
    area_matches = prefilter_by_keys(
        matched.select(*query_key, *RESULT_COLUMNS), literal_requests.select(*query_key)
    )
    # A document matches once per occurrence; dense_rank gives these duplicates the same rank.
    top_hits = top_per_key(
        area_matches, query_key, ["siret"], max_hits, "hit_rank", F.dense_rank
    ).distinct()
    return skew_join(literal_requests, top_hits, query_key).select(
        "request_id", "hit_rank", *RESULT_COLUMNS
    )


def _find_hits(requests: DataFrame, index: SearchIndex) -> DataFrame:
    ranked_hits, substring_hits = run_concurrently(
        requests.sparkSession,
        lambda: ranked(requests, index),
        lambda: stage(
            substring(
                requests,
                index.documents.holding(
                    get_requested_departments(get_literal_requests(requests))
                ),
            )
        ),
    )
    return ranked_hits.drop("score").unionByName(substring_hits)


def _aggregate_hits(hits: DataFrame) -> DataFrame:
    """Collect each request's top hits into a `results` array ordered by rank."""
    result = F.struct(
        "siret", "name", F.col("city").alias("address_city"), "is_association"
    ).alias("result")
    sorted_hits = F.sort_array(F.collect_list(F.struct("hit_rank", result)))
    return hits.groupBy("request_id").agg(sorted_hits["result"].alias("results"))


def search_box(
    routed_requests: DataFrame, records: DataFrame, index: SearchIndex
) -> DataFrame:
    """Add `results` to each routed request: the site for a siret, search hits for text, or empty if invalid."""
    text_requests = routed_requests.filter("route = 'text'").selectExpr(
        "request_id",
        "query AS argument",
        "dept_filter AS dept",
        "string(NULL) AS postal_code",
    )
    siret_requests = routed_requests.filter("route = 'siret'").selectExpr(
        "request_id", "1 AS hit_rank", "query AS siret"
    )
    hits = _find_hits(text_requests, index).unionByName(
        skew_join(siret_requests, records.select(*RESULT_COLUMNS), "siret")
    )
    return routed_requests.join(_aggregate_hits(hits), "request_id", "left").withColumn(
        "results", F.coalesce("results", F.array())
    )


def build_responses(requests: DataFrame, index: SearchIndex) -> DataFrame:
    """Build the response for each request: an error if the query is blank, otherwise its ranked or substring hits."""
    is_blank_query = is_blank("argument")
    results = F.when(~is_blank_query, F.coalesce("results", F.array()))
    return requests.join(
        _aggregate_hits(_find_hits(requests, index)), "request_id", "left"
    ).select(
        "request_id",
        F.when(is_blank_query, 400).otherwise(200).alias("http_status"),
        F.when(is_blank_query, INVALID_FORMAT).alias("error"),
        F.col("argument").alias("query"),
        F.col("dept").alias("filter_dept"),
        F.array_size(results).alias("result_count"),
        results.alias("results"),
    )


def count_matches(requests: DataFrame, index: SearchIndex) -> DataFrame:
    """Count the documents that match each plain request, before and after applying its filters."""

    def count_documents(documents: DataFrame) -> DataFrame:
        aggregations = F.count("*").alias("matches"), F.count_if(
            "is_association"
        ).alias("associations")
        return documents.groupBy(*ANCHOR_TERMS_KEY).agg(*aggregations)

    plain_requests = plain(requests).withColumns(
        {"word_count": F.size("words"), "words": F.array_distinct("words")}
    )
    queries = (
        plain_requests.select(
            "words", F.explode(F.array(F.lit(NATIONWIDE_AREA), "area")).alias("area")
        )
        .dropna()
        .distinct()
    )
    area_counts = stage(
        matches(queries, index, count_documents)
        .groupBy("words", "area")
        .agg(
            F.sum("matches").alias("filtered_matches"),
            F.sum("associations").alias("association_matches"),
        )
    )
    nationwide_counts = area_counts.filter(F.col("area") == NATIONWIDE_AREA).selectExpr(
        "words", "filtered_matches AS all_matches"
    )
    with_counts = skew_join(
        skew_join(plain_requests, nationwide_counts, "words", "left"),
        area_counts,
        ["words", "area"],
        "left",
    )
    count_columns = ["all_matches", "filtered_matches", "association_matches"]
    return with_counts.select("request_id", "word_count", *count_columns).fillna(
        0, count_columns
    )

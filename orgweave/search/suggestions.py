"""Autocomplete and spelling suggestions based on the index vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.operators.edit_distance import edit_distance_join
from orgweave.operators.joins import skew_join
from orgweave.operators.ranking import first_per_key, top_per_key
from orgweave.operators.text_matching import prefix_join, explode_prefixes
from orgweave.search.requests import plain
from orgweave.sources.scratch import stage


def build_autocomplete(
    vocabulary: DataFrame,
    min_length: int = 2,
    max_length: int = 5,
    max_suggestions: int = 10,
) -> DataFrame:
    """Return the most frequent terms for each prefix of `min_length` to `max_length` characters."""
    prefixes = explode_prefixes(vocabulary, "term", "prefix", min_length, max_length)
    top_terms = top_per_key(
        prefixes,
        ["prefix"],
        [F.desc("doc_count"), "term"],
        max_suggestions,
        "suggestion_rank",
    )
    return top_terms.select("prefix", "suggestion_rank", "term", "doc_count")


def suggest_spellings(
    requests: DataFrame, vocabulary: DataFrame, max_edits: int = 2, min_length: int = 4
) -> DataFrame:
    """Suggest the closest term for each query word with no prefix match, breaking ties by highest document frequency."""
    vocabulary = stage(vocabulary)
    words = (
        plain(requests)
        .select(F.explode(F.array_distinct("words")).alias("word"))
        .filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("request_count"))
    )
    matched_words = (
        prefix_join(words.select("word"), vocabulary).select("word").distinct()
    )
    unmatched_words = stage(words.join(matched_words, "word", "left_anti"))
    candidates = edit_distance_join(
        unmatched_words.selectExpr("word AS text"),
        vocabulary.selectExpr("term AS text"),
        lambda _: F.lit(max_edits),
    ).withColumnsRenamed({"left_text": "word", "right_text": "term"})
    best_matches = first_per_key(
        skew_join(candidates, vocabulary, "term"),
        ["word"],
        ["distance", F.desc("doc_count"), "term"],
    )
    suggestions = unmatched_words.join(best_matches, "word", "left")
    return suggestions.selectExpr(
        "word", "request_count", "term AS suggestion", "distance"
    )

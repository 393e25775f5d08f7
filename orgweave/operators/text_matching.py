"""Prefix and substring matching of many patterns against many texts, implemented as equi-joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.operators.joins import skew_join
from orgweave.operators.membership import prefilter_by_keys

# Maximum prefix lengths used as join keys; the remaining characters are compared after the join.
PREFIX_KEY_LENGTH = 16
HEAD_LENGTH = 4


def explode_prefixes(
    df: DataFrame, text_col: str, prefix_col: str, min_length: int, max_length: int
) -> DataFrame:
    """Explode `text_col` into `prefix_col`, with one row per prefix of `min_length` to `max_length` characters."""
    lengths = F.explode(
        F.sequence(F.lit(min_length), F.least(F.length(text_col), F.lit(max_length)))
    )
    exploded_df = df.filter(F.length(text_col) >= min_length).withColumn(
        "_length", lengths
    )
    return exploded_df.withColumn(prefix_col, F.left(text_col, "_length")).drop(
        "_length"
    )


def prefix_join(words: DataFrame, terms: DataFrame) -> DataFrame:
    """Join `words` to `terms` where `word` is a prefix of `term`."""
    keyed_terms = explode_prefixes(terms, "term", "_start", 1, PREFIX_KEY_LENGTH)
    keyed_words = words.withColumn("_start", F.substring("word", 1, PREFIX_KEY_LENGTH))
    candidate_terms = prefilter_by_keys(keyed_terms, keyed_words.select("_start"))
    return (
        skew_join(candidate_terms, keyed_words, "_start")
        .filter("startswith(term, word)")
        .drop("_start")
    )


def substring_join(
    needles: DataFrame, texts: DataFrame, anchor: str = "."
) -> DataFrame:
    """Return each row of `texts` once per occurrence of a distinct `needle` in its `text`.

    Every needle must contain a match of the `anchor` regex; anchors that are rare in the texts make the join
    cheaper. At each anchor match in a text, the next few characters are used as a join key to find the offsets and
    lengths of candidate substrings. These are extracted and joined to the needles, so the work per text is bounded
    by its length, regardless of the number of needles.
    """
    suffix_pattern = F.lit(f"(?s)(?=((?:{anchor}).*)).")
    missing_anchor_error = F.raise_error(
        F.concat(F.lit("needle without an anchor: "), "needle")
    )
    first_suffix = F.coalesce(
        F.get(F.regexp_extract_all("needle", suffix_pattern, 1), 0),
        missing_anchor_error,
    )
    needle_spans = needles.withColumn("_tail", first_suffix).selectExpr(
        "needle",
        f"left(_tail, {HEAD_LENGTH}) AS _head",
        "length(needle) - length(_tail) AS _before",
        "length(_tail) AS _after",
    )
    text_suffixes = texts.withColumn(
        "_tail", F.explode(F.regexp_extract_all("text", suffix_pattern, 1))
    )
    with_offsets = text_suffixes.withColumn(
        "_offset", F.expr("length(text) - length(_tail)")
    )
    prefixes = explode_prefixes(with_offsets, "_tail", "_head", 1, HEAD_LENGTH).drop(
        "_tail"
    )
    candidates = (
        skew_join(
            prefilter_by_keys(prefixes, needle_spans.select("_head")),
            needle_spans.drop("needle").distinct(),
            "_head",
        )
        .filter("_before <= _offset AND _offset + _after <= length(text)")
        .selectExpr(
            *texts.columns,
            "_before",
            "substr(text, _offset - _before + 1, _before + _after) AS needle",
        )
    )
    needle_keys = needle_spans.select("needle", "_before").distinct()
    matches = skew_join(
        prefilter_by_keys(candidates, needle_keys),
        needle_keys,
        needle_keys.columns,
        "left_semi",
    )
    return matches.drop("_before")

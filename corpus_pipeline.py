"""Training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage consumes the previous stage's output. All stages but the last only filter rows and preserve the input
columns, regardless of their names. Empty input produces empty output, and texts are never truncated.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.llm import decontamination, jobs, language_id, pieces, quality, simhash
from orgweave.operators.joins import skew_join
from orgweave.sources.scratch import freeing_shuffles, stage

# The top language must be more probable than all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def _filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on an operator's output columns, nesting the input columns in a struct to avoid name collisions."""
    return (
        operator(docs.select("text", F.struct("*").alias("row")))
        .filter(condition)
        .select("row.*")
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the quality classifier, are null or have no words. Duplicates and null ids may remain."""
    model = quality.fit(docs)
    return _filter_by_operator(
        docs, lambda texts: quality.classify(texts, model), F.col("accepted")
    )


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have an unknown or ambiguous language (e.g. a tie).

    The model is trained on documents with a `lang` label and applied to all documents. If none is labelled, every
    text containing a letter is kept. Duplicates and null ids may remain.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_identified = F.col("lang_known") & (F.col("lang_score") > MIN_LANGUAGE_SCORE)
    return _filter_by_operator(
        docs, lambda texts: language_id.identify_language(texts, model), is_identified
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group (smallest id, nulls last). Null and empty texts form a single group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Each row is checked on its own text, even if its id is null or duplicated. Null and empty texts are kept.
    """
    row_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    texts = docs.select(row_key.alias("doc_id"), "text")
    benchmark = jobs.read(spark, sf_dir, "benchmark")
    overlaps = decontamination.find_contamination(
        texts, benchmark, jobs.CONTAMINATION_WORDS, verbatim=True
    )
    contaminated_keys = stage(overlaps.filter("n_hit > 0").select("doc_id").distinct())
    keyed_docs = docs.select(row_key.alias("doc_id"), F.struct("*").alias("row"))
    return skew_join(keyed_docs, contaminated_keys, "doc_id", "left_anti").select(
        "row.*"
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with token `ids`, their byte `offsets` and `n_tokens` (0 for null or empty text).

    `round_trip` indicates whether the ids decode to the exact original text. Existing columns with these four names
    are overwritten. Duplicates and null ids are kept.
    """
    return (
        pieces.encode_checked(docs)
        .withColumn("n_tokens", F.size("ids").cast("long"))
        .drop("text")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = jobs.read(spark, sf_dir)
    with freeing_shuffles(spark):
        for _, stage_fn in STAGES:
            docs = stage(stage_fn(spark, docs, sf_dir))
    return docs

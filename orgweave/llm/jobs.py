"""Jobs that run each operator on the full tables in a data directory and report one row per document or vector."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.llm import (
    decontamination,
    embeddings,
    language_id,
    language_model,
    licenses,
    pieces,
    quality,
    sharding,
    simhash,
)
from orgweave.llm.license_templates import MENTIONS
from orgweave.sources.snapshots import get_table_path

# A document is contaminated if it contains this many consecutive words of a benchmark item verbatim.
CONTAMINATION_WORDS = 10
NUM_SHARDS = 40


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the given deterministic fold. Documents with a null id are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _list_digest(column: Column) -> Column:
    return F.sha2(F.array_join(column, ","), 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    contamination = decontamination.find_contamination(
        read(spark, data_dir),
        read(spark, data_dir, "benchmark"),
        CONTAMINATION_WORDS,
        verbatim=True,
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being high quality, learned without labels, and whether it is kept."""
    docs = read(spark, data_dir)
    return quality.classify(docs, quality.fit(docs)).selectExpr(
        "doc_id", "quality_score AS score", "accepted AS kept"
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return pieces.decode(pieces.encode(read(spark, data_dir))).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _list_digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.element_at("offsets", -1) - F.element_at("offsets", 1)).alias(
            "covered_bytes"
        ),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches at cosine similarity >= 0.95, its connected component, and whether it is kept."""
    return embeddings.near_duplicates(read(spark, data_dir, "embeddings"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document mentions or quotes. `score` is the fraction of its words that are licence text.

    The base columns cover only name-only mentions of the four best-known licence families.
    """
    mentions = F.filter("matches", lambda match: match["label"].isin(*MENTIONS))

    def format_labels(matches_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.col(matches_col)["label"])), ","
        )

    return (
        licenses.scan_licenses(read(spark, data_dir))
        .withColumn("mentions", mentions)
        .select(
            "doc_id",
            "n_words",
            F.size("mentions").cast("long").alias("n_base"),
            F.array_min("mentions.start").alias("first_word"),
            F.array_max("mentions.start").alias("last_word"),
            format_labels("mentions").alias("base_labels"),
            format_labels("matches").alias("labels"),
            F.col("coverage").alias("score"),
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability and perplexity under a model trained on 6/7 of the corpus."""
    scored = language_model.score(read(spark, data_dir), trained=~in_fold(2, 7))
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), *metric_cols)


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by byte size, co-locating identical texts."""
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    assignments = sharding.assign_shards(
        read(spark, data_dir).select("doc_id", "text", checksum), NUM_SHARDS
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language, its probability and `lang_known`, training on 4/5 of the corpus."""
    docs = read(spark, data_dir)
    held_out = in_fold(0, 5)
    predictions = language_id.identify_language(
        docs, language_id.fit(docs.filter(~held_out))
    )
    prediction_cols = "lang_pred", F.col("lang_score").alias("score"), "lang_known"
    return predictions.select("doc_id", held_out.alias("held_out"), *prediction_cols)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash of three-word shingles and its connected component at Hamming distance <= 2."""
    components = simhash.near_duplicates(read(spark, data_dir))
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )

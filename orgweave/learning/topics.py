"""Topic modelling of association purposes, using latent Dirichlet allocation (LDA) on hashed word features."""

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.functions.text import terms
from orgweave.operators.joins import repartition_by_keys, skew_join
from orgweave.operators.ranking import top_per_key
from orgweave.sources.scratch import stage, stage_with_count

# Feature hashing bounds the model size without dropping any words.
NUM_FEATURES = 16_384
WORDS_PER_TOPIC = 6


def assign_purpose_topics(
    associations: DataFrame,
    topics: int = 12,
    max_iter: int = 12,
    seed: int = 0,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Assign each association its dominant `topic`, along with that topic's `topic_words` and `weight`.

    Expects cleaned associations that include the `objet` column. Uses the distinct words across all purposes of
    each id, down-weighting common words. The topic is null only for associations with no words.
    """
    purpose_words = associations.filter("id_rna IS NOT NULL").select(
        "id_rna", F.explode_outer(terms("objet")).alias("word")
    )
    word_sets = purpose_words.groupBy("id_rna").agg(
        F.sort_array(F.collect_set("word")).alias("words")
    )
    purposes, doc_count = stage_with_count(
        repartition_by_keys(word_sets, "id_rna"), F.count_if(F.size("words") > 0)
    )
    mixtures = purposes.withColumn("mixture", F.array(F.lit(0.0)))
    if doc_count:
        featurized = _add_idf_features(purposes, doc_count, num_features)
        model = LDA(
            k=topics,
            maxIter=max_iter,
            seed=seed,
            subsamplingRate=1.0,
            learningOffset=1.0,
        ).fit(featurized)
        mixtures = model.transform(featurized).withColumn(
            "mixture", vector_to_array(F.col("topicDistribution"))
        )
    # A purpose with no words has an all-zero topic mixture.
    weight = F.nullif(F.array_max("mixture"), F.lit(0.0))
    topic = F.array_position("mixture", weight).cast("int") - 1
    assignments = stage(
        mixtures.select("id_rna", "words", topic.alias("topic"), weight.alias("weight"))
    )
    with_topic_words = skew_join(
        assignments, stage(_describe_topics(assignments)), "topic", "left"
    )
    return with_topic_words.select("id_rna", "topic", "topic_words", "weight")


def _add_idf_features(
    purposes: DataFrame, doc_count: int, num_features: int
) -> DataFrame:
    """Add a `features` vector of hashed words weighted by squared IDF, smoothed so that no weight is zero."""
    hashed = HashingTF(
        inputCol="words", outputCol="held", numFeatures=num_features, binary=True
    ).transform(purposes)
    doc_freqs = hashed.select(Summarizer.sum(F.col("held"))).first()[0].toArray()
    weights = np.log((doc_count + 1) / (doc_freqs + 0.5)) ** 2
    return ElementwiseProduct(
        scalingVec=weights.tolist(), inputCol="held", outputCol="features"
    ).transform(hashed)


def _describe_topics(assignments: DataFrame) -> DataFrame:
    """Return each topic's top words, favouring those that are frequent in the topic and rare in others."""
    word_counts = (
        assignments.select("topic", F.explode("words").alias("word"))
        .groupBy("word", "topic")
        .count()
    )
    totals = word_counts.groupBy("word").agg(F.sum("count").alias("total"))
    relevance_desc = F.expr("count * pow(count / total, 2)").desc()
    top_words = top_per_key(
        word_counts.join(totals, "word"),
        ["topic"],
        [relevance_desc, "word"],
        WORDS_PER_TOPIC,
        "rank",
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return top_words.groupBy("topic").agg(
        F.array_join(ranked_words, " ").alias("topic_words")
    )

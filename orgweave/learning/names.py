"""Classifiers that use a site's name to predict its activity division and whether it is an association."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.functions.text import terms
from orgweave.learning.logistic import learn_probability
from orgweave.sources.scratch import stage_with_count

# Columns that these models read from the deduplicated records.
RECORD_COLUMNS = ("siret", "name", "enseigne", "naf", "is_association")

# Feature hashing bounds the model size without dropping any tokens.
NUM_FEATURES = 16_384
# Total smoothing pseudocount per division. Add-one smoothing would overwhelm the counts of small divisions.
SMOOTHING_TOKENS = 500


def _is_holdout() -> Column:
    """Flag a 20% holdout set by the last siren digit, so that a legal unit's sites never leak across the split."""
    return F.substring("siret", 9, 1).isin("0", "1").alias("held_out")


def _name_tokens(*extra_cols: Column) -> Column:
    # The constant token ensures that unnamed sites still have at least one feature.
    extra_tokens = F.array_compact(F.array(F.lit("any site"), *extra_cols))
    return F.concat(
        F.array_union(terms("name"), terms("enseigne")), extra_tokens
    ).alias("tokens")


def _hash_features(df: DataFrame, num_features: int) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features
    ).transform(df)


def predict_activity_divisions(
    records: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Predict each site's activity division from its name and trade name (`enseigne`) using naive Bayes."""
    labelled = records.select(
        "siret",
        F.substring("naf", 1, 2).alias("division"),
        _is_holdout(),
        _name_tokens(),
    )
    is_training = F.expr("division IS NOT NULL AND NOT held_out")
    df, training_count = stage_with_count(labelled, F.count_if(is_training))
    prediction = F.lit(None).cast("string")
    confidence = F.lit(None).cast("double")
    if training_count:
        label_indexer = StringIndexer(inputCol="division", outputCol="label").fit(
            df.filter(is_training)
        )
        classifier = NaiveBayes(
            probabilityCol="odds", smoothing=SMOOTHING_TOKENS / num_features
        )
        df = _hash_features(df, num_features)
        df = classifier.fit(label_indexer.transform(df.filter(is_training))).transform(
            df
        )
        prediction = F.lit(list(label_indexer.labels))[F.col("prediction").cast("int")]
        confidence = F.array_max(vector_to_array(F.col("odds")))
    return df.select(
        "siret",
        "division",
        "held_out",
        prediction.alias("predicted_division"),
        confidence.alias("probability"),
    )


def predict_association_scores(
    records: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Predict the probability that each site is an association from its name, trade name and activity code."""
    tokens = _name_tokens(F.concat(F.lit("naf "), "naf"))
    labelled = records.select("siret", "is_association", _is_holdout(), tokens)
    df, training_count = stage_with_count(labelled, F.count_if(~F.col("held_out")))
    df = _hash_features(df, num_features)
    training_set = df.filter("NOT held_out").withColumn(
        "label", F.col("is_association").cast("double")
    )
    probability = learn_probability(training_set, penalty=1 / max(training_count, 1))
    return df.select(
        "siret", "is_association", "held_out", probability.alias("probability")
    )

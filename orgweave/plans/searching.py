"""Search jobs: results for logged name searches, and search box suggestions."""

from pyspark.sql import DataFrame, SparkSession

from orgweave.plans import load
from orgweave.plans.inputs import Inputs
from orgweave.registry import lookups
from orgweave.search import answers, suggestions
from orgweave.sources import scratch
from orgweave.warehouse import Warehouse


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant sites for each plain search, using prefix matching and its area filters."""
    inputs = Inputs(spark, data_dir)
    return answers.ranked(inputs.requests("search"), inputs.search_index())


def search_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten literal substring matches for each search containing punctuation or an operator keyword."""
    inputs = Inputs(spark, data_dir)
    return answers.substring(inputs.requests("search"), inputs.corpus())


def search_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the nested response for each search from the search tables, publishing them first if missing."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.built
    if not warehouse.has_search():
        warehouse = Warehouse(spark, output_dir)
        load.publish_search_tables(warehouse, inputs.registries())
    return answers.build_responses(inputs.requests("search"), warehouse.search_index())


def search_box_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results for each search box query: the matching site for an id, or search hits for text."""
    inputs = Inputs(spark, data_dir)
    routed_requests = scratch.stage(
        lookups.route_requests(inputs.requests("search_box"))
    )
    records = inputs.records(
        answers.RESULT_COLUMNS, needed=routed_requests.selectExpr("query AS siret")
    )
    return answers.search_box(routed_requests, records, inputs.search_index())


def search_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each plain search's matches before and after filtering, to find overly broad and zero-result queries."""
    inputs = Inputs(spark, data_dir)
    return answers.count_matches(inputs.requests("search"), inputs.search_index())


def search_autocomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build autocomplete suggestions: the ten most frequent name terms per prefix of two to five characters."""
    return suggestions.build_autocomplete(Inputs(spark, data_dir).vocabulary())


def search_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a spelling correction for each query term with no match in the index."""
    inputs = Inputs(spark, data_dir)
    return suggestions.suggest_spellings(inputs.requests("search"), inputs.vocabulary())

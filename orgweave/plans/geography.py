"""Geocoding and spatial analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from orgweave.plans.inputs import Inputs
from orgweave.registry import geocoding, lookups, maps


def geocode_harmonised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missed address matches by normalizing accents, punctuation, padded numbers and suffix spellings."""
    inputs = Inputs(spark, data_dir)
    records = inputs.records(geocoding.RECORD_COLUMNS)
    return geocoding.geocode_normalized(records, inputs.addresses())


def geocode_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each site by address, falling back to the nearest house number, then street, then postal code."""
    inputs = Inputs(spark, data_dir)
    records = inputs.records(geocoding.RECORD_COLUMNS)
    return geocoding.with_fallback(records, inputs.addresses())


def geocode_fuzzy_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each misspelled street to the most similar reference street in the same postal code."""
    inputs = Inputs(spark, data_dir)
    return geocoding.fuzzy_match_streets(inputs.sites(), inputs.addresses())


def geocode_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each association by its own address, falling back to a linked site's coordinates."""
    return geocoding.association_points(Inputs(spark, data_dir).registries())


def geocode_miss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the address match rate by department and failure reason."""
    inputs = Inputs(spark, data_dir)
    return geocoding.count_unmatched_reasons(inputs.sites(), inputs.addresses())


def repair_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest replacements for missing or unknown site postal codes, based on municipality code and street."""
    inputs = Inputs(spark, data_dir)
    return geocoding.repaired_postal_codes(
        inputs.records(geocoding.REPAIR_COLUMNS), inputs.addresses()
    )


def nearest_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest open sites within 1 km of each site that users looked up."""
    inputs = Inputs(spark, data_dir)
    requested_sirets = lookups.get_requested_sirets(inputs.requests("siret"))
    return maps.find_nearest_open_sites(
        inputs.records(maps.RECORD_COLUMNS), requested_sirets
    )


def map_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geocoded sites per map tile at every zoom level from country to street."""
    return maps.count_sites_per_tile(
        Inputs(spark, data_dir).records(maps.RECORD_COLUMNS)
    )


def activity_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster open sites by coordinates into contiguous business districts, which may span postal codes."""
    return maps.activity_zones(Inputs(spark, data_dir).records(maps.RECORD_COLUMNS))

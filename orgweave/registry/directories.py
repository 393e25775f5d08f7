"""Build site listings by association, by related site and by postal code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.functions.text import fold
from orgweave.operators.joins import skew_join
from orgweave.operators.ranking import first_per_key, add_row_numbers
from orgweave.registry import unified

# Association record columns, in tie-breaking order for rows with the same publication date.
CLEAN_DETAIL_COLUMNS = (
    "titre_clean",
    "declared_siret",
    "adrs_codepostal",
    "adrs_libcommune",
    "ban_key",
    "nature",
)
RAW_DETAIL_COLUMNS = ("id_ex", "titre_court", "objet", "groupement")

LINKED_SITE_COLUMNS = ("siret", "name", "postal_code", "status")
RELATED_SITE_COLUMNS = (
    "siret",
    "name",
    "postal_code",
    "city",
    "status",
    "etablissementsiege",
)
DIRECTORY_COLUMNS = ("siret", "name", "enseigne", "city", "is_association", "status")


def association_records(
    associations: DataFrame, links: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return each association's most recently published row, intact, with an array of its linked `sites`."""
    details = [*CLEAN_DETAIL_COLUMNS, *RAW_DETAIL_COLUMNS]
    rows = associations.filter("id_rna IS NOT NULL").withColumnRenamed(
        "siret", "declared_siret"
    )
    latest = first_per_key(
        rows,
        ["id_rna"],
        [F.desc_nulls_last("date_publi"), *map(F.asc_nulls_last, details)],
    )
    site_struct = F.struct("siret", "match_method", *LINKED_SITE_COLUMNS[1:])
    sites_by_association = (
        skew_join(links, sites, "siret")
        .groupBy("id_rna")
        .agg(
            F.count("*").alias("site_count"),
            F.count_if(F.col("status") == "open").alias("open_sites"),
            F.sort_array(F.collect_list(site_struct)).alias("sites"),
        )
    )
    counts = (F.zeroifnull(name).alias(name) for name in ("site_count", "open_sites"))
    return latest.join(sites_by_association, "id_rna", "left").select(
        "id_rna",
        "date_publi",
        *details,
        *counts,
        F.coalesce("sites", F.array()).alias("sites")
    )


def with_site_details(members: DataFrame, unified_rows: DataFrame) -> DataFrame:
    """Enrich each member row (`key_kind`, `key_value`, `siret`) with the main columns of its site record."""
    sites = unified.deduplicate_by_siret(unified_rows, RELATED_SITE_COLUMNS)
    return skew_join(members, sites, "siret").select(
        "key_kind", "key_value", *RELATED_SITE_COLUMNS
    )


def rank_alphabetically(documents: DataFrame) -> DataFrame:
    """Rank documents within each postal code by name (case- and accent-insensitive), then by siret."""
    normalised = documents.withColumn("folded_name", fold("name"))
    ranked = add_row_numbers(
        normalised, "postal_code", ["folded_name", "siret"], "list_position"
    )
    return ranked.select("postal_code", "list_position", *DIRECTORY_COLUMNS)

"""Cluster related ids with connected components: duplicate associations, and legal units that ran the same shop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.functions.identifiers import PLACEHOLDER_SIRET, has_postal_code
from orgweave.functions.text import fold, or_null, strip
from orgweave.operators.components import connected_components
from orgweave.registry.cleaning import has_full_address


def cluster_duplicate_associations(associations: DataFrame) -> DataFrame:
    """Cluster association ids that share a siret, a former id, or a title within a postal code.

    Expects cleaned associations that include the `id_ex` column.
    """
    siret = F.nullif("siret", F.lit(PLACEHOLDER_SIRET))
    postal_code = F.when(has_postal_code("adrs_codepostal"), F.col("adrs_codepostal"))
    match_keys = F.array(
        F.concat(F.lit("siret "), siret),
        F.concat(F.lit("former "), or_null(strip("id_ex"))),
        F.concat(F.lit("title "), postal_code, or_null(fold("titre_clean"))),
    )
    memberships = associations.filter("id_rna IS NOT NULL").select(
        F.col("id_rna").alias("node"),
        F.explode(F.array_distinct(match_keys)).alias("key"),
    )
    return connected_components(memberships).toDF(
        "id_rna", "cluster_id", "cluster_size"
    )


def cluster_related_units(sites: DataFrame) -> DataFrame:
    """Cluster legal units that ran the same shop, identified by trade name (`enseigne`) and address."""
    shop_key = F.when(
        has_full_address() & F.isnotnull("enseigne"), F.struct("enseigne", "ban_key")
    )
    memberships = sites.filter("siren IS NOT NULL").select(
        F.col("siren").alias("node"), shop_key.alias("key")
    )
    return connected_components(memberships).toDF("siren", "group_id", "group_size")

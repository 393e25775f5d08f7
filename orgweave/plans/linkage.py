"""Record linkage jobs beyond declared sirets: fallback matching tiers, link diagnostics and entity clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.functions.text import fold
from orgweave.operators.minhash import find_similar_texts
from orgweave.plans.inputs import Inputs
from orgweave.registry import cascade, clusters, linking
from orgweave.warehouse import Warehouse


def _load_evidence(
    spark: SparkSession, data_dir: str, names_only: bool = False
) -> cascade.Evidence:
    inputs = Inputs(spark, data_dir)
    return cascade.Evidence(inputs.registries(), inputs.raw_units(), names_only)


def link_fuzzy_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link unmatched associations to unmatched sites in the same postal code by fuzzy name matching."""
    return cascade.by_similar_name(_load_evidence(spark, data_dir, names_only=True))


def link_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link unmatched associations to non-profit sites at the same address, when the match is unambiguous."""
    return cascade.by_address(_load_evidence(spark, data_dir))


def link_all_tiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tiers: Sequence[cascade.Tier] = cascade.TIERS,
) -> DataFrame:
    """Apply the matching tiers in priority order and publish each site's links from its first matching tier."""
    tier_counts = {
        f"tier_{tier}": F.count_if(F.col("tier") == tier)
        for tier in range(1, len(tiers) + 1)
    }
    links = cascade.select_best_tier_links(_load_evidence(spark, data_dir), tiers)
    return (
        Warehouse(spark, output_dir)
        .table("link_all_tiers", key="siret")
        .publish(links, tier_counts)
        .read()
    )


def link_tier_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure precision and recall of the name and address tiers, holding out declared sirets as ground truth."""
    return cascade.backtest_link_rules(_load_evidence(spark, data_dir))


def association_link_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each association was linked to a site, or why it is unmatched."""
    inputs = Inputs(spark, data_dir)
    return linking.classify_link_outcomes(inputs.sites(), inputs.associations())


def duplicate_association_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster association ids that refer to the same entity, based on shared sirets, former ids or titles."""
    return clusters.cluster_duplicate_associations(
        Inputs(spark, data_dir).associations_with("id_ex")
    )


def related_unit_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster legal units that operated the same business, following takeovers transitively."""
    return clusters.cluster_related_units(Inputs(spark, data_dir).sites())


def approx_similar_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find nationwide link candidates by matching association titles to similar legal unit names with MinHash."""
    inputs = Inputs(spark, data_dir)
    titles = inputs.associations().select(fold("titre_clean").alias("text"))
    unit_names = inputs.units().select(fold("nom_ul").alias("text"))
    return find_similar_texts(titles, unit_names, threshold).toDF(
        "title", "unit_name", "similarity"
    )

"""Link sites to associations using the SIRETs that the associations declare.

Tier 1 links a site to every association that declares its SIRET. Tier 2 links each remaining site of the same
legal unit to one association, because a declared SIRET often belongs to a former site.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.functions.identifiers import extract_siren
from orgweave.operators.joins import skew_join, tiled_join
from orgweave.operators.membership import bloom_filter
from orgweave.operators.ranking import nulls_last
from orgweave.sources.scratch import stage

SIRET_EXACT = "SIRET_EXACT"
SIREN_EXACT = "SIREN_EXACT"
MATCH_SCORES = {SIRET_EXACT: 1.0, SIREN_EXACT: 0.95}

# Association columns copied to each link, in tie-breaking order.
LINK_DETAIL_COLUMNS = ("id_rna", "date_publi", "nature")


def get_declared_sirets(associations: DataFrame) -> DataFrame:
    """Return the `siret`, `siren` and candidate `link` of each association row that declares a SIRET."""
    with_siret = associations.filter("siret IS NOT NULL AND id_rna IS NOT NULL")
    return with_siret.select(
        "siret",
        extract_siren("siret").alias("siren"),
        nulls_last(*LINK_DETAIL_COLUMNS).alias("link"),
    )


def aggregate_declarations_by_siret(declarations: DataFrame) -> DataFrame:
    """Return the declaration count and top-ranked link for each declared SIRET."""
    return declarations.groupBy("siret").agg(
        F.count("*").alias("siret_claims"), F.min("link").alias("siret_link")
    )


def with_best_link(df: DataFrame) -> DataFrame:
    """Add `link` and `tier`, preferring `siret_link` to `siren_link`. Both are null if neither link exists."""
    tier = F.when(F.isnotnull("siret_link"), 1).when(F.isnotnull("siren_link"), 2)
    return df.withColumns(
        {"tier": tier, "link": F.coalesce("siret_link", "siren_link")}
    )


def match_method_from_tier() -> Column:
    return F.when(F.col("tier") == 1, SIRET_EXACT).when(F.col("tier") == 2, SIREN_EXACT)


def link_columns() -> dict[str, Column]:
    """Return expressions for the link table columns other than `siret`, derived from `tier` and `link`."""
    return {
        "id_rna": F.col("link.id_rna"),
        "match_score": F.when(F.col("tier") == 1, MATCH_SCORES[SIRET_EXACT]).when(
            F.col("tier") == 2, MATCH_SCORES[SIREN_EXACT]
        ),
        "match_method": match_method_from_tier(),
        "date_publi": F.col("link.date_publi"),
        "nature": F.col("link.nature"),
    }


def _get_linked_sites(sites: DataFrame, declarations: DataFrame) -> DataFrame:
    siren_links = declarations.groupBy("siren").agg(F.min("link").alias("siren_link"))
    might_be_declared = bloom_filter(declarations.select("siren"))
    sites = sites.select("siret", "siren").filter(
        might_be_declared("siren") | might_be_declared(extract_siren("siret"))
    )
    candidates = skew_join(sites, siren_links, "siren", "left")
    candidates = with_best_link(
        skew_join(
            candidates, aggregate_declarations_by_siret(declarations), "siret", "left"
        )
    )
    return candidates.filter("tier IS NOT NULL").select("siret", "tier", "link")


def links(sites: DataFrame, associations: DataFrame) -> DataFrame:
    """Build the link table with one row per linked (site row, association row) pair, so duplicates fan out."""
    declarations = stage(get_declared_sirets(associations))
    linked_sites = stage(_get_linked_sites(sites, declarations))
    siret_matches = tiled_join(
        linked_sites.filter("tier = 1").drop("link"),
        declarations.drop("siren"),
        ["siret"],
    )
    return (
        siret_matches.unionByName(linked_sites.filter("tier = 2"))
        .withColumns(link_columns())
        .drop("tier", "link")
    )


def get_distinct_links(sites: DataFrame, associations: DataFrame) -> DataFrame:
    """Return the distinct (siret, id_rna, match_method) rows of `links`, avoiding join fan-out on duplicates."""
    declarations = get_declared_sirets(associations)
    declared_pairs = declarations.select("siret", "link.id_rna").distinct()
    linked_sites = (
        _get_linked_sites(sites, declarations)
        .selectExpr("siret", "tier", "link.id_rna AS chosen")
        .distinct()
    )
    # Tier 1 joins on siret to match every declaration; tier 2 joins on the selected association's id_rna.
    site_keys = linked_sites.selectExpr(
        "siret", "tier", "if(tier = 1, siret, chosen) AS claimed"
    )
    association_keys = declared_pairs.selectExpr(
        "id_rna", "stack(2, 1, siret, 2, id_rna) AS (tier, claimed)"
    ).distinct()
    pairs = skew_join(site_keys, association_keys, ["tier", "claimed"])
    return pairs.select(
        "siret", "id_rna", match_method_from_tier().alias("match_method")
    )


def classify_link_outcomes(sites: DataFrame, associations: DataFrame) -> DataFrame:
    """Classify each association by its match method or the reason it wasn't linked.

    The outcome is 'shadowed' if its legal unit has sites, but they are linked to other associations.
    """
    link_stats = (
        get_distinct_links(sites, associations)
        .groupBy("id_rna")
        .agg(
            F.count("*").alias("sites"),
            F.bool_or(F.col("match_method") == SIRET_EXACT).alias("exact"),
        )
    )
    known_units = sites.select("siren").distinct().withColumn("known", F.lit(True))
    declared_sirens = associations.filter("id_rna IS NOT NULL").select(
        "id_rna", extract_siren("siret").alias("siren")
    )
    declaration_stats = (
        skew_join(declared_sirens, known_units, "siren", "left")
        .groupBy("id_rna")
        .agg(F.count("siren").alias("sirets"), F.bool_or("known").alias("known"))
    )
    outcome = (
        F.when(F.col("exact"), "siret_link")
        .when(F.isnotnull("sites"), "siren_link")
        .when(F.col("sirets") == 0, "no_siret")
        .when(F.col("known"), "shadowed")
        .otherwise("unknown_unit")
    )
    return declaration_stats.join(link_stats, "id_rna", "left").select(
        "id_rna", outcome.alias("outcome"), F.zeroifnull("sites").alias("linked_sites")
    )

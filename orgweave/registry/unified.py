"""Build the unified table: every site with its resolved name, association link and coordinates.

A site can match multiple legal-unit rows, links and address points, and the table contains every combination.
Jobs that only need one row per site, or row counts, avoid this fan-out: `unique_records` and
`build_weighted_sites` pre-aggregate each lookup to one row per join key and join them in one pass over the sites.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgweave.operators.joins import fan_out_joins, never_broadcast, skew_join
from orgweave.operators.membership import bloom_filter, prefilter_by_keys
from orgweave.operators.ranking import first_per_key, nulls_last
from orgweave.registry import linking
from orgweave.registry.cleaning import Registries, site_address_key
from orgweave.session import run_concurrently
from orgweave.sources.scratch import stage, stage_all

COLUMNS = (
    "siret",
    "siren",
    "name",
    "enseigne",
    "addr_num",
    "addr_rep",
    "addr_type",
    "addr_street",
    "postal_code",
    "city",
    "commune_id",
    "naf",
    "status",
    "categorie_entreprise",
    "ban_key",
    "etablissementsiege",
    "caractereemployeuretablissement",
    "id_rna",
    "date_publication_jo",
    "is_association",
    "asso_nature",
    "rna_match_score",
    "rna_match_method",
    "latitude",
    "longitude",
    "geo_score",
    "is_ban_validated",
)

# Deduplication tie-breakers among the rows that share a siret's best link; ascending, nulls last.
ROW_ORDER = (
    "latitude",
    "longitude",
    "name",
    "enseigne",
    "siren",
    "status",
    "naf",
    "postal_code",
    "addr_num",
    "addr_rep",
    "addr_type",
    "addr_street",
    "city",
    "commune_id",
    "categorie_entreprise",
    "etablissementsiege",
    "caractereemployeuretablissement",
)

# Number of legal-unit rows and address points that a site row matches; null if there are none.
MATCH_COUNT_COLUMNS = ("unit_matches", "address_matches")


def _name_columns() -> dict[str, Column]:
    return {
        "name": F.coalesce("name_etab", "enseigne", "nom_ul"),
        "enseigne": F.coalesce("enseigne", "nom_ul"),
        "categorie_entreprise": F.col("categorieentreprise"),
    }


def _link_columns() -> dict[str, Column]:
    return {
        "date_publication_jo": F.col("date_publi"),
        "is_association": F.isnotnull("id_rna"),
        "asso_nature": F.col("nature"),
        "rna_match_score": F.col("match_score"),
        "rna_match_method": F.col("match_method"),
    }


def _point_columns() -> dict[str, Column]:
    is_geocoded = F.isnotnull("lat")
    return {
        "latitude": F.col("lat"),
        "longitude": F.col("lon"),
        "geo_score": F.when(is_geocoded, 1.0),
        "is_ban_validated": is_geocoded,
    }


def records(registries: Registries, links: DataFrame) -> DataFrame:
    """Join each site row to all of its legal-unit rows, links and address points, keeping unmatched sites."""
    points = never_broadcast(registries.addresses.select("ban_key", "lat", "lon"))
    # Few sites have a link, so shuffle only those for the join.
    is_linked = bloom_filter(links.select("siret"))("siret")
    linked = fan_out_joins(registries.sites.filter(is_linked), {"siret": links})
    sites = linked.unionByName(
        registries.sites.filter(~is_linked), allowMissingColumns=True
    )
    # The address key is long, so it is cheaper to recompute than to shuffle.
    geocoded = fan_out_joins(sites, {"ban_key": points}).drop("ban_key")
    with_units = fan_out_joins(geocoded, {"siren": never_broadcast(registries.units)})
    enriched = with_units.withColumn("ban_key", site_address_key())
    return enriched.withColumns(
        _name_columns() | _link_columns() | _point_columns()
    ).select(*COLUMNS)


def prefilter_registries(registries: Registries) -> Registries:
    """Prefilter units and addresses by the keys of a few sites to reduce shuffle. False positives may remain."""
    sites = stage(registries.sites)
    units, addresses = run_concurrently(
        sites.sparkSession,
        lambda: prefilter_by_keys(registries.units, sites.select("siren")),
        lambda: prefilter_by_keys(registries.addresses, sites.select("ban_key")),
    )
    return Registries(sites, units, registries.associations, addresses)


def select_best_points(
    addresses: DataFrame, keys: Sequence[str] = ("ban_key",)
) -> DataFrame:
    """Return the southernmost, then westernmost, point per key, with the key's row count as `address_matches`."""
    aggregated = addresses.groupBy(*keys).agg(
        F.count("*").alias("address_matches"),
        F.min(F.struct("lat", "lon")).alias("point"),
    )
    return aggregated.select(*keys, "address_matches", "point.*")


class Partners(NamedTuple):
    """Lookup tables for site joins, pre-aggregated to a count and a first row per siren, address key and siret."""

    units: DataFrame
    points: DataFrame
    claims: DataFrame

    @classmethod
    def of(cls, registries: Registries) -> "Partners":
        declarations = linking.get_declared_sirets(registries.associations)
        unit = nulls_last("nom_ul", "categorieentreprise").alias("unit")
        units = (
            registries.units.select(
                "siren", "categorieentreprise", unit, F.lit(1).alias("unit_rows")
            )
            .unionByName(declarations.select("siren", "link"), allowMissingColumns=True)
            .groupBy("siren")
            .agg(
                F.sum("unit_rows").alias("unit_matches"),
                F.min("unit").alias("unit"),
                F.min("categorieentreprise").alias("smallest_category"),
                F.min("link").alias("siren_link"),
            )
        )
        return cls(
            units,
            never_broadcast(select_best_points(registries.addresses)),
            linking.aggregate_declarations_by_siret(declarations),
        )

    def staged(self) -> "Partners":
        """Materialize the lookups so that a streaming query doesn't recompute them in every micro-batch."""
        return Partners(*stage_all(*self))


def enrich_sites(sites: DataFrame, lookups: Partners) -> DataFrame:
    """Add the name and coordinates of the top-ranked match to each site row. `sites` may be a streaming DataFrame."""
    enriched = skew_join(
        skew_join(sites, lookups.points, "ban_key", "left"),
        lookups.units,
        "siren",
        "left",
    )
    # A site with its own trade name (`enseigne`) doesn't use the unit name, so unit rows rank by category alone.
    category = F.nvl2("enseigne", "smallest_category", "unit.categorieentreprise")
    unit_columns = {"nom_ul": F.col("unit.nom_ul"), "categorieentreprise": category}
    enriched = enriched.withColumns(unit_columns).withColumns(
        _name_columns() | _point_columns()
    )
    return enriched.select(
        *(name for name in COLUMNS if name in enriched.columns),
        *MATCH_COUNT_COLUMNS,
        "siren_link",
    )


def _get_sort_prefix(
    sort_order: Sequence[str], columns: Sequence[str]
) -> Sequence[str]:
    """Return a prefix of the ascending sort order long enough that tied rows have the same values in `columns`."""
    required = {
        "latitude",
        *columns,
        *(["addr_street"] if "ban_key" in columns else []),
    }
    return sort_order[
        : max(
            position for position, name in enumerate(sort_order, 1) if name in required
        )
    ]


def unique_records(
    registries: Registries,
    columns: Sequence[str] = COLUMNS,
    among: Column | None = None,
) -> DataFrame:
    """Return the first unified row per siret, optionally limited to rows that satisfy the site predicate `among`.

    Full records take one pass over the sites. Selecting fewer `columns` shuffles far less: only the few sirets that
    are duplicated or declared by an association need ranking, and the rest join only the lookups those columns need.
    """
    registries = _prune_unused_registries(registries, columns)
    if set(columns) == set(COLUMNS):
        return _enrich_and_deduplicate(registries, columns, among)
    declared_sirets = linking.get_declared_sirets(registries.associations).select(
        "siret"
    )
    needs_dedup = bloom_filter(
        _find_duplicate_sirets(registries.sites).union(declared_sirets)
    )("siret")
    deduplicated = build_unique_records_for_subset(
        registries.with_sites(registries.sites.filter(needs_dedup)), columns, among
    )
    # The lookups have one row per key, so Spark eliminates any join whose columns aren't used.
    unique_sites = enrich_sites(
        registries.sites.filter(~needs_dedup), Partners.of(registries)
    )
    unique_sites = unique_sites.filter(
        F.lit(True) if among is None else among
    ).withColumn("siret_link", F.lit(None))
    return _with_link_columns(linking.with_best_link(unique_sites), columns).union(
        deduplicated
    )


def build_unique_records_for_subset(
    registries: Registries, columns: Sequence[str], among: Column | None = None
) -> DataFrame:
    """Variant of `unique_records` for sites that reference only a small part of the other registries."""
    return _enrich_and_deduplicate(
        prefilter_registries(_prune_unused_registries(registries, columns)),
        columns,
        among,
    )


def _prune_unused_registries(
    registries: Registries, columns: Sequence[str]
) -> Registries:
    if set(columns) & {"id_rna", *_link_columns()}:
        return registries
    return replace(registries, associations=registries.associations.limit(0))


def _find_duplicate_sirets(df: DataFrame) -> DataFrame:
    return df.groupBy("siret").count().filter("count > 1").select("siret")


def _enrich_and_deduplicate(
    registries: Registries, columns: Sequence[str], among: Column | None
) -> DataFrame:
    lookups = Partners.of(registries)
    return deduplicate_enriched_sites(
        enrich_sites(registries.sites, lookups), lookups, columns, among
    )


def _with_link_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.withColumns(linking.link_columns())
        .withColumns(_link_columns())
        .selectExpr(*columns)
    )


def deduplicate_enriched_sites(
    enriched: DataFrame,
    lookups: Partners,
    columns: Sequence[str],
    among: Column | None = None,
) -> DataFrame:
    """Deduplicate the output of `enrich_sites` by siret. The link may come from any row, even a discarded one."""
    value_columns = set(columns) & set(enriched.columns) - {"siret"}
    sort_key = nulls_last(
        *dict.fromkeys([*_get_sort_prefix(ROW_ORDER, columns), *sorted(value_columns)])
    )
    deduplicated = enriched.groupBy("siret").agg(
        F.min(sort_key if among is None else F.when(among, sort_key)).alias("row"),
        F.min("siren_link").alias("siren_link"),
    )
    linked = linking.with_best_link(
        deduplicated.filter("row IS NOT NULL").join(lookups.claims, "siret", "left")
    )
    return _with_link_columns(linked.select("siret", "row.*", "tier", "link"), columns)


def build_weighted_sites(registries: Registries) -> DataFrame:
    lookups = Partners.of(registries)
    return compute_site_weights(enrich_sites(registries.sites, lookups), lookups)


def compute_site_weights(enriched: DataFrame, lookups: Partners) -> DataFrame:
    """Group the output of `enrich_sites`, returning each group's unified row count (`copies`) and match counts.

    Rows are aggregated before the window is applied, so duplicate sirets don't cause partition skew.
    """
    groups = enriched.groupBy(
        "siret", "postal_code", "naf", "status", *MATCH_COUNT_COLUMNS
    ).agg(F.count("*").alias("site_rows"), F.count("siren_link").alias("claimed_rows"))
    siret_window = Window.partitionBy("siret")
    groups = groups.withColumns(
        {
            f"all_{name}": F.sum(name).over(siret_window)
            for name in ("site_rows", "claimed_rows")
        }
    )
    linked = groups.join(lookups.claims, "siret", "left").withColumns(
        {
            "link_rows": F.expr(
                "coalesce(siret_claims * all_site_rows, all_claimed_rows)"
            ),
            "tier": F.expr(
                "CASE WHEN siret_claims > 0 THEN 1 WHEN all_claimed_rows > 0 THEN 2 END"
            ),
        }
    )
    weight = F.expr(
        "site_rows * coalesce(unit_matches, 1) * greatest(link_rows, 1) * coalesce(address_matches, 1)"
    )
    return linked.withColumns(
        {"copies": weight, "is_association": F.isnotnull("tier")}
    ).fillna(0, MATCH_COUNT_COLUMNS)


def to_weighted_rows(unified_df: DataFrame) -> DataFrame:
    """Add the coverage columns of `compute_site_weights` to an existing unified table."""
    tier = F.when(F.col("rna_match_method") == linking.SIRET_EXACT, 1).when(
        F.col("is_association"), 2
    )
    address_matches = F.col("is_ban_validated").cast("int")
    return unified_df.withColumns(
        {"copies": F.lit(1), "tier": tier, "address_matches": address_matches}
    )


def deduplicate_by_siret(
    unified_df: DataFrame, columns: Sequence[str] = COLUMNS
) -> DataFrame:
    """Deduplicate an existing unified table by siret, keeping the same rows as `unique_records`."""
    tie_breakers = map(
        F.asc_nulls_last,
        _get_sort_prefix(
            ["id_rna", *ROW_ORDER, "date_publication_jo", "asso_nature"], columns
        ),
    )
    return first_per_key(
        unified_df, ["siret"], [F.desc("rna_match_score"), *tie_breakers]
    ).selectExpr(*columns)


def deduplicate_stored_by_siret(
    unified_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Variant of `deduplicate_by_siret` that rescans a stored table so that only duplicate sirets are shuffled."""
    is_duplicate = bloom_filter(_find_duplicate_sirets(unified_df))("siret")
    return (
        unified_df.filter(~is_duplicate)
        .select(*columns)
        .union(deduplicate_by_siret(unified_df.filter(is_duplicate), columns))
    )

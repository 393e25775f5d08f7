"""Fallback geocoding and diagnostics for records that don't match on the exact address key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgweave.functions.addresses import format_street_line
from orgweave.functions.identifiers import dept_of, has_postal_code
from orgweave.functions.text import fold, matches, or_null, strip
from orgweave.operators.edit_distance import edit_distance_join
from orgweave.operators.joins import filter_by_keys, skew_join
from orgweave.operators.medians import lower_medians
from orgweave.operators.ranking import most_frequent, first_per_key
from orgweave.registry import linking
from orgweave.registry.cleaning import Registries
from orgweave.registry.unified import select_best_points
from orgweave.sources.scratch import stage, stage_all

# Columns of the deduplicated records required for geocoding.
RECORD_COLUMNS = (
    "siret",
    "postal_code",
    "addr_num",
    "addr_rep",
    "addr_type",
    "addr_street",
    "latitude",
    "longitude",
)
REPAIR_COLUMNS = ("siret", "postal_code", "commune_id", "addr_type", "addr_street")

STREET_KEY = ["postal_code", "street"]
HOUSE_KEY = [*STREET_KEY, "number", "suffix"]


def _normalize_address_parts(
    number_col: str, suffix_col: str, street: Column
) -> dict[str, Column]:
    """Return normalized address components, plus the house number as an integer (`house`) when numeric."""
    return {
        "street": fold(street),
        "number": F.ltrim(number_col, F.lit("0")),
        "suffix": F.substring(suffix_col, 1, 1),
        "house": F.when(
            matches(number_col, "[0-9]{1,5}"), F.col(number_col).try_cast("int")
        ),
    }


def _get_address_points(addresses: DataFrame) -> DataFrame:
    valid_addresses = addresses.filter(
        has_postal_code("code_postal")
    ).withColumnRenamed("code_postal", "postal_code")
    address_parts = _normalize_address_parts("numero", "rep", F.col("nom_voie"))
    return valid_addresses.withColumns(address_parts).select(
        *HOUSE_KEY, "house", "lat", "lon"
    )


def _match_normalized(records: DataFrame, points: DataFrame) -> DataFrame:
    missing_coords = F.isnull("latitude")
    street = F.when(missing_coords, format_street_line("addr_type", "addr_street"))
    sites = records.withColumns(
        _normalize_address_parts("addr_num", "addr_rep", street)
    ).withColumn("street", or_null("street"))
    joined = skew_join(sites, select_best_points(points, HOUSE_KEY), HOUSE_KEY, "left")
    method = (
        F.when(~missing_coords, "exact")
        .when(F.isnotnull("lat"), "harmonised")
        .otherwise("none")
    )
    return joined.select(
        "siret",
        method.alias("method"),
        F.coalesce("latitude", "lat").alias("latitude"),
        F.coalesce("longitude", "lon").alias("longitude"),
        *STREET_KEY,
        "house",
    )


def geocode_normalized(records: DataFrame, addresses: DataFrame) -> DataFrame:
    """Geocode sites without coordinates, ignoring accents, punctuation, leading zeros and suffix variants."""
    return _match_normalized(records, _get_address_points(addresses)).select(
        "siret", "method", "latitude", "longitude"
    )


def with_fallback(records: DataFrame, addresses: DataFrame) -> DataFrame:
    """Geocode by address, falling back to the nearest house number, street median, then postal code median."""
    records, points = stage_all(records, _get_address_points(addresses))
    sites = stage(_match_normalized(records, points))
    unmatched = sites.filter("latitude IS NULL").select("siret", *STREET_KEY, "house")
    street_points = filter_by_keys(points, unmatched.select(*STREET_KEY))
    postal_points = filter_by_keys(points, unmatched.select("postal_code"))

    def get_median_points(df: DataFrame, keys: list[str], level: str) -> DataFrame:
        point = F.struct(F.lit(level).alias("geo_level"), "lat", "lon")
        return lower_medians(df, keys, ["lat", "lon"]).select(
            *keys, point.alias(f"by_{level}")
        )

    candidates = skew_join(
        unmatched,
        _find_nearest_house_numbers(unmatched, street_points),
        [*STREET_KEY, "house"],
        "left",
    )
    candidates = skew_join(
        candidates,
        get_median_points(street_points, STREET_KEY, "street"),
        STREET_KEY,
        "left",
    )
    candidates = skew_join(
        candidates,
        get_median_points(postal_points, ["postal_code"], "postal"),
        "postal_code",
        "left",
    )
    fallbacks = candidates.withColumn(
        "best", F.coalesce("by_neighbour", "by_street", "by_postal")
    ).selectExpr("siret", "coalesce(best.geo_level, 'none')", "best.lat", "best.lon")
    matched = sites.filter("latitude IS NOT NULL")
    return matched.selectExpr(
        "siret", "'address' AS geo_level", "latitude", "longitude"
    ).union(fallbacks)


def _find_nearest_house_numbers(sites: DataFrame, points: DataFrame) -> DataFrame:
    """Return the point of the nearest known house number for each number on a street; ties go to the lower one.

    Window partitions are bounded: they hold distinct numbers of at most five digits, regardless of row count.
    """
    keys = [*STREET_KEY, "house"]
    point = F.struct(F.lit("neighbour").alias("geo_level"), "lat", "lon").alias("point")
    known_points = points.select(*keys, F.struct("house", point).alias("known"))
    house_numbers = known_points.unionByName(
        sites.select(*keys), allowMissingColumns=True
    ).filter("house IS NOT NULL")
    street_window = Window.partitionBy(*STREET_KEY).rowsBetween(
        Window.unboundedPreceding, 0
    )
    neighbours = (
        house_numbers.groupBy(*keys)
        .agg(F.min("known").alias("known"))
        .withColumn(
            "below",
            F.last("known", ignorenulls=True).over(street_window.orderBy("house")),
        )
        .withColumn(
            "above",
            F.last("known", ignorenulls=True).over(
                street_window.orderBy(F.desc("house"))
            ),
        )
    )
    nearest_expr = "if(below IS NULL OR above.house - house < house - below.house, above.point, below.point)"
    return neighbours.selectExpr(*keys, f"{nearest_expr} AS by_neighbour")


def fuzzy_match_streets(
    sites: DataFrame, addresses: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each unknown street to the closest reference street in its postal code by edit distance."""
    site_streets = (
        sites.filter(F.isnotnull("addr_street") & has_postal_code("postal_code"))
        .groupBy("postal_code", "addr_type", "addr_street")
        .count()
        .groupBy(
            "postal_code",
            fold(format_street_line("addr_type", "addr_street")).alias("street"),
        )
        .agg(F.sum("count").alias("site_rows"))
    )
    raw_streets = addresses.selectExpr(
        "code_postal AS postal_code", "nom_voie"
    ).distinct()
    reference_streets = raw_streets.select(
        "postal_code", fold("nom_voie").alias("street")
    ).distinct()
    site_streets, reference_streets = stage_all(site_streets, reference_streets)
    reference_streets = reference_streets.filter("street != ''")
    unmatched = site_streets.filter("street != ''").join(
        reference_streets, STREET_KEY, "left_anti"
    )
    candidates = edit_distance_join(
        unmatched.withColumnRenamed("street", "text"),
        reference_streets.withColumnRenamed("street", "text"),
        lambda _: F.lit(max_edits),
        block=["postal_code"],
    ).withColumnsRenamed({"left_text": "street", "right_text": "matched_street"})
    return unmatched.join(
        first_per_key(candidates, STREET_KEY, ["distance", "matched_street"]),
        STREET_KEY,
        "left",
    )


def association_points(registries: Registries) -> DataFrame:
    """Geocode each association by its own address, falling back to the coordinates of a linked site."""
    points = stage(select_best_points(registries.addresses))
    associations = registries.associations.filter("id_rna IS NOT NULL")
    with_address = associations.filter(
        F.isnotnull("adrs_libvoie") & has_postal_code("adrs_codepostal")
    )
    site_points = select_best_points(
        skew_join(registries.sites.select("siret", "ban_key"), points, "ban_key"),
        ["siret"],
    )
    links = linking.get_distinct_links(registries.sites, associations)
    address_matches = skew_join(with_address, points, "ban_key").selectExpr(
        "id_rna",
        "1 AS preference",
        "'own_address' AS origin",
        "lat AS latitude",
        "lon AS longitude",
    )
    site_matches = skew_join(links, site_points, "siret").selectExpr(
        "id_rna", "2", "'linked_site'", "lat", "lon"
    )
    defaults = associations.selectExpr("id_rna", "3", "'none'", "NULL", "NULL")
    candidates = address_matches.union(site_matches).union(defaults)
    return first_per_key(
        candidates, ["id_rna"], ["preference", "latitude", "longitude"]
    ).drop("preference")


def count_unmatched_reasons(sites: DataFrame, addresses: DataFrame) -> DataFrame:
    """Count site rows per department by address match outcome: matched, or the first failure reason."""
    reference = stage(
        addresses.selectExpr(
            "ban_key", "code_postal AS postal_code", "nom_voie AS street"
        ).distinct()
    )
    site_counts = sites.groupBy(
        "ban_key",
        "postal_code",
        F.when(
            F.isnotnull("addr_street"), format_street_line("addr_type", "addr_street")
        ).alias("street"),
        (F.col("addr_num") != "").alias("has_number"),
    ).count()
    for flag, keys in {
        "key_known": ["ban_key"],
        "street_known": STREET_KEY,
        "code_known": ["postal_code"],
    }.items():
        site_counts = skew_join(
            site_counts,
            reference.select(*keys).distinct().withColumn(flag, F.lit(True)),
            keys,
            "left",
        )
    reason = (
        F.when(F.col("key_known"), "matched")
        .when(
            F.isnull("postal_code") | ~has_postal_code("postal_code"), "no_postal_code"
        )
        .when(F.isnull("street"), "no_street")
        .when(F.isnull("code_known"), "unknown_postal_code")
        .when(F.isnull("street_known"), "unknown_street")
        .when(~F.col("has_number"), "no_number")
        .otherwise("unknown_number")
    )
    reason_counts = site_counts.groupBy(
        dept_of("postal_code").alias("dept"), reason.alias("reason")
    ).agg(F.sum("count").alias("site_rows"))
    return reason_counts.withColumn(
        "share",
        F.col("site_rows") / F.sum("site_rows").over(Window.partitionBy("dept")),
    )


def repaired_postal_codes(records: DataFrame, addresses: DataFrame) -> DataFrame:
    """For sites with an unknown postal code, suggest the street's most frequent code, falling back to the town's."""
    valid_addresses = addresses.filter(~F.col("code_postal").startswith("00"))
    street_counts = valid_addresses.groupBy(
        "code_postal", "code_insee", "nom_voie"
    ).count()
    town = or_null(strip("code_insee")).alias("town")
    street = or_null(fold("nom_voie")).alias("street")
    reference = stage(
        street_counts.select(
            F.col("code_postal").alias("postal_code"), town, street, "count"
        )
    )
    sites = skew_join(
        records, reference.select("postal_code").distinct(), "postal_code", "left_anti"
    ).select(
        "siret",
        F.col("postal_code").alias("old_postal_code"),
        F.col("commune_id").alias("town"),
        fold(format_street_line("addr_type", "addr_street")).alias("street"),
    )
    for method, keys in {"street": ["town", "street"], "town": ["town"]}.items():
        top_code = most_frequent("postal_code", "rows")
        proposal = F.struct(
            top_code.alias("best"),
            F.lit(method).alias("method"),
            F.sum("rows").alias("rows"),
        )
        code_counts = reference.groupBy(*keys, "postal_code").agg(
            F.sum("count").alias("rows")
        )
        sites = skew_join(
            sites,
            code_counts.groupBy(*keys).agg(proposal.alias(f"by_{method}")),
            keys,
            "left",
        )
    return sites.withColumn("proposal", F.coalesce("by_street", "by_town")).selectExpr(
        "siret",
        "old_postal_code",
        "proposal.best.value AS new_postal_code",
        "coalesce(proposal.method, 'none') AS method",
        "coalesce(proposal.rows, 0) AS candidate_rows",
        "coalesce(proposal.best.count, 0) AS agreeing_rows",
    )

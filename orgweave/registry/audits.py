"""Data quality reports on missing, duplicate and inconsistent registry data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.functions import geo
from orgweave.functions.identifiers import dept_of, has_postal_code, extract_siren
from orgweave.operators.joins import skew_join
from orgweave.operators.medians import lower_medians
from orgweave.registry import linking
from orgweave.sources.scratch import stage

# A theta sketch of 2 ** 14 hashes is exact up to that many distinct values, with about 0.8% error above that.
SKETCH_BITS = 14


def coverage(weighted_sites: DataFrame) -> DataFrame:
    """Count the unified rows and sites that have an association (by match method) or coordinates."""
    metrics = {
        "total": "true",
        "with_association": "is_association",
        "with_coordinates": "address_matches > 0",
        linking.SIRET_EXACT: "tier = 1",
        linking.SIREN_EXACT: "tier = 2",
    }
    per_site = weighted_sites.groupBy("siret").agg(
        *(
            F.sum(F.when(F.expr(condition), F.col("copies"))).alias(name)
            for name, condition in metrics.items()
        )
    )
    metric_rows = [
        F.struct(
            F.lit(name).alias("metric"),
            F.zeroifnull(F.sum(name)).alias("row_count"),
            F.count(name).alias("site_count"),
            F.try_divide(F.zeroifnull(F.sum(name)), F.sum("total")).alias("share"),
        )
        for name in metrics
    ]
    return (
        per_site.agg(F.array(*metric_rows).alias("lines"))
        .select(F.inline("lines"))
        .orderBy(F.desc("row_count"))
    )


def audit_fan_out(weighted_sites: DataFrame) -> DataFrame:
    """Return sirets with multiple unified rows, with counts showing which input caused the join fan-out."""
    per_site = weighted_sites.groupBy("siret").agg(
        F.sum("copies").alias("unified_rows"),
        F.sum("site_rows").alias("site_rows"),
        *(
            F.max(name).alias(name)
            for name in ("link_rows", "unit_matches", "address_matches")
        ),
    )
    return per_site.filter("unified_rows > 1")


def referential_integrity(sites: DataFrame, units: DataFrame) -> DataFrame:
    """Report integrity violations between sites and legal units, with one row per siren and issue."""
    per_siren = (
        sites.filter("siren IS NOT NULL")
        .groupBy("siren", "siret")
        .agg(F.bool_or("etablissementsiege").alias("is_head"))
        .groupBy("siren")
        .agg(
            F.count("*").alias("site_count"),
            F.count_if("is_head").alias("heads"),
            F.count_if(extract_siren("siret") != F.col("siren")).alias("strays"),
        )
    )
    unit_counts = (
        units.filter("siren IS NOT NULL")
        .groupBy("siren")
        .agg(F.count("*").alias("unit_rows"))
    )
    issue_conditions = {
        "no_unit": "unit_rows = 0",
        "no_site": "site_count = 0",
        "repeated_unit": "unit_rows > 1",
        "prefix_mismatch": "strays > 0",
        "no_head_office": "site_count > 0 AND heads = 0",
        "several_head_offices": "heads > 1",
    }
    issues = F.array(
        *(
            F.when(F.expr(condition), name)
            for name, condition in issue_conditions.items()
        )
    )
    joined_counts = per_siren.join(unit_counts, "siren", "full").fillna(0)
    return joined_counts.select(
        "siren", F.explode(issues).alias("issue"), "site_count", "unit_rows"
    ).dropna()


def address_key_conflicts(addresses: DataFrame) -> DataFrame:
    """Return address keys with conflicting coordinates, and the diagonal of their bounding box in metres."""
    bounding_boxes = (
        addresses.groupBy("ban_key", "lat", "lon")
        .count()
        .groupBy("ban_key")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("point_count"),
            F.min("lat").alias("south"),
            F.min("lon").alias("west"),
            F.max("lat").alias("north"),
            F.max("lon").alias("east"),
        )
    )
    spread = geo.distance_m("south", "west", "north", "east").alias("spread_m")
    return bounding_boxes.filter("point_count > 1").select(
        "ban_key", "row_count", "point_count", spread
    )


def coordinate_outliers(
    addresses: DataFrame, max_distance_m: float = 20_000
) -> DataFrame:
    """Return address points far from their postal code's median point. The median is robust to outliers."""
    points = stage(
        addresses.filter(has_postal_code("code_postal")).select(
            "code_postal", "ban_key", "lat", "lon"
        )
    )
    centres = lower_medians(points, ["code_postal"], ["lat", "lon"]).toDF(
        "code_postal", "centre_lat", "centre_lon"
    )
    distance = geo.distance_m("lat", "lon", "centre_lat", "centre_lon").alias(
        "distance_m"
    )
    with_distance = skew_join(points, centres, "code_postal").select(
        *points.columns, distance
    )
    return with_distance.filter(F.col("distance_m") > max_distance_m)


def area_coverage(sites: DataFrame) -> DataFrame:
    """Estimate distinct counts of organisations, addresses and postal codes per department and overall ('all').

    The overall counts come from merging the per-department sketches, so the sites are scanned only once.
    """
    estimates = {
        "approx_units": "siren",
        "approx_addresses": "ban_key",
        "approx_postal_codes": "postal_code",
    }
    # Sketches ignore empty strings, so add a prefix to every value.
    sketches = [
        F.theta_sketch_agg(F.concat(F.lit("="), column), SKETCH_BITS).alias(name)
        for name, column in estimates.items()
    ]
    merged = [
        F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in estimates
    ]
    return (
        sites.groupBy(dept_of("postal_code").alias("dept"))
        .agg(F.count("*").alias("site_rows"), *sketches)
        .withColumn("dept", F.explode(F.array("dept", F.lit("all"))))
        .groupBy("dept")
        .agg(F.sum("site_rows").alias("site_rows"), *merged)
    )

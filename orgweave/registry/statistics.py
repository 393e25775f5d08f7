"""Summary statistics for postal codes, larger areas, organisations and shared addresses.

Each is computed as a chain of aggregations with map-side combining, so skew from a very large area or
organisation adds no extra cost.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgweave.functions.identifiers import dept_of, has_postal_code
from orgweave.operators.joins import skew_join
from orgweave.operators.ranking import most_frequent, top_per_key
from orgweave.registry.cleaning import has_full_address
from orgweave.sources.scratch import stage

AREA_COLUMNS = ("siren", "postal_code", "naf", "status", "is_association", "latitude")
UNIT_COLUMNS = (
    "siret",
    "siren",
    "name",
    "postal_code",
    "naf",
    "status",
    "etablissementsiege",
    "is_association",
)


def _is_open() -> Column:
    return F.col("status") == "open"


def activity_totals(df: DataFrame) -> DataFrame:
    """Count unified rows per postal code and activity, weighted by the `copies` column if present.

    The totals are additive: negative `copies` values retract rows.
    """
    weight = F.col("copies") if "copies" in df.columns else F.lit(1)
    return (
        df.filter("postal_code IS NOT NULL")
        .groupBy("postal_code", "naf")
        .agg(
            F.sum(weight).alias("row_count"),
            F.sum(F.when(F.col("is_association"), weight).otherwise(0)).alias(
                "association_rows"
            ),
            F.sum(F.when(F.col("status") == "closed", weight).otherwise(0)).alias(
                "closed_rows"
            ),
        )
    )


def add_totals(totals: DataFrame, delta: DataFrame) -> DataFrame:
    """Add `delta` to the activity totals, dropping groups with no remaining rows."""
    sums = [
        F.sum(name).alias(name)
        for name in ("row_count", "association_rows", "closed_rows")
    ]
    return (
        totals.unionByName(delta)
        .groupBy("postal_code", "naf")
        .agg(*sums)
        .filter("row_count > 0")
    )


def postal_stats(totals: DataFrame) -> DataFrame:
    """Return organisation counts by type and the most frequent activity for each postal code."""
    stats = totals.groupBy("postal_code").agg(
        F.sum("row_count").alias("total_entites"),
        F.sum("association_rows").alias("total_associations"),
        F.sum("closed_rows").alias("etablissements_fermes"),
        most_frequent("naf", "row_count").alias("top"),
    )
    return stats.selectExpr(
        "postal_code",
        "total_entites",
        "total_associations",
        "total_entites - total_associations AS entreprises_pures",
        "etablissements_fermes",
        "top.value AS top_naf_code",
        "top.count AS top_naf_count",
    )


def rank_activities(totals: DataFrame) -> DataFrame:
    """Rank activities by descending frequency per postal code. Window partitions hold one row per activity code."""
    rank_window = Window.partitionBy("postal_code").orderBy(F.desc("row_count"), "naf")
    rank = F.row_number().over(rank_window).alias("activity_rank")
    return totals.filter("naf IS NOT NULL").select(
        "postal_code", "naf", "row_count", rank
    )


def compute_postal_percentages(stats: DataFrame) -> DataFrame:
    """Compute integer percentages per postal code, rounding half up in integer arithmetic to avoid float error."""
    numerators = {
        "pct_companies": "entreprises_pures",
        "pct_associations": "total_associations",
        "pct_closed": "etablissements_fermes",
    }
    percentage_exprs = [
        f"int((200 * {column} + total_entites) div (2 * total_entites)) AS {name}"
        for name, column in numerators.items()
    ]
    return stats.selectExpr("postal_code", "total_entites", *percentage_exprs)


def area_rollup(records: DataFrame, num_top_activities: int = 3) -> DataFrame:
    """Aggregate sites, distinct organisations and top activities at postal code, department and national level."""
    area_keys = ["area_level", "area_code"]
    levels = F.create_map(
        F.lit("postal"),
        "postal_code",
        F.lit("dept"),
        dept_of("postal_code"),
        F.lit("nation"),
        F.lit("all"),
    )
    sites = stage(records.filter("postal_code IS NOT NULL").select(*AREA_COLUMNS))
    area_sites = sites.select("*", F.explode(levels).alias(*area_keys))
    counts = area_sites.groupBy(*area_keys).agg(
        F.count("*").alias("sites"),
        F.count_if(_is_open()).alias("open_sites"),
        F.count_if("is_association").alias("association_sites"),
        F.count("latitude").alias("located_sites"),
        F.count_distinct("siren").alias("unit_count"),
    )
    activity_counts = (
        area_sites.filter("naf IS NOT NULL").groupBy(*area_keys, "naf").count()
    )
    top_activities = (
        top_per_key(
            activity_counts,
            area_keys,
            [F.desc("count"), "naf"],
            num_top_activities,
            "rank",
        )
        .groupBy(*area_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "naf")))["naf"].alias(
                "top_activities"
            )
        )
    )
    empty_array = F.array().cast("array<string>")
    return counts.join(top_activities, area_keys, "left").withColumn(
        "top_activities", F.coalesce("top_activities", empty_array)
    )


def roll_up_by_unit(records: DataFrame) -> DataFrame:
    """Aggregate by legal unit: site and department counts, head office, top activity and association status."""
    dept = F.when(has_postal_code("postal_code"), dept_of("postal_code").cast("int"))
    # Encode the 100 departments in two 64-bit masks, which combine map-side, unlike distinct counts.
    dept_bit = F.call_function("shiftleft", F.lit(1).cast("long"), dept % 50)
    activity_stats = (
        records.filter("siren IS NOT NULL")
        .groupBy("siren", "naf")
        .agg(
            F.count("*").alias("sites"),
            F.count_if(_is_open()).alias("open_sites"),
            F.bit_or(F.when(dept < 50, dept_bit).otherwise(0)).alias("low_depts"),
            F.bit_or(F.when(dept >= 50, dept_bit).otherwise(0)).alias("high_depts"),
            F.min(F.when(F.col("etablissementsiege"), F.struct("siret", "name"))).alias(
                "head"
            ),
            F.bool_or("is_association").alias("is_association"),
        )
    )
    return activity_stats.groupBy("siren").agg(
        F.sum("sites").alias("sites"),
        F.sum("open_sites").alias("open_sites"),
        F.expr(
            "bigint(bit_count(bit_or(low_depts)) + bit_count(bit_or(high_depts)))"
        ).alias("dept_count"),
        F.min("head")["siret"].alias("head_siret"),
        F.min("head")["name"].alias("head_name"),
        most_frequent("naf", "sites")["value"].alias("top_naf"),
        F.bool_or("is_association").alias("is_association"),
    )


def find_address_hubs(sites: DataFrame, min_units: int = 10) -> DataFrame:
    """Find addresses shared by at least `min_units` organisations. Duplicate rows don't affect the result."""
    sites_with_address = stage(
        sites.filter(has_full_address()).select(
            "ban_key", "siren", "siret", "naf", "status"
        )
    )
    unit_counts = sites_with_address.groupBy("ban_key").agg(
        F.count_distinct("siren").alias("unit_count")
    )
    hub_sites = stage(
        skew_join(
            sites_with_address,
            unit_counts.filter(F.col("unit_count") >= min_units),
            "ban_key",
        )
    )
    counts = (
        hub_sites.groupBy("ban_key", "unit_count", "siret")
        .agg(F.bool_or(_is_open()).alias("is_open"))
        .groupBy("ban_key", "unit_count")
        .agg(
            F.count("*").alias("site_count"), F.count_if("is_open").alias("open_sites")
        )
    )
    top_activities = (
        hub_sites.groupBy("ban_key", "naf")
        .agg(F.count_distinct("siret").alias("sites"))
        .groupBy("ban_key")
        .agg(most_frequent("naf", "sites")["value"].alias("top_naf"))
    )
    return counts.join(top_activities, "ban_key")

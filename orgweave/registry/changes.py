"""Apply a change feed of upserts and deletes to the sites. Results are independent of delivery order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgweave.functions.dates import utc_week
from orgweave.functions.identifiers import DEPARTMENTS
from orgweave.operators.joins import replace_keys
from orgweave.operators.periods import validity_periods
from orgweave.operators.ranking import first_per_key
from orgweave.registry.cleaning import SITE_COLUMNS

TRACKED_COLUMNS = ["name_etab", "enseigne", "ban_key", "naf", "status"]
FLOW_COLUMNS = ("opened", "closed", "moved_in", "moved_out")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each siret by `changed_at`, breaking ties by highest `update_id`."""
    return first_per_key(
        updates, ["siret"], [F.desc("changed_at"), F.desc("update_id")]
    )


def get_upserted_sites(updates: DataFrame) -> DataFrame:
    """Return the site rows from the updates, excluding deletes."""
    return updates.filter("NOT is_deleted").select(SITE_COLUMNS)


def to_merge_target(sites: DataFrame) -> DataFrame:
    """Convert a snapshot to the `merge` target schema, marking every row as not yet updated."""
    return sites.selectExpr(
        *SITE_COLUMNS,
        "bigint(NULL) AS update_id",
        "timestamp(NULL) AS changed_at",
        "false AS is_deleted"
    )


def merge(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into the target, replacing each updated siret's rows with its latest update.

    Deleted sites are kept as tombstones, and merged rows retain their `changed_at`, so a late-arriving change
    can neither overwrite a newer row nor restore a deleted site.
    """
    latest_updates = get_latest_updates(
        target.filter("update_id IS NOT NULL").unionByName(updates)
    )
    return replace_keys(
        target.filter("update_id IS NULL"),
        latest_updates.select("siret"),
        latest_updates,
    )


def get_current_sites(target: DataFrame) -> DataFrame:
    return target.filter("NOT is_deleted").selectExpr(
        *SITE_COLUMNS, "update_id AS last_update_id"
    )


def count_merge_outcomes(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Return a single row with the number of sirets that `merge` inserts, replaces and deletes."""
    version = F.struct("changed_at", "update_id")
    existing = target.groupBy("siret").agg(
        F.expr("bool_or(NOT is_deleted) AS existed"), F.max(version).alias("version")
    )
    applied = (
        get_latest_updates(updates)
        .join(existing, "siret", "left")
        .filter(F.isnull("version") | (version > F.col("version")))
    )
    return applied.selectExpr(
        "count_if(NOT is_deleted AND existed IS NOT TRUE) AS inserted",
        "count_if(NOT is_deleted AND existed) AS replaced",
        "count_if(is_deleted AND existed) AS deleted",
    )


def build_site_history(sites: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each site's name, address, activity and status."""
    state = F.when(~F.col("is_deleted"), F.struct(*TRACKED_COLUMNS))
    order_by = [F.desc("update_id"), *map(F.asc_nulls_last, TRACKED_COLUMNS)]
    events = first_per_key(
        to_merge_target(sites).unionByName(updates), ["siret", "changed_at"], order_by
    )
    periods = validity_periods(
        events.select("siret", F.col("changed_at").alias("at"), state.alias("state")),
        "siret",
    )
    return periods.select("siret", "version", "valid_from", "valid_to", "state.*")


def compute_weekly_turnover(periods: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute starting and ending open-site counts, inflows and outflows per department for each week with updates.

    A site only produces a row for weeks in which its start and end states differ; open-site counts are running
    totals of those changes. Snapshot sites are assigned a null week, which sorts before all others.
    """
    dept = F.regexp_extract("ban_key", "^[0-9]{2}", 0).alias("dept")
    open_periods = periods.filter("status = 'open'").select(
        "siret",
        dept,
        utc_week("valid_from").alias("first"),
        utc_week("valid_to").alias("last"),
    )
    boundaries = open_periods.filter("(first = last) IS NOT TRUE").selectExpr(
        "siret",
        "stack(2, first, NULL, dept, last, dept, NULL) AS (week_start, before, after)",
    )
    transitions = (
        boundaries.filter("week_start IS NOT NULL OR after IS NOT NULL")
        .groupBy("siret", "week_start")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        .filter("before IS DISTINCT FROM after")
    )
    flows = transitions.selectExpr(
        "week_start",
        """stack(2, before, nvl2(after, 'moved_out', 'closed'), after, nvl2(before, 'moved_in', 'opened'))
           AS (dept, flow)""",
    )
    weeks = updates.select(utc_week("changed_at").alias("week_start")).distinct()
    counts = (
        flows.filter("dept IS NOT NULL")
        .unionByName(
            weeks.withColumn("dept", F.explode(F.lit(DEPARTMENTS))),
            allowMissingColumns=True,
        )
        .groupBy("week_start", "dept")
        .agg(*(F.count_if(F.col("flow") == flow).alias(flow) for flow in FLOW_COLUMNS))
        .withColumn("gain", F.expr("opened + moved_in - closed - moved_out"))
        .withColumn(
            "open_end",
            F.sum("gain").over(Window.partitionBy("dept").orderBy("week_start")),
        )
    )
    turnover = counts.selectExpr(
        "week_start", "dept", "open_end - gain AS open_start", *FLOW_COLUMNS, "open_end"
    )
    return turnover.filter(
        "week_start IS NOT NULL AND (open_start > 0 OR open_end > 0)"
    )

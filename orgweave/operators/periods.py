"""Build validity periods (SCD Type 2) from a state log, without sorting a key's full history in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgweave.functions.dates import time_bucket
from orgweave.sources.scratch import stage

SLICE_SECONDS = 600
_BEFORE_ALL_SLICES = -(2**62)


def validity_periods(
    events: DataFrame, key: str, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Collapse consecutive equal states into one row with the key, `version`, `valid_from`, `valid_to` and `state`.

    Each event has the key, a timestamp `at` and a `state`, and must be unique by key and timestamp. Null timestamps
    sort first. A null state closes the current period without opening a new one.

    Each key's events are sorted within time slices. A second window, over one summary row per slice,
    propagates the last state, the version count and the next change time across slices.
    """
    slice_keys = [key, "slice"]
    slice_id = F.coalesce(time_bucket("at", slice_seconds), F.lit(_BEFORE_ALL_SLICES))
    by_time = Window.partitionBy(*slice_keys).orderBy("at")
    whole_slice = by_time.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_period_count = F.count_if(F.expr("NOT is_first AND state IS NOT NULL"))
    state_changed = ~F.col("state").eqNullSafe(F.lag("state").over(by_time))
    # Keep only the events that may start a period: the first in each slice, and state changes.
    candidate_starts = stage(
        events.withColumn("slice", slice_id)
        .withColumns(
            {"is_first": F.row_number().over(by_time) == 1, "differs": state_changed}
        )
        .filter("is_first OR differs")
        .withColumns(
            {
                "next_at": F.lead("at").over(by_time),
                "opened": new_period_count.over(by_time),
                "last": F.last(F.struct("state")).over(whole_slice),
                "opened_later": new_period_count.over(whole_slice),
            }
        )
    )

    by_slice = Window.partitionBy(key).orderBy("slice")
    later_slices = (
        Window.partitionBy(key)
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_starts_period = F.expr("int(first_differs AND state IS NOT NULL)")
    slice_summaries = (
        candidate_starts.filter("is_first")
        .withColumn(
            "first_differs",
            ~F.col("state").eqNullSafe(F.lag("last.state").over(by_slice)),
        )
        .select(
            *slice_keys,
            "first_differs",
            (
                F.sum(first_starts_period + F.col("opened_later")).over(by_slice)
                - F.col("opened_later")
            ).alias("base"),
            F.min(F.expr("if(first_differs, at, next_at)"))
            .over(later_slices)
            .alias("change_after"),
        )
    )
    periods = candidate_starts.join(slice_summaries, slice_keys).filter(
        "state IS NOT NULL AND (first_differs OR NOT is_first)"
    )
    return periods.selectExpr(
        key,
        "int(base + opened) AS version",
        "at AS valid_from",
        "coalesce(next_at, change_after) AS valid_to",
        "state",
    )

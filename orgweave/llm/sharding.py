"""Corpus sharding that minimizes the size of the largest shard, using only built-in Spark functions.

Documents with identical text form a group that is never split. Groups are sorted by text digest, and each shard
is a contiguous range of groups. Spark computes each group's cumulative end offset. These offsets are stored in
small *pages*, and the search for split points reads only the few pages that contain its candidates.
"""

from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from orgweave.llm.batches import temp_column_name
from orgweave.sources.scratch import stage

ROW_OVERHEAD_BYTES = 16
# Cumulative sums are computed within each of the 16^3 digest prefixes, then once across the per-prefix totals.
SECTION_DIGITS = 3
# Each group is salted into up to this many cells for row numbering, so no task sorts an entire group of duplicates.
NUM_SALTS = 4096
GROUPS_PER_PAGE = 256
MAX_CACHED_READS = 8


def assign_shards(
    docs: DataFrame, num_shards: int, page_size: int = GROUPS_PER_PAGE
) -> DataFrame:
    """Add `size` (UTF-8 text bytes plus 16), a zero-based `shard`, and `slot`, the zero-based index within the shard.

    The largest shard is minimal over all contiguous partitions of the groups. Within that capacity, split points
    are chosen to balance the shards. A shard is empty only if earlier shards already hold all the groups.

    Null text counts as zero bytes and is grouped with empty text. An oversized text or group simply raises the
    capacity. Duplicate rows and rows with null ids each get a slot; ties on id and text are ordered arbitrarily.
    Existing columns are kept unless they share a name with one of the three output columns. Empty input yields an
    empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES
    salted_key = F.struct(
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.pmod(F.hash("doc_id"), F.lit(NUM_SALTS)).alias("salt"),
    )
    cells = stage(
        _cumulative_cell_totals(
            docs.select(salted_key.alias("cell"), size.alias("size"))
        )
    )
    shard_offsets = F.lit(
        _find_shard_offsets(stage(_build_pages(cells, page_size)), num_shards)
    ).cast("array<long>")

    key_col = temp_column_name()
    index_col = temp_column_name()
    offsets_df = cells.select(
        F.col("cell").alias(key_col),
        (F.col("end_row") - F.col("rows")).alias(index_col),
    )
    index_in_cell = (
        F.row_number().over(Window.partitionBy(key_col).orderBy("doc_id")) - 1
    )
    df = (
        docs.withColumns({key_col: salted_key, "size": size})
        .join(offsets_df, key_col)
        .withColumn(index_col, F.col(index_col) + index_in_cell)
    )
    df = df.withColumn(
        "shard",
        F.size(F.filter(shard_offsets, lambda offset: offset <= F.col(index_col))) - 1,
    )
    return df.withColumn("slot", F.col(index_col) - F.get(shard_offsets, "shard")).drop(
        key_col, index_col
    )


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by shard and sorted by slot."""
    sharded_df = assign_shards(docs, num_shards).repartitionByRange("shard", "slot")
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _cumulative_cell_totals(df: DataFrame) -> DataFrame:
    """Compute cumulative byte, row and group counts through each `cell`. A group is counted in its last cell."""
    cells = df.groupBy("cell").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    cells = cells.withColumn(
        "section", F.substring(F.hex("cell.digest"), 1, SECTION_DIGITS)
    )
    section_window = Window.partitionBy("section").orderBy("cell.digest", "cell.salt")
    is_last_in_group = (
        ~F.lead("cell.digest").over(section_window).eqNullSafe(F.col("cell.digest"))
    )
    sum_cols = {"end_byte": "bytes", "end_row": "rows", "end_group": "groups"}
    running_window = section_window.rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.withColumn("groups", is_last_in_group.cast("long"))
    cells = stage(
        cells.withColumns(
            {
                col: F.sum(source).over(running_window)
                for col, source in sum_cols.items()
            }
        )
    )

    section_totals = cells.groupBy("section").agg(
        *(F.max(col).alias(col) for col in sum_cols)
    )
    preceding_window = Window.orderBy("section").rowsBetween(
        Window.unboundedPreceding, -1
    )
    base_offsets = F.struct(
        *(
            F.coalesce(F.sum(col).over(preceding_window), F.lit(0)).alias(col)
            for col in sum_cols
        )
    )
    cells = cells.join(
        F.broadcast(section_totals.select("section", base_offsets.alias("before"))),
        "section",
    )
    return cells.select(
        "cell",
        "rows",
        "groups",
        *((F.col(col) + F.col("before")[col]).alias(col) for col in sum_cols),
    )


def _build_pages(cells: DataFrame, page_size: int) -> DataFrame:
    """Collect group boundaries into pages of sorted `bounds`, from the first group's start to the last group's end."""
    group_ends = cells.filter("groups = 1").select(
        "end_group", F.struct("end_byte", "end_row").alias("bound")
    )
    zero_bound = cells.sparkSession.sql(
        "SELECT 0L AS end_group, named_struct('end_byte', 0L, 'end_row', 0L) AS bound"
    )
    page_ids = F.expr(
        f"array_distinct(array(end_group DIV {page_size}, greatest(end_group - 1, 0) DIV {page_size}))"
    )
    page_bounds = group_ends.unionByName(zero_bound).select(
        F.explode(page_ids).alias("page"), "bound"
    )
    return page_bounds.groupBy("page").agg(
        F.min("bound.end_byte").alias("low"),
        F.max("bound.end_byte").alias("high"),
        F.sort_array(F.collect_list("bound")).alias("bounds"),
    )


def _find_shard_offsets(pages: DataFrame, num_shards: int) -> list[int]:
    """Return the starting row offset of each shard.

    The search assumes that any offset outside the loaded pages is a valid split point. The resulting capacity is
    therefore a lower bound, and is exact once no split relies on that assumption. Until then, the pages containing
    the candidate splits are loaded and the search repeats. Memory use scales with shard count, not corpus size.
    """
    total = pages.agg(F.max("high")).first()[0]
    capacity = -(-total // num_shards)
    cache = deque(maxlen=MAX_CACHED_READS)
    while True:
        layout = GroupLayout(total, chain.from_iterable(cache))
        capacity = layout.smallest_capacity(num_shards, at_least=capacity)
        layout.asked.clear()
        splits = layout.cuts(num_shards, capacity)
        if all(map(layout.knows, layout.asked)):
            return [layout.rows_before[split] for split in splits]
        cache.append(
            [
                page.bounds
                for page in pages.filter(_contains_any_offset(layout.asked))
                .select("bounds")
                .collect()
            ]
        )


def _contains_any_offset(offsets: set[int]) -> Column:
    return F.exists(
        F.lit(sorted(offsets)),
        lambda offset: offset.between(F.col("low"), F.col("high")),
    )


class GroupLayout:
    """A partial index of group boundaries, built from the loaded pages. `asked` records the queried byte offsets."""

    def __init__(self, total: int, pages: Iterable[list[Row]]):
        self.total, self.asked = total, set()
        self.rows_before = {0: 0}
        self._group_starts = set()
        for bounds in pages:
            self.rows_before.update(bounds)
            self._group_starts.update(offset for offset, _ in bounds[:-1])
        self._bounds = sorted(self.rows_before)

    def knows(self, offset: int) -> bool:
        return (
            offset in self.rows_before
            or self._bounds[bisect_right(self._bounds, offset) - 1]
            in self._group_starts
        )

    def around(self, offset: int) -> tuple[int, int]:
        """Return the nearest candidate split points at or before and at or after `offset`."""
        offset = min(max(offset, 0), self.total)
        self.asked.add(offset)
        if not self.knows(offset):
            return offset, offset
        return (
            self._bounds[bisect_right(self._bounds, offset) - 1],
            self._bounds[bisect_left(self._bounds, offset)],
        )

    def earliest_starts(self, num_shards: int, capacity: int) -> list[int]:
        """Return shard starts from greedy back-to-front packing. The capacity is feasible if the first start is 0."""
        starts = [self.total]
        for _ in range(num_shards):
            starts.append(self.around(starts[-1] - capacity)[1])
        return starts[:0:-1]

    def smallest_capacity(self, num_shards: int, at_least: int) -> int:
        low, high = at_least, self.total
        while low < high:
            mid = (low + high) // 2
            if self.earliest_starts(num_shards, mid)[0] == 0:
                high = mid
            else:
                low = mid + 1
        return low

    def cuts(self, num_shards: int, capacity: int) -> list[int]:
        """Return each shard's start offset, splitting the remaining bytes as evenly as a feasible `capacity` allows."""
        splits = [0]
        for earliest in self.earliest_starts(num_shards, capacity)[1:]:
            start = splits[-1]
            target = start - (start - self.total) // (num_shards - len(splits) + 1)
            lower, upper = self.around(target)
            prefer_upper = lower == start or upper - target < target - lower
            splits.append(
                max(
                    earliest,
                    upper if prefer_upper and upper - start <= capacity else lower,
                )
            )
        return splits

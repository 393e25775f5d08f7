"""A Hamming self-join of 64-bit codes using a Gray-order hierarchical index (after Tang et al., 2015).

Codes that are adjacent in Gray order share many bits. Each index node covers a contiguous range of codes and stores
their common bits as a `mask` and a `pattern`. A mismatch in those bits applies to every descendant of the node, so
whole ranges are pruned at once. Fixed-size ranges form *pages*. The levels above the pages are DataFrames that Spark
joins; the levels within a page are in-memory arrays. A task holds two pages, however densely the codes cluster.

Uniformly distributed codes share few bits, so this pruning alone would leave hundreds of candidates per page. But codes
within Hamming distance d match on one of d + 1 blocks. The index is therefore built for d + 1 bit rotations (`turn`),
each with a different leading block, and any mismatch in the leading block also prunes a node.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orgweave.llm.batches import annotate
from orgweave.llm.forests import to_star_edges
from orgweave.operators.joins import repartition_by_keys
from orgweave.sources.scratch import stage

PAGE_CODES = 16_384
UPPER_FAN_OUT = 256
PAGE_FAN_OUT = 4
SEARCH_BATCH_SIZE = 100_000
# `monotonically_increasing_id` stores the row number in this many low bits and the partition id above them.
ROW_NUMBER_BITS = 33


def find_hamming_edges(
    codes: DataFrame,
    max_distance: int,
    page_codes: int = PAGE_CODES,
    fan_out: int = UPPER_FAN_OUT,
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connected components as the graph of matching `code` values.

    Two codes match if their Hamming distance is at most `max_distance`. The matches between two pages are reduced to
    fewer edges than codes, so a dense cluster never emits all of its pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    pages, level_width = _build_pages(codes, max_distance, page_codes)
    levels = [pages.drop("codes")]
    while level_width > fan_out:
        levels.append(_build_parent_level(levels[-1], fan_out))
        level_width = -(-level_width // fan_out)

    roots = codes.sparkSession.range(max_distance + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("turn")
    )
    root = F.expr("named_struct('node', 0L, 'mask', 0L, 'pattern', 0L)")
    pairs = roots.withColumns({"left": root, "right": root})
    for level in reversed(levels):
        for side in ("left", "right"):
            pairs = _expand_children(pairs, side, level, fan_out).filter(
                _may_link(max_distance)
            )
        pairs = pairs.filter("left.node <= right.node")

    pairs = pairs.selectExpr("turn", "left.node AS left", "right.node AS right")
    for side in ("left", "right"):
        page_contents = pages.selectExpr(
            "turn", f"node AS {side}", f"codes AS {side}_codes"
        )
        pairs = repartition_by_keys(pairs, "turn", side).join(
            page_contents, ["turn", side]
        )
    page_edges = annotate(
        pairs,
        [F.col("left_codes"), F.col("right_codes"), F.col("turn")],
        "node array<long>, other array<long>",
        lambda: partial(_find_page_edges, max_distance),
    )
    return page_edges.select(F.inline(F.arrays_zip("node", "other")))


def gray_rank(code: Column) -> Column:
    """Return a code's rank in the reflected Gray sequence, offset so that it sorts correctly as a signed long."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(2**63)))


def _block_bits(max_distance: int) -> int:
    return 64 // (max_distance + 1)


def _shared_bits(ones: Column, zeros: Column) -> list[Column]:
    """Aggregate the known set bits and known clear bits into a node's `mask` and `pattern`."""
    return [
        F.bit_and(ones).bitwiseOR(F.bit_and(zeros)).alias("mask"),
        F.bit_and(ones).alias("pattern"),
    ]


def _build_pages(
    codes: DataFrame, max_distance: int, page_codes: int
) -> tuple[DataFrame, int]:
    """Return the pages of every rotation, with `node` ids in Gray order, and an exclusive upper bound on those ids."""
    shifts = [
        rotation * _block_bits(max_distance) for rotation in range(max_distance + 1)
    ]
    rotations = [
        F.shiftleft("code", shift).bitwiseOR(F.shiftrightunsigned("code", -shift % 64))
        for shift in shifts
    ]
    rotated = (
        codes.select("code")
        .distinct()
        .select(F.posexplode(F.array(*rotations)).alias("turn", "code"))
    )
    ranked = rotated.withColumn("rank", gray_rank(F.col("code")))
    ordered = ranked.repartitionByRange("turn", "rank").sortWithinPartitions(
        "turn", "rank"
    )
    paged = ordered.withColumn("row", F.monotonically_increasing_id()).selectExpr(
        "*",
        f"shiftright(row, {ROW_NUMBER_BITS}) AS part",
        f"(row % {2**ROW_NUMBER_BITS}) DIV {page_codes} AS page",
    )
    pages = paged.groupBy("turn", "part", "page").agg(
        F.sort_array(F.collect_list(F.struct("rank", "code")))["code"].alias("codes"),
        *_shared_bits(F.col("code"), F.bitwise_not("code")),
    )
    max_ids = Observation()
    pages = stage(
        pages.observe(max_ids, F.max("part").alias("part"), F.max("page").alias("page"))
    )
    num_partitions, stride = ((max_ids.get[name] or 0) + 1 for name in ("part", "page"))
    return (
        pages.selectExpr(
            "turn", f"part * {stride} + page AS node", "mask", "pattern", "codes"
        ),
        num_partitions * stride,
    )


def _build_parent_level(level: DataFrame, fan_out: int) -> DataFrame:
    by_parent = level.groupBy("turn", F.expr(f"node DIV {fan_out}").alias("node"))
    return by_parent.agg(*_shared_bits(F.col("pattern"), F.expr("mask ^ pattern")))


def _expand_children(
    pairs: DataFrame, side: str, children: DataFrame, fan_out: int
) -> DataFrame:
    """Replace the node on one side of each pair with its children."""
    children = children.selectExpr(
        "turn",
        f"node DIV {fan_out} AS parent",
        f"struct(node, mask, pattern) AS {side}",
    )
    return (
        pairs.withColumn("parent", F.col(side)["node"])
        .drop(side)
        .join(children, ["turn", "parent"])
        .drop("parent")
    )


def _may_link(max_distance: int) -> Column:
    diff_bits = F.expr("(left.pattern ^ right.pattern) & left.mask & right.mask")
    leading_block_diff = F.shiftrightunsigned(diff_bits, 64 - _block_bits(max_distance))
    return (F.bit_count(diff_bits) <= max_distance) & (leading_block_diff == 0)


def _find_page_edges(
    max_distance: int, lefts: pa.Array, rights: pa.Array, turns: pa.Array
) -> tuple[list, list]:
    src_arrays, dst_arrays = [], []
    for left, right, rotation in zip(lefts, rights, turns.to_pylist(), strict=True):
        queries, codes = (
            page.values.to_numpy().view(np.uint64) for page in (left, right)
        )
        src = dst = np.zeros(0, np.uint64)
        for query_idx, match_idx in search(
            build_page_tree(codes), queries, max_distance
        ):
            differs = queries[query_idx] != codes[match_idx]
            src, dst = to_star_edges(
                np.append(src, queries[query_idx[differs]]),
                np.append(dst, codes[match_idx[differs]]),
            )
        shift = rotation * _block_bits(max_distance)
        for column, rotated in ((src_arrays, src), (dst_arrays, dst)):
            column.append(
                ((rotated >> shift) | (rotated << (-shift % 64))).view(np.int64)
            )
    return src_arrays, dst_arrays


def build_page_tree(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each level's masks and patterns, root first. A shared bit is stored only in the highest possible node."""
    levels, ones, zeros = [], codes, ~codes
    while len(ones) > 1:
        starts = np.arange(0, len(ones), PAGE_FAN_OUT)
        parent_ones = np.bitwise_and.reduceat(ones, starts)
        parent_zeros = np.bitwise_and.reduceat(zeros, starts)
        masks = (ones | zeros) & ~np.repeat(parent_ones | parent_zeros, PAGE_FAN_OUT)[
            : len(ones)
        ]
        levels.append((masks, ones & masks))
        ones, zeros = parent_ones, parent_zeros
    return [(ones | zeros, ones), *reversed(levels)]


def search(
    tree: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse a page's tree, accumulating Hamming distances, and yield the (query, code) indexes of matching pairs."""
    trailing_bits = 64 - _block_bits(max_distance)
    stack = [
        (
            0,
            np.arange(len(queries)),
            np.zeros(len(queries), np.int64),
            np.zeros(len(queries), np.uint8),
        )
    ]
    while stack:
        depth, query_idx, nodes, distances = stack.pop()
        masks, patterns = tree[depth]
        diff_bits = (queries[query_idx] ^ patterns[nodes]) & masks[nodes]
        distances = distances + np.bitwise_count(diff_bits)
        candidates = np.flatnonzero(
            (distances <= max_distance) & (diff_bits >> trailing_bits == 0)
        )
        if depth + 1 == len(tree):
            yield query_idx[candidates], nodes[candidates]
            continue
        children = (
            nodes[candidates, None] * PAGE_FAN_OUT + np.arange(PAGE_FAN_OUT)
        ).ravel()
        in_bounds = children < len(tree[depth + 1][0])
        candidates = np.repeat(candidates, PAGE_FAN_OUT)[in_bounds]
        children = children[in_bounds]
        for start in range(0, len(candidates), SEARCH_BATCH_SIZE):
            batch = slice(start, start + SEARCH_BATCH_SIZE)
            stack.append(
                (
                    depth + 1,
                    query_idx[candidates[batch]],
                    children[batch],
                    distances[candidates[batch]],
                )
            )

"""Near-duplicate vector detection using Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, a cosine threshold is equivalent to a distance threshold. Each hash table buckets vectors by several
quantised Gaussian projections, and vectors within a bucket are compared exactly. Pairs are never materialised as rows:

- Identical vectors are deduplicated into one *point* and hashed once.
- Points within half the threshold angle of the same leader are all linked to each other. Links in such a *clique*
  are counted without pairwise comparisons, so a dense cluster takes linear time.
- The remaining pairs in a bucket are compared in bounded-size *tiles*, each of which returns one row per point.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.llm.batches import annotate, mix64, lengths_to_offsets, concat_ranges
from orgweave.llm.forests import to_star_edges
from orgweave.operators.components import component_labels
from orgweave.operators.joins import repartition_by_keys, skew_join
from orgweave.sources.scratch import stage, stage_with_count

BLOCK_POINTS = 1024
# Quantisation step width, as a multiple of the threshold distance.
BUCKET_WIDTH_IN_RADII = 4.0
# Expected number of unrelated points that collide with a given point in one hash table.
FALSE_POSITIVES_PER_BUCKET = 0.1
# Upper bound on the floating-point difference between two ways of computing a cosine.
ROUNDING_TOLERANCE = 1e-12


@dataclass
class HashFamily:
    """An LSH family of `tables` hash functions, each with `projections` Gaussian projections quantised by `step`."""

    tables: int
    projections: int
    step: float
    seed: int
    _drawn: dict = field(default_factory=dict, repr=False)

    @classmethod
    def tuned(
        cls, points: int, threshold: float, miss_rate: float, seed: int
    ) -> "HashFamily":
        """Choose enough projections to limit false positives, then enough tables to meet the miss rate."""
        radius = math.sqrt(2 - 2 * threshold)
        step = BUCKET_WIDTH_IN_RADII * radius
        p_near = _collision_probability(step / radius)
        p_unrelated = _collision_probability(step / math.sqrt(2))
        projections = math.ceil(
            math.log(FALSE_POSITIVES_PER_BUCKET / max(points, 1), p_unrelated)
        )
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-(p_near**projections))),
            projections,
            step,
            seed,
        )

    def buckets(self, units: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket in every table. Buckets are not shared across tables or dimensions."""
        n_dims = units.shape[1]
        n_projections = self.tables * self.projections
        if n_dims not in self._drawn:
            rng = np.random.default_rng([self.seed, n_dims])
            directions = rng.standard_normal((n_dims, n_projections)) / self.step
            self._drawn = {
                n_dims: (
                    directions,
                    rng.random(n_projections),
                    rng.integers(2**62, size=n_projections),
                )
            }
        directions, shifts, salts = self._drawn[n_dims]
        quantised = np.floor(units @ directions + shifts).astype(np.int64)
        return (
            mix64(quantised + salts)
            .reshape(len(units), self.tables, -1)
            .sum(axis=2)
            .view(np.int64)
        )


def _collision_probability(width_over_distance: float) -> float:
    """Return the probability that two points collide under one quantised projection."""
    ratio = width_over_distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-ratio * ratio / 2)
    )


def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 0.001,
    seed: int = 0,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`) whose double-precision cosine similarity is at least `threshold`.

    Returns `vec_id`, `n_links` (the number of other rows linked directly), `component_id` (the smallest id in the
    connected component) and `kept` (whether that is the row's own id). Pairs below the threshold are never linked.
    A pair exactly at the threshold is missed with probability at most `miss_rate`, regardless of input size, and
    more similar pairs are missed far less often.

    Null, empty and zero vectors, and vectors with null or non-finite values, have no links. Vectors of different
    dimensions are never linked. Each input row produces one output row, and duplicate rows link to each other. Rows
    with a null id are linked as usual but never kept. Other columns are ignored. Empty input gives an empty result.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("the threshold and the miss rate must lie between 0 and 1")
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"))
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = F.coalesce(
        is_finite & F.exists("vector", lambda value: value != 0), F.lit(False)
    )
    distinct = (
        rows.filter(is_valid)
        .groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    )
    points, n_points = stage_with_count(
        distinct.withColumn("point", F.monotonically_increasing_id())
    )

    family = HashFamily.tuned(n_points, threshold, miss_rate, seed)
    entries = stage(_find_shared_buckets(points, family))
    points = stage(_assign_cliques(points, entries, threshold))
    compared = annotate(
        _tiles(entries, points, block_points),
        [
            F.flatten("members.vector"),
            F.struct("table", "low", "high"),
            F.col("members.about"),
        ],
        "linked array<struct<point: long, links: long, other: long>>",
        lambda: partial(_compare_tiles, family, threshold),
    )
    links = stage(
        compared.select(F.inline("linked"))
        .groupBy("point", "other")
        .agg(F.sum("links").alias("links"))
    )

    valid_results = skew_join(
        rows.filter(is_valid), _summarize_links(points, links), "vector"
    ).drop("vector")
    invalid_results = rows.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_results.unionByName(invalid_results).withColumn(
        "kept", F.expr("coalesce(vec_id = component_id, false)")
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, dividing by its maximum absolute value first so the squares don't overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and value matrix for each distinct vector dimension."""
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, values[concat_ranges(offsets[rows], lengths[rows])].reshape(
            len(rows), length
        )


def _pair_cosines(pairs: pa.Array) -> np.ndarray:
    """Return the cosine similarity of each pair, stored as two vectors concatenated into one list."""
    cosines = np.zeros(len(pairs))
    for rows, values in _group_by_dimension(pairs):
        left, right = map(_l2_normalize, np.hsplit(values, 2))
        cosines[rows] = (left * right).sum(axis=1)
    return cosines


def _find_shared_buckets(points: DataFrame, family: HashFamily) -> DataFrame:
    """Return (`point`, `table`, `bucket`) rows for non-singleton buckets, with the smallest point as `leader`."""

    def hash_vectors(vectors: pa.Array) -> list[list[np.ndarray]]:
        keys = np.zeros((len(vectors), family.tables), np.int64)
        for rows, values in _group_by_dimension(vectors):
            keys[rows] = family.buckets(_l2_normalize(values))
        return [list(keys)]

    hashed = annotate(
        points,
        [F.col("vector")],
        "buckets array<long>",
        lambda: hash_vectors,
        slice_size=16_384,
    )
    entries = stage(
        hashed.select("point", F.posexplode("buckets").alias("table", "bucket"))
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("point").alias("leader"), F.count("*").alias("size")
    )
    return skew_join(entries, bucket_stats.filter("size > 1").drop("size"), "bucket")


def _assign_cliques(
    points: DataFrame, entries: DataFrame, threshold: float
) -> DataFrame:
    """Set each point's `clique` to its most frequent leader if within half the threshold angle, else to itself."""
    top_leaders = entries.groupBy("point").agg(
        F.mode("leader", deterministic=True).alias("leader")
    )
    leader_vectors = points.selectExpr("point AS leader", "vector AS centre")
    joined = points.join(
        skew_join(top_leaders.filter("leader != point"), leader_vectors, "leader"),
        "point",
        "left",
    )
    same_dimension = F.size("centre") == F.size("vector")
    pair = F.concat(
        "vector", F.when(same_dimension, F.col("centre")).otherwise(F.col("vector"))
    )
    scored = annotate(
        joined, [pair], "cosine double", lambda: lambda pairs: [_pair_cosines(pairs)]
    )
    within_half_angle = same_dimension & (
        F.col("cosine") >= math.sqrt((1 + threshold) / 2) + ROUNDING_TOLERANCE
    )
    clique = F.when(within_half_angle, F.col("leader")).otherwise(F.col("point"))
    return scored.select(*points.columns, clique.alias("clique"))


def _tiles(entries: DataFrame, points: DataFrame, block_points: int) -> DataFrame:
    """Split buckets into blocks and collect the `members` of each block pair (`low`, `high`) to compare.

    The last blocks of a bucket are reserved for its largest clique and are never compared with each other.
    """
    entries = stage(
        entries.drop("leader").join(points.select("point", "clique"), "point")
    )
    largest_clique = F.max(F.struct("count", "clique"))
    buckets = (
        entries.groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(
            largest_clique["clique"].alias("major"),
            F.ceil(largest_clique["count"] / block_points).alias("major_blocks"),
            F.ceil((F.sum("count") - largest_clique["count"]) / block_points).alias(
                "minor_blocks"
            ),
        )
    )
    block_sql = """CASE WHEN clique = major THEN minor_blocks + pmod(xxhash64(point), major_blocks)
               ELSE pmod(xxhash64(point), minor_blocks) END AS block"""
    partner_sql = "explode(sequence(0, minor_blocks + if(clique = major, 0, major_blocks) - 1)) AS partner"
    candidates = skew_join(entries, buckets.filter("minor_blocks > 0"), "bucket")
    members = candidates.join(
        points.select("point", "copies", "vector"), "point"
    ).selectExpr("*", block_sql, partner_sql)
    members = members.selectExpr(
        "table",
        "bucket",
        "size(vector) AS dimensions",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "struct(vector, struct(point, clique, copies, block) AS about) AS member",
    )
    tile_keys = members.columns[:-1]
    return (
        repartition_by_keys(members, *tile_keys)
        .groupBy(*tile_keys)
        .agg(F.collect_list("member").alias("members"))
    )


def _compare_tiles(
    family: HashFamily,
    threshold: float,
    vectors: pa.Array,
    tiles: pa.Array,
    members: pa.Array,
) -> list[list[list[tuple]]]:
    """For each tile, return every linked point with its linked row count and the smallest point in its component."""
    metadata = np.stack([column.to_numpy() for column in members.flatten().flatten()])
    sizes = members.value_lengths().to_numpy()
    offsets = lengths_to_offsets(sizes)
    results = [[] for _ in sizes]
    is_candidate = sizes > 1
    # Most tiles are chance collisions of two unrelated points, so filter those out in one vectorised pass.
    is_candidate[sizes == 2] = (
        _pair_cosines(vectors.filter(sizes == 2)) >= threshold - ROUNDING_TOLERANCE
    )
    for index, tile in zip(
        np.flatnonzero(is_candidate),
        tiles.filter(is_candidate).to_pylist(),
        strict=True,
    ):
        points, cliques, copies, blocks = metadata[
            :, offsets[index] : offsets[index + 1]
        ]
        unit_vectors = _l2_normalize(
            vectors[index].values.to_numpy().reshape(len(points), -1)
        )
        low = np.flatnonzero(blocks == tile["low"])
        high = np.flatnonzero(blocks == tile["high"])
        is_match = (unit_vectors[low] @ unit_vectors[high].T >= threshold) & (
            cliques[low, None] != cliques[high]
        )
        if not is_match.any():
            continue
        rows, columns = np.nonzero(
            np.triu(is_match) if tile["low"] == tile["high"] else is_match
        )
        left, right = low[rows], high[columns]
        # Deduplicate across tables: count a pair only in the first table where it collides.
        for earlier_buckets in family.buckets(unit_vectors).T[: tile["table"]]:
            is_new = earlier_buckets[left] != earlier_buckets[right]
            left, right = left[is_new], right[is_new]
        link_counts = np.zeros(len(points), np.int64)
        np.add.at(link_counts, np.append(left, right), copies[np.append(right, left)])
        linked_points, roots = to_star_edges(points[left], points[right])
        order = np.argsort(points)
        counts = link_counts[
            order[np.searchsorted(points, linked_points, sorter=order)]
        ]
        results[index] = list(
            zip(linked_points.tolist(), counts.tolist(), roots.tolist(), strict=True)
        )
    return [results]


def _summarize_links(points: DataFrame, links: DataFrame) -> DataFrame:
    """Return each distinct `vector` with its `n_links` and `component_id`."""
    edges = (
        links.select("point", "other")
        .union(points.select("point", "clique"))
        .toDF("node", "other")
    )
    labels = component_labels(edges).withColumnRenamed("node", "point")
    inter_clique = links.groupBy("point").agg(F.sum("links").alias("outside"))
    intra_clique = points.groupBy("clique").agg((F.sum("copies") - 1).alias("inside"))
    totals = skew_join(points.drop("vector"), intra_clique, "clique").join(
        inter_clique, "point", "left"
    )
    totals = totals.join(labels, "point", "left").selectExpr(
        "point",
        "first",
        "inside + coalesce(outside, 0) AS n_links",
        "coalesce(label, point) AS label",
    )
    totals = stage(totals)
    components = skew_join(
        totals,
        totals.groupBy("label").agg(F.min("first").alias("component_id")),
        "label",
    )
    return components.join(points.select("point", "vector"), "point").select(
        "vector", "n_links", "component_id"
    )

"""Exact k-nearest-neighbour search on the sphere.

A fixed grid would degrade to a cross join in dense areas. Instead, counts on grids of multiple resolutions give
each origin a search radius guaranteed to contain enough neighbours, and only that radius is searched, on the grid
of matching resolution. The grids are 3D Cartesian, so the poles and the antimeridian need no special handling.
Places that are far from every origin are filtered out first.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.functions import geo
from orgweave.operators.joins import filter_by_keys, skew_join
from orgweave.operators.ranking import top_per_key
from orgweave.sources.scratch import stage, stage_with_count

POINT_COLUMNS = ["latitude", "longitude"]
AXES = ["x", "y", "z"]
CELL_COLUMNS = ["side", *(f"cell_{axis}" for axis in AXES)]

# Distances are compared at centimetre precision, so a place this far beyond the last neighbour can still tie with it.
TIE_MARGIN_M = 0.02


def find_nearest_neighbours(
    origins: DataFrame, places: DataFrame, count: int, radius_m: float
) -> DataFrame:
    """Find the `count` nearest places within the radius of each origin, excluding any with the origin's own `id`.

    Both inputs have a unique `id`, `latitude` and `longitude`. Returns `id`, `rank`, `neighbour` and
    `distance_m`, ranked by distance rounded to centimetres, with ties broken by `neighbour`.
    """
    # Origins with the same coordinates share a search. Fetch one extra neighbour to allow for self-matches.
    k = count + 1
    cartesian = geo.to_cartesian(*POINT_COLUMNS)
    cell_sizes = [
        2**level
        for level in range(max(math.ceil(math.log2(radius_m + TIE_MARGIN_M)), 0) + 1)
    ]
    points = stage(origins.select(*POINT_COLUMNS).distinct().withColumns(cartesian))
    nearby_cells = _cells_in_radius(
        points.withColumn("reach", F.lit(radius_m + TIE_MARGIN_M)), cell_sizes
    ).select(*CELL_COLUMNS)
    nearby_places = filter_by_keys(
        _assign_grid_cells(
            places.select("id", *POINT_COLUMNS).withColumns(cartesian), cell_sizes[-1:]
        ),
        nearby_cells,
    )
    # Places with the same coordinates tie on distance, so only the first k by id can be selected.
    candidates = stage(
        top_per_key(
            nearby_places.drop(*CELL_COLUMNS), POINT_COLUMNS, ["id"], k, "rank"
        ).drop("rank")
    )

    search_radii = _with_search_radius(
        stage(_assign_grid_cells(points, cell_sizes)),
        _assign_grid_cells(candidates, cell_sizes),
        k,
        radius_m,
    )
    search_cells, used_sizes_mask = stage_with_count(
        _cells_in_radius(search_radii, cell_sizes), F.bit_or("side")
    )
    candidate_cells = _assign_grid_cells(
        candidates, [size for size in cell_sizes if size & used_sizes_mask]
    ).selectExpr(
        *CELL_COLUMNS,
        "id AS neighbour",
        "latitude AS other_lat",
        "longitude AS other_lon",
    )
    # Force a sort-merge join: Spark's size estimate ignores that places are replicated per grid, so it might broadcast them.
    distances = (
        skew_join(
            filter_by_keys(candidate_cells, search_cells.select(*CELL_COLUMNS)).hint(
                "merge"
            ),
            search_cells,
            CELL_COLUMNS,
        )
        .select(
            *POINT_COLUMNS,
            "neighbour",
            geo.distance_m(*POINT_COLUMNS, "other_lat", "other_lon").alias(
                "distance_m"
            ),
        )
        .filter(F.col("distance_m") <= radius_m)
    )
    order_by = [F.floor(F.col("distance_m") * 100 + 0.5), "neighbour"]
    nearest = top_per_key(distances, POINT_COLUMNS, order_by, k, "point_rank")
    neighbours = skew_join(
        origins.select("id", *POINT_COLUMNS), nearest, POINT_COLUMNS
    ).filter("id != neighbour")
    ranked = top_per_key(neighbours, ["id"], ["point_rank"], count, "rank")
    return ranked.select("id", "rank", "neighbour", "distance_m")


def _assign_grid_cells(points: DataFrame, cell_sizes: list[int]) -> DataFrame:
    cells = {f"cell_{axis}": F.expr(f"int(floor({axis} / side))") for axis in AXES}
    return points.withColumn(
        "side", F.explode(F.lit(cell_sizes).cast("array<int>"))
    ).withColumns(cells)


def _with_search_radius(
    points: DataFrame, places: DataFrame, k: int, radius_m: float
) -> DataFrame:
    """Bound each point's search radius by the far corner of the tightest bounding box with at least `k` places."""
    bounds = [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in AXES
        for agg in ("min", "max")
    ]
    nearby_places = filter_by_keys(places, points.select(*CELL_COLUMNS))
    boxes = (
        nearby_places.groupBy(*CELL_COLUMNS)
        .agg(F.count("*").alias("places"), *bounds)
        .filter(F.col("places") >= k)
    )
    max_distance_sq = " + ".join(
        f"pow(greatest({axis} - min_{axis}, max_{axis} - {axis}), 2)" for axis in AXES
    )
    search_radius = (
        F.least(F.sqrt(F.min(F.expr(max_distance_sq))), F.lit(radius_m)) + TIE_MARGIN_M
    )
    return (
        skew_join(points, boxes, CELL_COLUMNS, "left")
        .groupBy(*POINT_COLUMNS, *AXES)
        .agg(search_radius.alias("reach"))
    )


def _cells_in_radius(points: DataFrame, cell_sizes: list[int]) -> DataFrame:
    """Return the cells to search (at most three per axis) on the finest grid whose cell size is at least `reach`."""
    cells = points.withColumn(
        "side",
        F.array_min(F.filter(F.lit(cell_sizes), lambda size: size >= F.col("reach"))),
    )
    for axis in AXES:
        cell_range = f"sequence(int(floor(({axis} - reach) / side)), int(floor(({axis} + reach) / side)))"
        cells = cells.withColumn(f"cell_{axis}", F.explode(F.expr(cell_range)))
    return cells.select(*CELL_COLUMNS, *POINT_COLUMNS)

"""Geospatial datasets for registry maps: tile counts, nearest neighbours and activity zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.functions import geo
from orgweave.operators.components import connected_components
from orgweave.operators.joins import skew_join
from orgweave.operators.neighbours import find_nearest_neighbours
from orgweave.sources.scratch import stage

# Columns of the deduplicated records required for maps.
RECORD_COLUMNS = ("siret", "status", "is_association", "latitude", "longitude")

MAX_MERCATOR_LATITUDE = 85
CELLS_PER_DEGREE = 100


def count_sites_per_tile(
    records: DataFrame, min_zoom: int = 5, max_zoom: int = 16
) -> DataFrame:
    """Count sites per Web Mercator tile at `max_zoom`, then roll the counts up to each lower zoom level."""
    measures = {
        "sites": F.count("*"),
        "open_sites": F.count_if(F.col("status") == "open"),
        "association_sites": F.count_if("is_association"),
    }
    max_zoom_counts = (
        records.filter(
            F.col("latitude").between(-MAX_MERCATOR_LATITUDE, MAX_MERCATOR_LATITUDE)
        )
        .groupBy(
            geo.tile_x("longitude", max_zoom).alias("x"),
            geo.tile_y("latitude", max_zoom).alias("y"),
        )
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return (
        max_zoom_counts.withColumn(
            "zoom", F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom)))
        )
        .withColumns(
            {
                f"tile_{axis}": F.expr(f"shiftright({axis}, {max_zoom} - zoom)")
                for axis in "xy"
            }
        )
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def find_nearest_open_sites(
    records: DataFrame, sirets: DataFrame, k: int = 5, radius_m: float = 1000
) -> DataFrame:
    """Return the `k` nearest open sites within `radius_m` metres of each given SIRET."""
    geocoded_sites = stage(
        records.filter("latitude IS NOT NULL").selectExpr(
            "siret AS id", "status", "latitude", "longitude"
        )
    )
    query_points = geocoded_sites.join(
        sirets.selectExpr("siret AS id").distinct(), "id", "left_semi"
    )
    neighbours = find_nearest_neighbours(
        stage(query_points), geocoded_sites.filter("status = 'open'"), k, radius_m
    )
    return neighbours.toDF("siret", "neighbour_rank", "neighbour_siret", "distance_m")


def activity_zones(records: DataFrame, min_sites: int = 3) -> DataFrame:
    """Cluster adjacent grid cells that each have at least `min_sites` open sites into zones."""
    dense_cells = stage(
        records.filter("status = 'open' AND latitude IS NOT NULL")
        .selectExpr(
            f"int(floor({CELLS_PER_DEGREE} * double(latitude))) AS cell_y",
            f"int(floor({CELLS_PER_DEGREE} * double(longitude))) AS cell_x",
        )
        .groupBy("cell_y", "cell_x")
        .agg(F.count("*").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    # Node IDs are in row-major order, so the minimum ID is the minimum (cell_y, cell_x). Cells are adjacent if
    # they share a corner, and each corner uses the ID of the cell to its upper right.
    row_stride = 2 * 360 * CELLS_PER_DEGREE
    cells = dense_cells.withColumn(
        "node", F.col("cell_y").cast("long") * row_stride + F.col("cell_x")
    )
    corners = F.array(
        *(F.col("node") + offset for offset in (0, 1, row_stride, row_stride + 1))
    )
    clustered_cells = stage(
        cells.join(
            connected_components(cells.withColumn("key", F.explode(corners))), "node"
        )
    )
    is_root = F.col("node") == F.col("component")
    zones = clustered_cells.groupBy("component").agg(
        F.min(F.when(is_root, F.col("cell_y"))).alias("zone_y"),
        F.min(F.when(is_root, F.col("cell_x"))).alias("zone_x"),
        F.count("*").alias("zone_cells"),
        F.sum("sites").alias("zone_sites"),
    )
    return skew_join(
        clustered_cells.select("component", *dense_cells.columns), zones, "component"
    ).drop("component")

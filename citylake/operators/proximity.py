"""Distance-based clustering of points that avoids all-pairs comparisons in dense areas.

Points are bucketed into grid cells small enough that any two points in a cell are within the distance threshold. The
problem then reduces to finding the neighbouring cells that contain at least one pair within the threshold. Each cell
pair is tested using bounding boxes and one sample point per cell; only inconclusive pairs are subdivided and retested.
Every step is an equi-join with bounded fan-out per box, regardless of how many points the box contains.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, struct

from citylake.frames import union_all
from citylake.functions.geo import EARTH_RADIUS_KM, to_cartesian_km
from citylake.joins import salted_left_join
from citylake.operators.graph import connected_components
from citylake.operators.grid import AXES, cube, explode_neighbouring_cells
from citylake.scratch import materialize

# A power of two, so that smaller boxes nest exactly in larger ones.
_SUBDIVISIONS_PER_AXIS = 4
# Precision limit of Earth-centred Cartesian coordinates, in kilometres.
_RESOLUTION_KM = 1e-13

_SAMPLE_DISTANCE_SQUARED = " + ".join(f"pow(a.{axis} - b.{axis}, 2)" for axis in AXES)
_BOX_DISTANCE_SQUARED = " + ".join(
    f"pow(greatest(a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis}, 0), 2)"
    for axis in AXES
)


def group_by_proximity(points: DataFrame, key: str, distance_km: float) -> DataFrame:
    """Cluster points connected by great-circle hops of at most ``distance_km``.

    Returns each point's ``key`` and ``group_id``, the minimum key in its cluster. Points must have a unique ``key``, a
    ``latitude`` and a ``longitude``. A point with a null coordinate forms its own cluster.
    """
    if distance_km <= 0:
        raise ValueError("the distance must be positive")
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(distance_km / (2 * EARTH_RADIUS_KM))
    cell_size = chord_km / 2
    has_coordinates = expr("latitude IS NOT NULL AND longitude IS NOT NULL")
    positions = points.withColumns(to_cartesian_km("latitude", "longitude"))
    positions = materialize(
        positions.select(col(key).alias("id"), *AXES, has_coordinates.alias("located")),
        "positions",
    )
    valid_positions = positions.filter("located")

    cells = materialize(_compute_bounding_boxes(valid_positions, cell_size), "cells")
    components = connected_components(
        _find_connected_cells(valid_positions, cells, cell_size, chord_km)
    )
    cell_groups = cells.select("cube", col("id").alias("node")).join(
        components, "node", "left"
    )
    grouped = salted_left_join(
        valid_positions.withColumn("cube", cube(cell_size)), cell_groups, "cube"
    )
    singletons = positions.filter("NOT located").select(
        "id", col("id").alias("group_id")
    )
    return (
        grouped.selectExpr("id", "coalesce(component, node) AS group_id")
        .unionByName(singletons)
        .toDF(key, "group_id")
    )


def _compute_bounding_boxes(positions: DataFrame, cell_size: float) -> DataFrame:
    """Compute the bounding box of each non-empty cell, keeping its lowest-id point as a sample."""
    return positions.groupBy(cube(cell_size).alias("cube")).agg(
        F.min("id").alias("id"),
        *(min_by(axis, "id").alias(axis) for axis in AXES),
        *(F.min(axis).alias(f"min_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in AXES),
    )


def _find_neighbouring_cells(cells: DataFrame, reach: float) -> DataFrame:
    """Return the unique cell pairs whose sample points may be within ``reach`` along every axis."""
    boxes = cells.withColumn("box", struct("*"))
    left = boxes.select(cube(2 * reach).alias("block"), col("box").alias("a"))
    right = explode_neighbouring_cells(boxes, "block", reach, 2 * reach).select(
        "block", col("box").alias("b")
    )
    # Use a sort-merge join: cells per block are bounded, so there is no skew, and Spark would underestimate the broadcast size.
    pairs = left.hint("merge").join(right, "block")
    return pairs.filter("a.id < b.id").selectExpr(
        "a.id AS cell_a", "b.id AS cell_b", "a", "b"
    )


def _subdivide_box_pairs(
    pairs: DataFrame, positions: DataFrame, cell_size: float
) -> DataFrame:
    """Expand each pair of boxes at the given cell size into all pairs of their child boxes."""
    parent_keys = pairs.selectExpr("explode(array(a.cube, b.cube)) AS parent")
    matched_positions = positions.withColumn("parent", cube(cell_size)).join(
        parent_keys, "parent", "left_semi"
    )
    child_boxes = _compute_bounding_boxes(
        matched_positions, cell_size / _SUBDIVISIONS_PER_AXIS
    ).select(cube(cell_size).alias("parent"), struct("*").alias("part"))
    for box_col in ("a", "b"):
        parents = pairs.withColumn("parent", col(f"{box_col}.cube")).drop(box_col)
        pairs = parents.join(
            child_boxes.withColumnRenamed("part", box_col), "parent"
        ).drop("parent")
    return pairs


def _find_connected_cells(
    positions: DataFrame, cells: DataFrame, cell_size: float, chord_km: float
) -> DataFrame:
    """Return edges ``(a, b)`` between cells with points at most ``chord_km`` apart, keyed by each cell's lowest id."""
    pairs = _find_neighbouring_cells(cells, reach=chord_km + 2 * cell_size)
    edge_dfs = []
    while True:
        candidates = pairs.filter(expr(_BOX_DISTANCE_SQUARED) <= chord_km**2)
        tested_pairs = materialize(
            candidates.withColumn(
                "close", expr(_SAMPLE_DISTANCE_SQUARED) <= chord_km**2
            ),
            "pairs",
        )
        edges = tested_pairs.filter("close").select("cell_a", "cell_b")
        edge_dfs.append(edges)
        unresolved_pairs = tested_pairs.filter("NOT close").join(
            edges, ["cell_a", "cell_b"], "left_anti"
        )
        if cell_size < _RESOLUTION_KM or unresolved_pairs.isEmpty():
            return union_all(edge_dfs).toDF("a", "b")
        pairs = _subdivide_box_pairs(unresolved_pairs, positions, cell_size)
        cell_size /= _SUBDIVISIONS_PER_AXIS

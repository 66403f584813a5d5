"""Nearest-neighbour search within a radius, anywhere on the globe, without all-pairs comparison in dense areas."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fibrescout.functions.geo import arc_length, to_cartesian
from fibrescout.operators.grouping import union_by_name
from fibrescout.operators.joins import skew_join
from fibrescout.storage import materialize

# Cells with more points than this are subdivided before being joined to query points.
POINTS_PER_CELL = 256

_AXES = ("x", "y", "z")
_DIVISIONS = 4

# Distances are compared in whole millimetres, so a point this much farther away may still tie.
_TOLERANCE_M = 0.002


def find_nearest_within_radius(
    query_points: DataFrame, candidates: DataFrame, radius_m: float
) -> DataFrame:
    """Return each query point's ``id``, ``nearest_id`` and ``distance_m``, with nulls if no candidate is in range.

    Both inputs have ``id``, ``latitude`` and ``longitude``. Distances are great-circle metres rounded to three
    decimal places, and ties go to the smallest ID.

    Points are indexed in a grid of cubic cells twice the radius wide, so each query point probes eight. Dense
    cells are subdivided repeatedly, pruning subcells that cannot contain the query point's nearest neighbour.
    """
    search_radius = radius_m + _TOLERANCE_M
    width = 2 * search_radius
    distinct_points = candidates.groupBy("latitude", "longitude").agg(
        F.min("id").alias("nearest_id")
    )
    points = materialize(
        _to_cartesian(distinct_points, "nearest_id", "to").withColumn(
            "cell", _grid_cell_hash(width)
        ),
        "points",
    )
    probes = _to_cartesian(query_points, "id", "from").withColumns(
        {"bound": F.lit(search_radius), "cell": _explode_neighbour_cells(search_radius)}
    )

    pairs = []
    while width > _TOLERANCE_M:
        dense_cells = (
            points.groupBy("cell")
            .count()
            .filter(F.col("count") > POINTS_PER_CELL)
            .select("cell")
        )
        if dense_cells.isEmpty():
            break
        pairs.append(
            skew_join(
                probes,
                skew_join(points, dense_cells, ["cell"], "left_anti"),
                ["cell"],
                "left",
            )
        )
        width /= _DIVISIONS
        dense_points = skew_join(points, dense_cells, ["cell"], "left_semi")
        points = materialize(
            dense_points.withColumns(
                {"parent": F.col("cell"), "cell": _grid_cell_hash(width)}
            ),
            "points",
        )
        probes = materialize(_refine_probes(probes, points), "probes")
    pairs.append(skew_join(probes, points, ["cell"], "left"))

    distance = F.round(
        arc_length(
            _euclidean_norm(
                F.col(f"to_{axis}") - F.col(f"from_{axis}") for axis in _AXES
            )
        ),
        3,
    )
    in_range = F.when(
        F.col("distance_m") <= radius_m, F.struct("distance_m", "nearest_id")
    )
    nearest = (
        union_by_name(pairs)
        .withColumn("distance_m", distance)
        .groupBy("id")
        .agg(F.min(in_range).alias("best"))
    )
    return nearest.select("id", "best.nearest_id", "best.distance_m")


def _to_cartesian(points: DataFrame, key: str, prefix: str) -> DataFrame:
    position = to_cartesian(
        F.col("latitude").cast("double"), F.col("longitude").cast("double")
    )
    return points.select(
        key, *(coord.alias(f"{prefix}_{axis}") for axis, coord in position.items())
    )


def _grid_cell_hash(width: float) -> Column:
    """Hash a candidate's grid cell. Collisions only add extra pairs, which the distance check discards."""
    return F.xxhash64(*(F.floor(F.col(f"to_{axis}") / width) for axis in _AXES))


def _explode_neighbour_cells(search_radius: float) -> Column:
    """Emit one row for each of the eight cells that may lie within ``search_radius`` of a query point."""
    min_indices = [
        F.floor((F.col(f"from_{axis}") - search_radius) / (2 * search_radius))
        for axis in _AXES
    ]

    def hash_cell(corner: Column) -> Column:
        return F.xxhash64(
            *(
                index + F.getbit(corner, F.lit(bit))
                for bit, index in enumerate(min_indices)
            )
        )

    return F.explode(F.transform(F.sequence(F.lit(0), F.lit(7)), hash_cell))


def _refine_probes(probes: DataFrame, points: DataFrame) -> DataFrame:
    """Expand each probe to its subcells, pruning those whose bounding box cannot contain the nearest point."""
    bounding_boxes = points.groupBy("parent", "cell").agg(
        *(F.min(f"to_{axis}").alias(f"low_{axis}") for axis in _AXES),
        *(F.max(f"to_{axis}").alias(f"high_{axis}") for axis in _AXES),
    )
    gaps = [
        (F.expr(f"low_{axis} - from_{axis}"), F.expr(f"from_{axis} - high_{axis}"))
        for axis in _AXES
    ]
    min_distance = _euclidean_norm(
        F.greatest(below, above, F.lit(0.0)) for below, above in gaps
    )
    max_distance = _euclidean_norm(F.least(below, above) for below, above in gaps)
    upper_bound = F.least(
        "bound", F.min(max_distance).over(Window.partitionBy("id")) + _TOLERANCE_M
    )
    subcell_probes = skew_join(
        probes.withColumnRenamed("cell", "parent"), bounding_boxes, ["parent"]
    )
    return (
        subcell_probes.withColumn("bound", upper_bound)
        .filter(min_distance <= F.col("bound"))
        .select(*probes.columns)
    )


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))

"""Network expansion analysis: nearest available fibre and geographic clusters of unserved companies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibrescout.functions.geo import is_valid_point
from fibrescout.functions.parsing import read_coordinate
from fibrescout.operators.graph import connected_components, relabel
from fibrescout.operators.joins import skew_join
from fibrescout.operators.nearest import find_nearest_within_radius
from fibrescout.plans.inventory import ADDRESS_COLUMN, parse_ports
from fibrescout.plans.registry import with_registry_keys
from fibrescout.plans.sites import compute_site_states
from fibrescout.storage import materialize
from fibrescout.vocabulary import AVAILABLE

# Grid cells are 0.001 degrees wide. Cell IDs are row-major, with padding in each row,
# so that IDs sort by (row, column) and adjacency never wraps from one row to the next.
_CELLS_PER_DEGREE = 1000
_ROW_LENGTH = 1_000_000

# Cells are partitioned into square tiles of this many per side, so most edges stay within a partition.
_TILE_SIDE = 256


def _entries_with_coordinates(registry: DataFrame) -> DataFrame:
    coords = {
        "latitude": read_coordinate(F.col("latitud")),
        "longitude": read_coordinate(F.col("longitud")),
    }
    return with_registry_keys(registry).withColumns(coords).dropna(subset="address_id")


def _has_valid_point() -> Column:
    return is_valid_point(F.col("latitude"), F.col("longitude"))


def _address_points(df: DataFrame) -> DataFrame:
    """Return the minimum valid (latitude, longitude) per address, dropping addresses that have none."""
    # A filter would be pushed down to the scan and parse each coordinate three more times.
    min_point = F.min(F.when(_has_valid_point(), F.struct("latitude", "longitude")))
    return (
        df.groupBy("address_id")
        .agg(min_point.alias("point"))
        .dropna()
        .select("address_id", "point.*")
    )


def nearest_fibre(
    inventory: DataFrame, registry: DataFrame, radius_m: float = 200.0
) -> DataFrame:
    """Find the nearest address with an available site for each company address outside the network."""
    has_available_site = F.bool_or(F.col("estado_fibra") == AVAILABLE).alias("open")
    network = materialize(
        compute_site_states(inventory).groupBy("address_id").agg(has_available_site),
        "addresses",
    )
    ports = (
        parse_ports(inventory)
        .select(ADDRESS_COLUMN, "latitud", "longitud")
        .toDF("address_id", "latitude", "longitude")
    )
    available = _address_points(ports).join(
        network.filter("open"), "address_id", "left_semi"
    )
    unserved = _address_points(_entries_with_coordinates(registry)).join(
        network, "address_id", "left_anti"
    )
    nearest = find_nearest_within_radius(
        *(df.withColumnRenamed("address_id", "id") for df in (unserved, available)),
        radius_m,
    )
    return nearest.toDF("address_id", "nearest_address_id", "distance_m")


def unserved_zones(inventory: DataFrame, registry: DataFrame) -> DataFrame:
    """Assign each grid cell containing an unserved company to a zone of adjacent cells.

    A zone is identified by its minimum cell ID. Its cell and company counts rank it as a rollout candidate.
    """
    network = compute_site_states(inventory).select("address_id").distinct()
    companies = _entries_with_coordinates(registry).filter(
        F.isnotnull("rut") & _has_valid_point()
    )
    unserved = skew_join(companies, network, ["address_id"], "left_anti")
    row, column = (
        F.floor(F.col(coord) * _CELLS_PER_DEGREE).cast("bigint")
        for coord in ("latitude", "longitude")
    )
    company_cells = materialize(
        unserved.select("rut", (row * _ROW_LENGTH + column).alias("cell")).distinct(),
        "cells",
    )

    labels = connected_components(
        _find_adjacent_cells(company_cells.select("cell").distinct())
    )
    zoned = relabel(company_cells.withColumn("zone", F.col("cell")), "zone", labels)
    zones = zoned.groupBy("zone").agg(
        F.min("cell").alias("first_cell"),
        F.count_distinct("cell").alias("zone_cells"),
        F.count_distinct("rut").alias("zone_companies"),
    )
    return skew_join(zoned.select("cell", "zone").distinct(), zones, ["zone"]).select(
        *_row_and_column("cell", "cell"),
        *_row_and_column("first_cell", "zone"),
        "zone_cells",
        "zone_companies",
    )


def _find_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Return one row per pair of occupied cells that share a side or a corner."""
    forward_neighbours = F.array(
        *(
            F.col("cell") + offset
            for offset in (1, _ROW_LENGTH - 1, _ROW_LENGTH, _ROW_LENGTH + 1)
        )
    )
    pairs = cells.withColumn("neighbour", F.explode(forward_neighbours)).join(
        cells.toDF("neighbour"), "neighbour", "left_semi"
    )
    row, column = _row_and_column("cell", "cell")
    return pairs.repartition(F.floor(row / _TILE_SIDE), F.floor(column / _TILE_SIDE))


def _row_and_column(cell_col: str, prefix: str) -> tuple[Column, Column]:
    row = F.floor((F.col(cell_col) + _ROW_LENGTH // 2) / _ROW_LENGTH)
    return row.cast("int").alias(f"{prefix}_y"), (
        F.col(cell_col) - row * _ROW_LENGTH
    ).cast("int").alias(f"{prefix}_x")

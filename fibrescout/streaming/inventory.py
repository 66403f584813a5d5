"""Streaming jobs for the inventory feed."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fibrescout.functions.parsing import read_integer
from fibrescout.plans.inventory import (
    ADDRESS_COLUMN,
    LINE_COLUMN,
    UNIT_COLUMN,
    parse_ports,
)
from fibrescout.sinks.batches import KeyedTable
from fibrescout.sources.definitions import INVENTORY
from fibrescout.streaming.feeds import FeedJob

# Maps each running count column to the SQL predicate for the rows it counts.
_COUNT_CONDITIONS = {
    "row_count": "true",
    "occupied_rows": f"{LINE_COLUMN} <> ''",
    "vacant_rows": f"{LINE_COLUMN} = ''",
    "unknown_rows": f"{LINE_COLUMN} IS NULL",
    "unplaced_rows": f"{ADDRESS_COLUMN} IS NULL OR {UNIT_COLUMN} IS NULL",
}


def count_occupancy(ports: DataFrame) -> DataFrame:
    """Count ports that are occupied, vacant, unknown or missing a site key, per snapshot and district."""
    counts = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in _COUNT_CONDITIONS.items()
    )
    return ports.groupBy("load_date", "comuna").agg(*counts)


def build_line_records(inventory: DataFrame) -> DataFrame:
    """Return each line's first and last seen dates, with the minimum (site, capacity) from its latest snapshot."""
    value_columns = {
        "address_id": read_integer(F.col(ADDRESS_COLUMN)),
        "unit_id": read_integer(F.col(UNIT_COLUMN)),
        "vacancia": F.col("osp_eqpt_disponibles"),
    }
    # Bitwise NOT reverses the integer sort order while nulls still sort lowest, so the max struct
    # is the latest row, with ties broken by the smallest values (nulls last).
    latest = F.max(
        F.struct(
            "load_date", *(F.bitwise_not(name).alias(name) for name in value_columns)
        )
    )
    return (
        inventory.filter("osp_areatel <> ''")
        .withColumns(value_columns)
        .groupBy(F.col("osp_areatel").alias("line"))
        .agg(
            F.min("load_date").alias("first_seen"),
            latest["load_date"].alias("last_seen"),
            F.size(F.collect_set("load_date")).alias("snapshots"),
            *(F.bitwise_not(latest[name]).alias(name) for name in value_columns),
        )
    )


class InventoryIngest(FeedJob):
    """Append incoming ports to the typed table ``<root>/ports`` and maintain running occupancy counts.

    The file sink's metadata log makes each append exactly-once. The counts stream from that table rather than
    the feed, so the two stay consistent. The aggregation state has one entry per snapshot and district.
    """

    sources = (INVENTORY,)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.ports_folder = f"{root}/ports"
        schema = ", ".join(
            [
                "load_date date, comuna string",
                *(f"{name} bigint" for name in _COUNT_CONDITIONS),
            ]
        )
        self._counts = KeyedTable(
            spark, f"{root}/occupancy", schema, ["load_date", "comuna"]
        )

    def writers(self, inventory: DataFrame) -> Iterator[tuple[str, DataStreamWriter]]:
        ports = parse_ports(inventory, "load_date")
        yield "ports", ports.writeStream.format("parquet").partitionBy(
            "load_date"
        ).option("path", self.ports_folder)
        ingested = self.spark.readStream.schema(ports.schema).parquet(self.ports_folder)
        yield "occupancy", count_occupancy(ingested).writeStream.outputMode(
            "update"
        ).foreachBatch(self._counts.upsert)

    def result(self) -> DataFrame:
        return self._counts.read()


class LineTracker(FeedJob):
    """Upsert the latest record for each line. A micro-batch's cost depends only on the lines it contains."""

    sources = (
        INVENTORY.needing(
            "osp_areatel",
            ADDRESS_COLUMN,
            UNIT_COLUMN,
            "osp_eqpt_disponibles",
            "load_date",
        ),
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = """line string, first_seen date, last_seen date, snapshots int, address_id int, unit_id int,
            vacancia int"""
        self._lines = KeyedTable(spark, f"{root}/lines", schema, ["line"])

    def writers(self, inventory: DataFrame) -> Iterator[tuple[str, DataStreamWriter]]:
        yield "lines", build_line_records(inventory).writeStream.outputMode(
            "update"
        ).foreachBatch(self._lines.upsert)

    def result(self) -> DataFrame:
        return self._lines.read()

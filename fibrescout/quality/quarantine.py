"""Quarantine inventory rows that the daily job drops or cannot fully parse."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibrescout import storage
from fibrescout.functions.parsing import read_coordinate, read_integer
from fibrescout.session import run_concurrently


def quarantine_reasons() -> Column:
    """Return a raw inventory row's failed checks as a comma-separated string, empty if the row is valid."""

    def is_unparseable(column_name: str, parse: Callable[[Column], Column]) -> Column:
        return F.isnotnull(column_name) & parse(F.col(column_name)).isNull()

    failure_conditions = {
        "null_line": F.isnull("osp_areatel"),
        "bad_address": read_integer(F.col("id_direccion_xygo")).isNull(),
        "bad_unit": read_integer(F.col("id_dependencia_xygo")).isNull(),
        "bad_project": is_unparseable("osp_idavba", read_integer),
        "bad_coordinate": is_unparseable("osp_lat", read_coordinate)
        | is_unparseable("osp_lon", read_coordinate),
    }
    return F.concat_ws(
        ",",
        *(
            F.when(condition, reason)
            for reason, condition in failure_conditions.items()
        ),
    )


def quarantine_inventory(inventory: DataFrame, root: str) -> DataFrame:
    """Split a snapshot into ``<root>/clean`` and ``<root>/quarantine``, overwriting both, and return the latter.

    Invalid rows are stored in full with their ``reasons``, so they can be fixed and redelivered.
    """
    spark = inventory.sparkSession
    validated = inventory.withColumn("reasons", quarantine_reasons())
    outputs = {
        "quarantine": validated.filter("reasons <> ''"),
        "clean": validated.filter("reasons = ''").drop("reasons"),
    }
    run_concurrently(
        spark,
        lambda name: storage.write_with_success_marker(outputs[name], f"{root}/{name}"),
        outputs,
    )
    return spark.read.schema(validated.schema).parquet(f"{root}/quarantine")

"""Daily market size metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.plans.inventory import ADDRESS_COLUMN, UNIT_COLUMN
from fibrescout.sinks.day_folders import DAY_COLUMNS


def market_by_day(history: DataFrame) -> DataFrame:
    """Count rows, companies, sites and companies with the free-month offer, per daily partition and segment."""
    return history.groupBy(*DAY_COLUMNS, "segmento").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("rut").alias("companies"),
        F.count_distinct(ADDRESS_COLUMN, UNIT_COLUMN).alias("sites"),
        F.count_distinct(F.when(F.col("mes_gratis") == 1, F.col("rut"))).alias(
            "free_month_companies"
        ),
    )

"""Streaming jobs that consume the subscription feed."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fibrescout.functions.rules import load_month
from fibrescout.plans.subscriptions import (
    HOLDER_KEY,
    get_active_subscriptions,
    aggregate_line_products,
)
from fibrescout.sinks.batches import BatchTable, KeyedTable, MonthlyLog
from fibrescout.sources.definitions import INVENTORY, SUBSCRIPTIONS
from fibrescout.streaming.feeds import FeedJob


class ProductListAggregator(FeedJob):
    """Maintain each line's monthly product and speed lists as daily files arrive."""

    sources = (SUBSCRIPTIONS,)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        string_cols = [*HOLDER_KEY, "productos_contratados", "velocidad_contratada"]
        schema = ", ".join(
            ["load_month date", *(f"{name} string" for name in string_cols)]
        )
        self._lists = KeyedTable(
            spark, f"{root}/lists", schema, ["load_month", *HOLDER_KEY]
        )

    def writers(
        self, subscriptions: DataFrame
    ) -> Iterator[tuple[str, DataStreamWriter]]:
        product_lists = aggregate_line_products(subscriptions, load_month())
        yield "lists", product_lists.writeStream.outputMode("update").foreachBatch(
            self._lists.upsert
        )

    def result(self) -> DataFrame:
        return self._lists.read()


class BillingMatcher(FeedJob):
    """Match the snapshot dates on which a line appears on a port with its billing dates.

    Rows can arrive arbitrarily late, so a stream-stream join could never evict state. Observations are stored
    in a table compacted by month instead, and each micro-batch reads only the months within its lag window.
    """

    sources = (
        INVENTORY.needing("osp_areatel", "load_date"),
        SUBSCRIPTIONS.needing("service_id", "valid_ind", "load_date"),
    )

    def __init__(self, spark: SparkSession, root: str, max_lag_days: int = 14):
        super().__init__(spark, root)
        self.max_lag_days = max_lag_days
        self._sightings = MonthlyLog(
            spark, f"{root}/sightings", "line string, billed boolean, load_date date"
        )
        self._matches = BatchTable(
            spark,
            f"{root}/matches",
            "line string, snapshot_date date, billing_date date, lag_days int",
        )

    def writers(
        self, inventory: DataFrame, subscriptions: DataFrame
    ) -> Iterator[tuple[str, DataStreamWriter]]:
        inventory_lines = inventory.selectExpr(
            "osp_areatel AS line", "false AS billed", "load_date"
        )
        billed_lines = get_active_subscriptions(subscriptions).selectExpr(
            "service_id AS line", "true AS billed", "load_date"
        )
        observations = (
            inventory_lines.unionByName(billed_lines)
            .filter("line <> ''")
            .withColumn("month", _format_month("load_date"))
        )
        yield "matches", observations.writeStream.foreachBatch(self._match)

    def result(self) -> DataFrame:
        return self._matches.read()

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the micro-batch's new observations, then the matches with a new observation on at least one side."""
        existing_df = self._sightings.read_before(
            batch_id, self._months_in_reach(batch_df)
        )
        self._sightings.append(
            batch_df.distinct().join(existing_df, existing_df.columns, "left_anti"),
            batch_id,
        )
        new_df = self._sightings.read_batch(batch_id)
        self._matches.append(
            self._pairs(new_df, existing_df.union(new_df)).union(
                self._pairs(existing_df, new_df)
            ),
            batch_id,
        )

    def _months_in_reach(self, batch_df: DataFrame) -> list[str]:
        lags = F.explode(
            F.sequence(F.lit(-self.max_lag_days), F.lit(self.max_lag_days))
        )
        dates_with_lags = (
            batch_df.select("load_date").distinct().withColumn("lag", lags)
        )
        return dates_with_lags.agg(
            F.collect_set(_format_month(F.date_add("load_date", "lag")))
        ).first()[0]

    def _pairs(self, inventory_side: DataFrame, billing_side: DataFrame) -> DataFrame:
        """Join on line within ``max_lag_days``. Each side is deduplicated to at most one row per line and day."""
        inventory_lines = inventory_side.filter("NOT billed").selectExpr(
            "line", "load_date AS snapshot_date"
        )
        billed_lines = billing_side.filter("billed").selectExpr(
            "line", "load_date AS billing_date"
        )
        pairs = inventory_lines.join(billed_lines, "line").withColumn(
            "lag_days", F.datediff("billing_date", "snapshot_date")
        )
        return pairs.filter(F.abs("lag_days") <= self.max_lag_days)


def _format_month(date_col: Column | str) -> Column:
    return F.date_format(date_col, "yyyy-MM")

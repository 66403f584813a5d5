"""Replay stored tables through a streaming job for backfills or testing."""

from pyspark.sql import DataFrame

from fibrescout import storage
from fibrescout.session import run_concurrently
from fibrescout.sources.base import Sources
from fibrescout.sources.definitions import Source
from fibrescout.streaming.feeds import FeedJob, read_feed


def replay_feeds(job: FeedJob, tables: Sources, deliveries: int = 3) -> DataFrame:
    """Replay all rows of the job's sources in ``deliveries`` increments and return the job's result.

    The job stops after each delivery and resumes from its checkpoint for the next. Rows are assigned to
    deliveries round-robin, so part of every load arrives late and duplicates are spread across deliveries.
    """
    spark = job.spark
    root = storage.create_scratch_folder(spark, "feeds")

    def stage_source(source: Source) -> None:
        delivery_expr = f"monotonically_increasing_id() % {deliveries} AS delivery"
        df = tables.table(source).selectExpr(*source.columns, delivery_expr)
        df.write.parquet(f"{root}/waiting/{source.name}", partitionBy="delivery")
        storage.make_folder(spark, f"{root}/arrived/{source.name}")

    run_concurrently(spark, stage_source, job.sources)
    feeds = [
        read_feed(spark, f"{root}/arrived/{source.name}", source)
        for source in job.sources
    ]
    for delivery in range(deliveries):
        for partition in (
            f"{source.name}/delivery={delivery}" for source in job.sources
        ):
            if storage.exists(spark, f"{root}/waiting/{partition}"):
                storage.rename(
                    spark, f"{root}/waiting/{partition}", f"{root}/arrived/{partition}"
                )
        job.catch_up(*feeds)
    return job.result()

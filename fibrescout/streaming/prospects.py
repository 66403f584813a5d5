"""Emit new prospects as they appear in the registry feed."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fibrescout.functions.rules import free_month_flag
from fibrescout.operators.joins import skew_join
from fibrescout.plans.companies import get_target_companies
from fibrescout.plans.registry import get_company_sites
from fibrescout.plans.rivals import aggregate_rivals_by_address
from fibrescout.plans.sites import compute_site_states
from fibrescout.sinks.batches import BatchTable
from fibrescout.sources.definitions import REGISTRY
from fibrescout.storage import materialize, drop_scratch_tables
from fibrescout.streaming.feeds import FeedJob
from fibrescout.vocabulary import SITE_KEY


class ProspectAnnouncer(FeedJob):
    """Append each prospect to ``<root>/prospects`` the first time the registry lists it at a fibre site.

    The stream keeps one state entry per company and site, so a micro-batch's cost scales with its own size and
    earlier output is never read. Sites and target companies are materialized once, when the job is initialized.
    """

    sources = (REGISTRY.needing("rut_cliente", "id_direccion", "id_dependencia"),)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inventory: DataFrame,
        segments: DataFrame,
        rivals: DataFrame,
    ):
        super().__init__(spark, root)
        sites_with_rivals = skew_join(
            compute_site_states(inventory),
            aggregate_rivals_by_address(rivals),
            ["address_id"],
            "left",
        )
        sites = sites_with_rivals.select(
            *SITE_KEY, "estado_fibra", free_month_flag().alias("mes_gratis")
        )
        self._sites = materialize(sites, "sites")
        self._companies = materialize(get_target_companies(segments), "companies")
        schema = "rut string, address_id int, unit_id int, segmento string, estado_fibra string, mes_gratis int"
        self._announced = BatchTable(spark, f"{root}/prospects", schema)

    def writers(self, registry: DataFrame) -> Iterator[tuple[str, DataStreamWriter]]:
        yield "prospects", get_company_sites(registry).writeStream.foreachBatch(
            self._announce
        )

    def result(self) -> DataFrame:
        return self._announced.read()

    def _announce(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append new prospects. Materializing first runs the batch exactly once and commits its state, even on replay."""
        staged_df = materialize(batch_df, "tenancies")
        self._announced.append(
            skew_join(
                skew_join(staged_df, self._companies, ["rut"]), self._sites, SITE_KEY
            ),
            batch_id,
        )
        drop_scratch_tables(staged_df)

"""Persistent register of prospects across all pipeline runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrescout.plans.footprint import PROSPECT_KEY
from fibrescout.sinks.batches import BatchTable

_STORED_COLUMNS = """rut string, id_direccion_xygo int, id_dependencia_xygo int, seen_on array<date>,
    segmento string, mes_gratis int"""


def merge_run(register_df: DataFrame, run_df: DataFrame) -> DataFrame:
    """Upsert one run's prospects into the register and return the result.

    Each entry keeps the set of dates it was seen on and the values from the latest run. Replays are
    therefore idempotent, and a late-arriving run adds its date without overwriting newer values.
    """
    updates_df = run_df.groupBy(*PROSPECT_KEY).agg(
        F.max("fecha_proceso").alias("run_date"),
        F.min("segmento").alias("run_segmento"),
        F.max("mes_gratis").alias("run_mes_gratis"),
    )
    is_latest = F.isnull("seen_on") | (F.col("run_date") >= F.array_max("seen_on"))
    seen_dates = F.array_union(F.coalesce("seen_on", F.array()), F.array("run_date"))
    return register_df.join(updates_df, PROSPECT_KEY, "full").select(
        *PROSPECT_KEY,
        F.sort_array(F.array_compact(seen_dates)).alias("seen_on"),
        *(
            F.when(is_latest, F.col(f"run_{name}")).otherwise(F.col(name)).alias(name)
            for name in ("segmento", "mes_gratis")
        ),
    )


class ProspectRegister:
    """Versioned prospect table. A run updates nearly every entry, so each merge writes a full snapshot.

    The previous version stays readable until the new one is complete. Older versions are never read again
    and may be expired by the storage retention policy.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._versions = BatchTable(spark, root, _STORED_COLUMNS)

    def merge(self, run_df: DataFrame) -> None:
        """Upsert a run's prospects. Existing entries are never deleted."""
        latest_ids = self._versions.batches()[-1:]
        self._versions.append(
            merge_run(self._versions.read(latest_ids), run_df),
            max(latest_ids, default=-1) + 1,
        )

    def read(self, current_run: date) -> DataFrame:
        """Return one row per prospect, flagged ``active`` if it was last seen on ``current_run``."""
        last_seen = F.array_max("seen_on")
        return self._versions.read(self._versions.batches()[-1:]).select(
            *PROSPECT_KEY,
            F.array_min("seen_on").alias("first_seen"),
            last_seen.alias("last_seen"),
            F.size("seen_on").alias("runs"),
            "segmento",
            "mes_gratis",
            (last_seen == current_run).alias("active"),
        )

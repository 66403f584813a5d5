"""Fibre rollout projects."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.functions.parsing import read_date
from fibrescout.functions.rules import weeks_since


def get_project_states(projects: DataFrame, process_date: date) -> DataFrame:
    """Return each project row's state, release date and weeks since release (negative for future releases)."""
    release_date = read_date(F.col("fecha_liberacion_hp"))
    return projects.select(
        F.col("id_avba").alias("identificador"),
        F.col("estado_hp").alias("estado_despliegue"),
        release_date.alias("fecha_liberacion"),
        weeks_since(release_date, F.lit(process_date)).alias("semanas_liberacion"),
    )


def get_latest_releases(projects: DataFrame) -> DataFrame:
    """Return the latest valid release date per ``idavba``, so rescheduled projects appear only once."""
    return projects.groupBy(F.col("id_avba").try_cast("int").alias("idavba")).agg(
        F.max(read_date(F.col("fecha_liberacion_hp"))).alias("fecha_liberacion")
    )

"""The call list job does not broadcast large tables, even when they are small on disk."""

import pytest

from fibrescout.jobs.call_list import run_call_list
from fibrescout.session import default_settings
from fibrescout.sources.definitions import (
    INVENTORY,
    LEGAL_NAMES,
    PORTFOLIO,
    REGISTRY,
    RIVALS,
    SEGMENTS,
)
from fibrescout.sources.tables import TableSources
from fibrescout.vocabulary import REPORT_DATE
from tests.support import (
    collect_multiset,
    get_broadcast_row_counts,
    make_records,
    write_tables,
)

NUM_COMPANIES = 20_000


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory) -> str:
    """Source tables in which each company has one vacant site with rival coverage. Ids and names are synthetic."""
    ruts = [str(10**9 + i) for i in range(NUM_COMPANIES)]
    port_columns = (
        "id_direccion_xygo id_dependencia_xygo osp_areatel osp_eqpt_disponibles"
    )
    tables = {
        INVENTORY: make_records(port_columns, *((rut, "1", "", 1) for rut in ruts)),
        REGISTRY: make_records(
            "rut_cliente id_direccion id_dependencia",
            *((rut, rut, "1") for rut in ruts),
        ),
        RIVALS: make_records(
            "id_direccion ind_entel ind_gtd ind_vtr",
            *((int(rut), 1, 1, 1) for rut in ruts),
        ),
        SEGMENTS: make_records(
            "rut10 segmento_propuesto", *((rut, "MICRO") for rut in ruts)
        ),
        LEGAL_NAMES: make_records(
            "rut10 razon_social", *((rut, "EJEMPLO LTDA.") for rut in ruts)
        ),
        PORTFOLIO: make_records(
            "rut_hija nombre_am", *((rut, "Ejecutivo Uno") for rut in ruts)
        ),
    }
    return write_tables(tmp_path_factory.mktemp("market"), tables)


def test_highly_compressed_tables_are_not_broadcast(spark, market_dir, tmp_path):
    tables = TableSources(spark, market_dir)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        original_settings = spark.conf.getAll
        broadcast_row_counts = get_broadcast_row_counts(
            spark, lambda: run_call_list(tables, str(tmp_path), REPORT_DATE)
        )
        assert spark.conf.getAll == original_settings
    assert max(broadcast_row_counts, default=0) < NUM_COMPANIES
    call_list_df = spark.read.parquet(f"{tmp_path}/call_list")
    assert collect_multiset(
        call_list_df, "segmento free_month copper_migration status"
    ) == {("MICRO", True, False, "call"): NUM_COMPANIES}
    assert collect_multiset(
        call_list_df.dropna(subset="best_rank"), "rut best_rank"
    ) == {(str(10**9 + n), n + 1): 1 for n in range(10)}

"""Parse, deduplicate and label the network inventory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibrescout.functions.parsing import read_coordinate, read_integer
from fibrescout.functions.rules import line_state
from fibrescout.functions.site_keys import concat_site_ids
from fibrescout.operators.grouping import first_per_group

# Output column names for a port's line number, address id and unit id.
LINE_COLUMN = "areatel_contratado"
ADDRESS_COLUMN = "id_direccion_xygo"
UNIT_COLUMN = "id_dependencia_xygo"

# Columns of a parsed port. Their order also determines which row deduplication keeps.
PORT_COLUMNS = (
    "calle",
    "altura",
    "complemento",
    "depto",
    LINE_COLUMN,
    "idavba",
    "latitud",
    "longitud",
    "comuna",
    "oc",
    ADDRESS_COLUMN,
    UNIT_COLUMN,
    "vacancia",
)


def parse_ports(inventory: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse raw inventory rows into ``PORT_COLUMNS``, keeping any ``extra_columns``. Malformed values become null."""
    column_mapping = {
        "osp_calle": "calle",
        "osp_altura": "altura",
        "osp_cpn": "complemento",
        "osp_depto": "depto",
        "osp_areatel": LINE_COLUMN,
        "comuna_xygo": "comuna",
        "osp_planta_gl": "oc",
        "osp_eqpt_disponibles": "vacancia",
    }
    parsed_columns = {
        "idavba": read_integer(F.col("osp_idavba")),
        "latitud": read_coordinate(F.col("osp_lat")),
        "longitud": read_coordinate(F.col("osp_lon")),
        ADDRESS_COLUMN: read_integer(F.col(ADDRESS_COLUMN)),
        UNIT_COLUMN: read_integer(F.col(UNIT_COLUMN)),
    }
    return (
        inventory.withColumnsRenamed(column_mapping)
        .withColumns(parsed_columns)
        .select(*PORT_COLUMNS, *extra_columns)
    )


def dedup_sort_order() -> list[Column]:
    """Return a total ordering of ports so that deduplication is deterministic."""
    return [F.asc_nulls_last(name) for name in PORT_COLUMNS]


def deduplicate_ports(ports: DataFrame, *, exact_site_key: bool = False) -> DataFrame:
    """Keep one port per line and one per vacant site, dropping ports with a null line.

    The published table keys vacant sites on their concatenated ids, so (1, 23) collides with (12, 3).
    ``exact_site_key`` compares the pair instead. Lines and vacant sites share one composite
    key, so the inventory is read and shuffled once.
    """
    address = F.col(ADDRESS_COLUMN)
    unit = F.col(UNIT_COLUMN)
    site_key = [address, unit] if exact_site_key else [concat_site_ids(address, unit)]
    dedup_keys = [
        LINE_COLUMN,
        *(F.when(F.col(LINE_COLUMN) == "", part) for part in site_key),
    ]
    return first_per_group(
        ports.filter(F.isnotnull(LINE_COLUMN)), dedup_keys, dedup_sort_order()
    )


def label_ports(ports: DataFrame) -> DataFrame:
    """Label each port with its state under both the published and the corrected rule."""
    line = F.col(LINE_COLUMN)
    free_ports = F.col("vacancia")
    return ports.select(
        ADDRESS_COLUMN,
        UNIT_COLUMN,
        LINE_COLUMN,
        "vacancia",
        line_state(line, free_ports).alias("estado_fibra"),
        line_state(line, free_ports, blank_line_is_vacant=True).alias(
            "estado_corregido"
        ),
    )


def rename_to_port_site_key(sites: DataFrame) -> DataFrame:
    """Rename ``address_id`` and ``unit_id`` to the corresponding port column names."""
    return sites.withColumnsRenamed(
        {"address_id": ADDRESS_COLUMN, "unit_id": UNIT_COLUMN}
    )

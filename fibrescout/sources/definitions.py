"""The schema, file format and load selection strategy of each source."""

from dataclasses import dataclass, replace
from enum import Enum, auto
from typing import Self

from pyspark.sql import DataFrame


class MissingLoadError(LookupError):
    """Raised when a source has no load available for the run."""


class MissingColumnError(ValueError):
    """Raised when a source is missing a required column."""


class LoadSelection(Enum):
    """Strategy for selecting which loads of a source to read for a process date."""

    WHOLE_TABLE = auto()
    NEWEST_SNAPSHOT = auto()
    NEWEST_MONTH = auto()
    PROCESS_MONTH = auto()


@dataclass(frozen=True)
class Source:
    """A raw source. The daily job needs the ``required`` columns; only reports use the ``optional`` ones."""

    name: str
    file_format: str
    selection: LoadSelection
    required: str
    optional: str = ""

    @property
    def is_dated(self) -> bool:
        """Whether the source arrives in dated loads."""
        return self.selection is not LoadSelection.WHOLE_TABLE

    @property
    def schema(self) -> str:
        """All declared columns as a DDL string."""
        return ", ".join(filter(None, (self.required, self.optional)))

    @property
    def columns(self) -> list[str]:
        """The names of all declared columns."""
        return list(_parse_column_types(self.schema))

    def needing(self, *columns: str) -> Self:
        """Return a copy of this source that declares only the given columns, all as required."""
        column_types = _parse_column_types(self.schema)
        return replace(
            self,
            required=", ".join(f"{name} {column_types[name]}" for name in columns),
            optional="",
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Check for required columns (case-insensitive), lowercase the names and cast to the declared types."""
        actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
        missing = [
            name
            for name in _parse_column_types(self.required)
            if name not in actual_types
        ]
        if missing:
            raise MissingColumnError(
                f"{self.name} lacks the required columns {', '.join(missing)}"
            )
        declared_types = _parse_column_types(self.schema)
        expected_dtypes = [
            (name, declared_types.get(name, data_type))
            for name, data_type in actual_types.items()
        ]
        if expected_dtypes == df.dtypes:
            return df
        renamed_df = df.toDF(*actual_types)
        return renamed_df.withColumns(
            {
                name: renamed_df[name].try_cast(declared_types[name])
                for name in declared_types
                if name in actual_types
            }
        )


def _parse_column_types(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


INVENTORY = Source(
    "fibre_inventory",
    "orc",
    LoadSelection.NEWEST_SNAPSHOT,
    required="""id_direccion_xygo string, id_dependencia_xygo string, osp_areatel string, osp_calle string,
        osp_altura string, osp_cpn string, osp_depto string, comuna_xygo string, osp_lat string,
        osp_lon string, osp_idavba string, osp_planta_gl string, osp_eqpt_disponibles int""",
    optional="osp_eq_id bigint, load_date date",
)
REGISTRY = Source(
    "address_registry",
    "orc",
    LoadSelection.WHOLE_TABLE,
    required="rut_cliente string, id_direccion string, id_dependencia string",
    optional="""nombre_calle string, numero_municipal string, numero_dependencia string,
        torre_dependencia string, nombre_comuna string, nombre_provincia string, nombre_region string,
        codigo_postal string, tipo_edificacion string, latitud string, longitud string, id_block bigint""",
)
SUBSCRIPTIONS = Source(
    "line_subscriptions",
    "parquet",
    LoadSelection.NEWEST_MONTH,
    required="""service_id string, cnt_identification_doc_number string, customer_sub_type_desc string,
        valid_ind int, main_product_family string, pba_dw_speed string""",
    optional="load_date date",
)
RIVALS = Source(
    "rival_coverage",
    "parquet",
    LoadSelection.PROCESS_MONTH,
    required="""id_direccion bigint, ind_claro int, ind_entel int, ind_gtd int, ind_mundopacifico int,
        ind_telsur int, ind_vtr int, ind_wom int, ind_competencia int""",
    optional="load_date date",
)
PROJECTS = Source(
    "rollout_projects",
    "parquet",
    LoadSelection.WHOLE_TABLE,
    required="id_avba bigint, estado_hp string, fecha_liberacion_hp string",
)
SEGMENTS = Source(
    "company_segments",
    "parquet",
    LoadSelection.PROCESS_MONTH,
    required="rut10 string, segmento_propuesto string",
    optional="load_date date",
)
LEGAL_NAMES = Source(
    "legal_names",
    "orc",
    LoadSelection.WHOLE_TABLE,
    required="rut10 string, razon_social string",
)
PORTFOLIO = Source(
    "account_portfolio",
    "orc",
    LoadSelection.WHOLE_TABLE,
    required="""rut_hija string, nombre_gerente_comercial string, nombre_subgerente_am string,
        nombre_jefe_comercial_am string, nombre_supervisor_am string, nombre_am string""",
)
HOLDINGS = Source(
    "product_holdings",
    "parquet",
    LoadSelection.NEWEST_MONTH,
    required="""rut_cliente string, pq_voz int, pq_bam int, pq_m2m int, pq_stb int, pq_baf int, pq_fo int,
        pq_tv int""",
    optional="load_date date",
)
CAMPAIGN_MEMBERS = Source(
    "campaign_members",
    "parquet",
    LoadSelection.WHOLE_TABLE,
    required="campaign string, rut10 string, segmento string, control_ind int, start_date date",
)
SALES_CALLS = Source(
    "sales_calls",
    "parquet",
    LoadSelection.WHOLE_TABLE,
    required="call_id bigint, rut_cliente string, call_date date, campaign string, outcome string",
)

# The nine sources of the daily job.
ALL_SOURCES = (
    INVENTORY,
    REGISTRY,
    SUBSCRIPTIONS,
    RIVALS,
    PROJECTS,
    SEGMENTS,
    LEGAL_NAMES,
    PORTFOLIO,
    HOLDINGS,
)
DATED_SOURCES = tuple(source for source in ALL_SOURCES if source.is_dated)

# Also includes the two sales activity logs, which only sales reports read.
KNOWN_SOURCES = (*ALL_SOURCES, CAMPAIGN_MEMBERS, SALES_CALLS)

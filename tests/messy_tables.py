"""Small source tables sampled from low-cardinality pools, so keys collide and data quality issues occur together.

All names, tax ids and malformed strings are synthetic.
"""

import random
from datetime import date

from fibrescout.sources.definitions import (
    CAMPAIGN_MEMBERS,
    HOLDINGS,
    INVENTORY,
    LEGAL_NAMES,
    PORTFOLIO,
    PROJECTS,
    REGISTRY,
    RIVALS,
    SALES_CALLS,
    SEGMENTS,
    SUBSCRIPTIONS,
    Source,
)
from fibrescout.vocabulary import (
    PRODUCT_COLUMNS,
    RIVAL_COLUMNS,
    SALES_LEVELS,
    SIZE_CLASSES,
    TARGET_SEGMENTS,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    " x ",
    "a|b",
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "Ñandú",
    "😀",
    "￮",
]

_ADDRESSES = [1, 12, -3, 2147483647, *range(100, 125)]
_BAD_IDS = [
    "",
    "none",
    "007",
    "12.9",
    "+1",
    " 12 ",
    "12\t",
    "12\n",
    "2147483648",
    "1e2",
    "١٢",
]
_UNITS = ["1", "2", "3", "23", "-1"] * 3 + ["03", " 1", "x"]
_LINES = [f"02{number}" for number in range(40)] + [" ", "021 ", "21"]
_TAX_IDS = [f"7612345{number:02}" for number in range(30)] + [
    "11111111-1",
    "111111111",
    "10000013K",
]
_BAD_TAX_IDS = [
    "",
    "0",
    "10000013k",
    "11.111.111-1",
    " 111111111",
    "000111111111",
    "NO TAX ID AT ALL",
]
_STREETS = [
    "Calle Ñuble",
    "CALLE NUBLE",
    "calle  nuble ",
    "CALE NUBEL",
    "CALLE NUBL",
    "AV. SOL",
    "SOL",
    "S",
    "",
]
_DISTRICTS = ["Ñuñoa", "ÑUÑOA", " ñuñoa", "Maipú", ""]
_RELEASE_DATES = [
    "2024-06-15",
    "2024-06-07",
    "2024-06-22",
    "2023",
    " 2024-2 ",
    "2024-1-5T10:00",
    "0001-01-01",
]
_BAD_RELEASE_DATES = [
    "2023-02-29",
    "15/06/2024",
    "0000-01-01",
    "2024-06 x",
    "\t2024-06-01",
    "20240615",
    "",
]


def _make_dates(*month_days: tuple[int, int]) -> list[date]:
    return [date(2023, 12, 5), *(date(2024, month, day) for month, day in month_days)]


def _make_coordinate_strings(degrees: int) -> list[str]:
    nearby = [f"{degrees}.{step * 7:04}" for step in range(12)]
    return [
        *nearby,
        f"{degrees}00e-2",
        f"{degrees}.0010000000000000000049",
        "0",
        "-33,4",
        " 1",
        "95",
        "10000",
        "",
    ]


def generate_messy_tables(seed: int) -> dict[Source, list[dict]]:
    """Generate random rows for every source, with some duplicates and with nulls in any column except ``load_date``."""
    rng = random.Random(seed)

    def generate_rows(num_rows: int, **value_pools: list) -> list[dict]:
        def sample_value(column: str):
            return (
                None
                if column != "load_date" and rng.random() < 0.05
                else rng.choice(value_pools[column])
            )

        rows = [
            {column: sample_value(column) for column in value_pools}
            for _ in range(num_rows)
        ]
        return rows + rng.sample(rows, num_rows // 10)

    addresses = [str(address) for address in _ADDRESSES]
    tax_ids = _TAX_IDS + _BAD_TAX_IDS
    ruts = [tax_id.rjust(10, "0")[-10:] for tax_id in tax_ids] + ["111111111", ""]
    rival_flags = dict.fromkeys(
        [*RIVAL_COLUMNS.values(), "ind_competencia"], [0, 0, 0, None, 1, 1, 2, -1]
    )
    return {
        INVENTORY: generate_rows(
            700,
            id_direccion_xygo=addresses * 2 + _BAD_IDS,
            id_dependencia_xygo=_UNITS,
            osp_areatel=_LINES + [""] * 70,
            osp_calle=_STREETS,
            osp_altura=["1", "1 ", "2", "s/n"],
            osp_cpn=EDGE_CASE_TEXTS,
            osp_depto=["101", ""],
            comuna_xygo=_DISTRICTS,
            osp_lat=_make_coordinate_strings(-33),
            osp_lon=_make_coordinate_strings(-70),
            osp_idavba=[*"12345678", "01", "x", ""],
            osp_planta_gl=["OC A", "OC B"],
            osp_eq_id=[1, 2, 3, 4, 2**40],
            osp_eqpt_disponibles=[-2, 0, 1, 2, 5],
            load_date=_make_dates((4, 8), (5, 13), (6, 10), (6, 20)),
        ),
        REGISTRY: generate_rows(
            150,
            rut_cliente=tax_ids,
            id_direccion=addresses * 2
            + [str(unmatched_id) for unmatched_id in range(500, 520)]
            + _BAD_IDS,
            id_dependencia=_UNITS,
            nombre_calle=_STREETS,
            numero_municipal=["1", "2", "S/N", ""],
            numero_dependencia=["101", "", "a|b"],
            nombre_comuna=_DISTRICTS,
            nombre_provincia=["Norte", "norte ", "Sur"],
            nombre_region=["Región Uno", "REGIÓN UNO", "Dos"],
            latitud=_make_coordinate_strings(-33),
            longitud=_make_coordinate_strings(-70),
        ),
        SUBSCRIPTIONS: generate_rows(
            400,
            service_id=_LINES + ["", "0999"],
            cnt_identification_doc_number=tax_ids[::5],
            customer_sub_type_desc=["Hogar", "Hogar", "Pequeña", "MICRO", ""],
            valid_ind=[1, 1, 1, 0, 2],
            main_product_family=["INTERNET", "TV", "WIFI, MESH", "", "😀", "￮"],
            pba_dw_speed=["300", "1000", "500 Mbps", None],
            load_date=_make_dates((3, 25), (4, 22), (4, 23), (5, 2), (6, 3), (6, 16)),
        ),
        RIVALS: generate_rows(
            150,
            id_direccion=[*_ADDRESSES, 2**32 + 1],
            load_date=_make_dates((4, 1), (5, 1), (6, 1), (6, 30), (7, 1)),
            **rival_flags,
        ),
        PROJECTS: generate_rows(
            16,
            id_avba=[1, 2, 3, 4, 5, 6, 7, 2**32 + 1],
            estado_hp=["BUILT", "PLANNED", ""],
            fecha_liberacion_hp=_RELEASE_DATES * 2 + _BAD_RELEASE_DATES,
        ),
        SEGMENTS: generate_rows(
            250,
            rut10=ruts,
            segmento_propuesto=[
                *SIZE_CLASSES,
                *TARGET_SEGMENTS * 2,
                "Micro",
                "PEQUEÑA",
                "",
            ],
            load_date=_make_dates((4, 1), (5, 1), (6, 1), (6, 30), (7, 1)),
        ),
        LEGAL_NAMES: generate_rows(40, rut10=ruts, razon_social=EDGE_CASE_TEXTS),
        PORTFOLIO: generate_rows(
            50,
            rut_hija=tax_ids,
            **dict.fromkeys(SALES_LEVELS.values(), ["Ana", "Ana", "ANA", ""]),
        ),
        HOLDINGS: generate_rows(
            150,
            rut_cliente=tax_ids,
            load_date=_make_dates((4, 5), (4, 13), (5, 5), (5, 20)),
            **dict.fromkeys(
                PRODUCT_COLUMNS.values(), [0, 0, 0, 0, -1, 1, 3, 2147483647]
            ),
        ),
        CAMPAIGN_MEMBERS: generate_rows(
            90,
            campaign=["Otoño", "OTOÑO", ""],
            rut10=ruts,
            segmento=["MICRO", "Micro"],
            control_ind=[0, 0, 0, 1, 2],
            start_date=_make_dates((2, 22), (2, 23), (3, 25), (4, 4), (5, 2)),
        ),
        SALES_CALLS: generate_rows(
            400,
            call_id=list(range(20)),
            rut_cliente=tax_ids,
            call_date=_make_dates(
                (2, 22), (3, 3), (3, 25), (4, 22), (4, 23), (5, 31), (6, 1), (6, 16)
            ),
            campaign=["Otoño", "OTOÑO", ""],
            outcome=["INTERESADO", " volver a llamar ", "ınteresado", "RECHAZA", ""] * 4
            + ["No llamar"],
        ),
    }

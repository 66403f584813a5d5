"""Synthetic test data: ten ports, identified by street names A to J, and the lookup tables that filter and enrich them."""

from fibrescout.sources.definitions import (
    HOLDINGS,
    INVENTORY,
    LEGAL_NAMES,
    PORTFOLIO,
    PROJECTS,
    REGISTRY,
    RIVALS,
    SEGMENTS,
    SUBSCRIPTIONS,
)
from tests.support import make_records

EXAMPLE_TABLES = {
    INVENTORY: make_records(
        "osp_calle osp_areatel osp_idavba id_direccion_xygo id_dependencia_xygo osp_eqpt_disponibles",
        ("A", "221", "1", "10", "1", 0),  # matches every lookup except holdings
        ("B", "221", "1", "20", "1", 0),  # same line as A, which takes precedence
        ("C", "", "2", "1", "23", 4),  # vacant, released in six days
        ("D", "", "2", "12", "3", 0),  # concatenated ids collide with those of C
        ("E", None, "1", "30", "1", 2),  # unknown line
        ("F", "", "x", "40", "1", None),  # unparseable project id, two companies
        ("G", "222", "1", "50", "1", 1),  # not in the registry
        ("H", "223", "1", "60", "1", 1),  # company segment has the wrong letter case
        ("I", "", "3", "70", "1", -1),  # negative capacity, released in seven days
        ("J", "224", "1", "80", "1", 1),  # subscription with a null product
    ),
    REGISTRY: make_records(
        "id_direccion id_dependencia rut_cliente",
        (" 10 ", "1", "76123456K"),
        ("010", "1", "76123456K"),
        ("20", "1", "76123456K"),
        ("1", "23", "12345674"),
        ("12", "3", "12345674"),
        ("30", "1", "12345674"),
        ("40", "1", "76123456K"),
        ("40", "1", "12345674"),
        ("60", "1", "999999999"),
        ("70", "1", "12345674"),
        ("80", "1", "12345674"),
        ("SIN ID", "1", "12345674"),
    ),
    SUBSCRIPTIONS: make_records(
        "service_id cnt_identification_doc_number customer_sub_type_desc valid_ind main_product_family pba_dw_speed",
        ("221", "R1", "Mediana", 1, "TV", "600"),
        ("221", "R1", "Mediana", 1, "BAF", "600"),
        ("221", "R1", "Mediana", 0, "VOZ", "200"),
        ("224", "R2", "Micro", 1, None, None),
    ),
    RIVALS: make_records(
        "id_direccion ind_claro ind_entel ind_competencia",
        (10, None, 1, 1),
        (1, 1, None, None),
    ),
    PROJECTS: make_records(
        "id_avba estado_hp fecha_liberacion_hp",
        (1, "LIBERADO", "2024-06-07"),
        (2, "EN OBRA", "2024-06-21"),
        (3, "EN OBRA", "2024-06-22"),
    ),
    SEGMENTS: make_records(
        "rut10 segmento_propuesto",
        ("076123456K", "MEDIANA"),
        ("0012345674", "PEQUEÑA"),
        ("0999999999", "Micro"),
    ),
    LEGAL_NAMES: make_records(
        "rut10 razon_social", ("076123456K", "ALFA SPA"), ("076123456K", "ALFA SPA")
    ),
    PORTFOLIO: make_records("rut_hija nombre_am", ("76123456K", "E1")),
    HOLDINGS: make_records("rut_cliente pq_voz", ("12345674", 3)),
}

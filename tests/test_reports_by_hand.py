"""Test reports against hand-computed results for a small market dataset. All names and tax ids are fictitious.

Companies 1 to 4 are in target segments and 5 is a large enterprise. In the June snapshot their sites are:

    site    state                  district  project  box  companies
    10/1    available (3 ports)    Ñuñoa     1        1    1
    10/2    available (3 ports)    ÑUÑOA     1        1    1, 2
    10/3    occupied, line 021     Ñuñoa     1        1    2
    20/1    available (1 port)     Maipú     2        2    3
    20/2    full                   Maipú     2        2    3, 4
    20/3    unknown capacity       Maipú     3        2    4
    30/1    occupied, line 022     Maipú     1        3    none
    30/2    occupied, line 022     Maipú     1        3    5
    1/23    available (1 port)     Lampa     none     4    the company with the dotted tax id
    12/3    available (2 ports)    Lampa     none     4    4
"""

from collections import Counter
from datetime import date

import pytest

from fibrescout.catalogue import get_named_queries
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
)
from fibrescout.sources.tables import TableSources
from tests.support import (
    JUNE_LOAD_DATE,
    make_records,
    run_cases_concurrently,
    write_tables,
)

ONE, TWO, THREE, FOUR, FIVE = (f"{number:010}" for number in range(1, 6))
DOTTED_COMPANY_RUT = "0111111111"
MAY_LOAD_DATE = date(2024, 5, 13)
MARCH_1, APRIL_1, MAY_1, JUNE_1 = (date(2024, month, 1) for month in (3, 4, 5, 6))

_PORT_COLUMNS = "id_direccion_xygo id_dependencia_xygo osp_areatel osp_eqpt_disponibles comuna_xygo osp_idavba osp_eq_id"

MARKET_TABLES = {
    INVENTORY: make_records(
        _PORT_COLUMNS,
        ("10", "1", "", 3, "Ñuñoa", "1", 1),
        ("10", "2", "", 3, "ÑUÑOA", "1", 1),
        ("10", "3", "021", 3, "Ñuñoa", "1", 1),
        ("10", "3", "021", 3, "Ñuñoa", "1", 1),
        ("20", "1", "", 1, "Maipú", "2", 2),
        ("20", "2", "", 0, "Maipú", "2", 2),
        ("20", "3", "", None, "Maipú", "3", 2),
        ("30", "1", "022", 0, "Maipú", "1", 3),
        ("30", "2", "022", 0, "Maipú", "1", 3),
        ("1", "23", "", 1, "Lampa", None, 4),
        ("12", "3", "", 2, "Lampa", None, 4),
        ("40", "1", None, 9, None, "1", 5),
        ("x", "1", "025", 9, None, "1", 5),
    )
    + make_records(
        f"{_PORT_COLUMNS} load_date",
        ("10", "1", "023", 3, "Ñuñoa", "1", 1, MAY_LOAD_DATE),
        ("10", "2", "", 8, "Ñuñoa", "1", 1, MAY_LOAD_DATE),
        ("10", "3", "029", 3, "Ñuñoa", "1", 1, MAY_LOAD_DATE),
        ("20", "2", "028", 0, "Maipú", "2", 2, MAY_LOAD_DATE),
        ("50", "1", "", -1, "Lampa", "1", 6, MAY_LOAD_DATE),
    ),
    REGISTRY: make_records(
        "rut_cliente id_direccion id_dependencia nombre_region nombre_provincia nombre_comuna latitud longitud",
        ("1", "10", "1", "R", "P", "Ñuñoa", "-33.0005", "-70.0005"),
        ("01", " 10 ", "1", "R", "P", "ñuñoa ", None, None),
        ("1", "010", "2", "R", "P", "Ñuñoa", None, None),
        ("2", "010", "2", "R", "P", "Ñuñoa", None, None),
        ("2", "10", "3", "R", "P", "Ñuñoa", None, None),
        ("2", "10", "9", "R", "P", "Ñuñoa", None, None),
        ("3", "20", "1", "R", "P", "Maipú", None, None),
        ("3", "20", "2", "R", "P", "Maipú", None, None),
        ("4", "20", "2", "R", "P", "Maipú", None, None),
        ("4", "20", "3", "R", "P", "Maipú", None, None),
        ("4", "12", "3", "R", None, None, None, None),
        ("5", "30", "2", "R", "P", "Maipú", None, None),
        ("1", "70", "1", "R", "P", "Maipú", "-33.001", "-70.001"),
        ("5", "71", "1", "R", "P", "Maipú", "-33.0011", "-70.0011"),
        ("5", "72", "1", "R", "P", "Maipú", "-33.004", "-70.002"),
        ("5", "73", None, "R", "P", "Maipú", "0", "-70.002"),
        ("11.111.111-1", "1", "23", "R", "P", "Lampa", None, None),
    ),
    SUBSCRIPTIONS: make_records(
        "service_id cnt_identification_doc_number customer_sub_type_desc valid_ind load_date",
        ("021", "2", "Micro", 1, date(2024, 3, 2)),
        ("022", "5", "Micro", 1, date(2024, 3, 2)),
        ("023", "1", None, 1, date(2024, 3, 9)),
        ("021", "2", "Micro", 1, date(2024, 6, 2)),
        ("021", "3", "Hogar", 1, date(2024, 6, 3)),
        ("022", "5", "Micro", 0, date(2024, 6, 3)),
        ("024", "4", "Hogar", 1, date(2024, 6, 4)),
        ("", "1", "Hogar", 0, date(2024, 6, 4)),
    ),
    RIVALS: make_records(
        "id_direccion ind_entel ind_wom ind_vtr load_date",
        (10, 0, None, 1, MARCH_1),
        (20, 0, 0, 1, MARCH_1),
        (30, 1, 0, 0, MARCH_1),
        (20, 1, 0, 1, MAY_1),
        (10, 2, None, 0, JUNE_1),
        (10, None, -1, 0, JUNE_1),
        (20, 0, 0, 1, JUNE_1),
        (30, 1, 0, 0, JUNE_1),
        (99, 1, 1, 1, JUNE_1),
    ),
    PROJECTS: make_records(
        "id_avba fecha_liberacion_hp",
        (1, "2023-01-01"),
        (1, "2024-05-13"),
        (2, "2024-09-13"),
        (3, "2024-09-14"),
    ),
    SEGMENTS: make_records(
        "rut10 segmento_propuesto load_date",
        (ONE, "MICRO", APRIL_1),
        (TWO, "GRANDE", APRIL_1),
        (FIVE, "MEDIANA", APRIL_1),
        ("0000000006", "MICRO", APRIL_1),
        (ONE, "MICRO", JUNE_1),
        (TWO, "PEQUEÑA", JUNE_1),
        (TWO, "MEDIANA", JUNE_1),
        (THREE, "MICRO", JUNE_1),
        (FOUR, "MICRO", JUNE_1),
        (FIVE, "GRANDE", JUNE_1),
        (DOTTED_COMPANY_RUT, "Pequena", JUNE_1),
    ),
    LEGAL_NAMES: make_records(
        "rut10 razon_social",
        (ONE, "Uno"),
        (ONE, "Uno"),
        (ONE, ""),
        (ONE, " Ñu"),
        (TWO, None),
    ),
    PORTFOLIO: make_records(
        "rut_hija nombre_am",
        ("1", "Berta"),
        ("1", "Ana"),
        ("2", "Mesa compartida"),
        ("3", "MESA COMPARTIDA"),
        ("3", "Berta"),
        ("4", "MESA COMPARTIDA"),
        ("4", ""),
    ),
    HOLDINGS: make_records(
        "rut_cliente pq_baf pq_fo pq_stb load_date",
        ("1", 1, 0, 1, date(2024, 3, 5)),
        ("2", 1, None, 0, date(2024, 3, 5)),
        ("2", 1, 1, -1, date(2024, 4, 5)),
        ("1", 5, -1, 1, date(2024, 5, 5)),
        ("1", 2, None, 1, date(2024, 5, 13)),
        ("2", 1, 1, 0, date(2024, 5, 5)),
        ("3", 0, 0, 0, date(2024, 5, 5)),
        ("5", None, None, 1, date(2024, 5, 5)),
    ),
    CAMPAIGN_MEMBERS: make_records(
        "campaign rut10 segmento control_ind start_date",
        ("Otoño", THREE, "MICRO", 0, date(2024, 4, 4)),
        ("Otoño", FOUR, "MICRO", 0, date(2024, 4, 4)),
        ("Otoño", FOUR, None, 1, date(2024, 4, 11)),
        ("Otoño", ONE, "MICRO", 2, date(2024, 4, 4)),
        ("Otoño", TWO, None, 0, date(2024, 4, 4)),
    ),
    SALES_CALLS: make_records(
        "call_id rut_cliente call_date campaign outcome",
        (1, "3", date(2024, 4, 4), "Otoño", "INTERESADO"),
        (2, "3", date(2024, 4, 4), None, " volver a llamar"),
        (3, "3", JUNE_1, "Otoño", "RECHAZA"),
        (4, "4", date(2024, 4, 4), "Otoño", "INTERESADO"),
        (5, "4", date(2024, 6, 16), None, "NO LLAMAR"),
        (6, "2", None, "Otoño", "no llamar "),
        (7, "1", date(2024, 5, 31), "OTOÑO", None),
    ),
}

EXPECTED = {
    "free_month_campaign": [
        (ONE, "MICRO", " Ñu", "Ana", 2, 2, 0, 2),
        (TWO, "MEDIANA", None, "Mesa compartida", 1, 1, 0, 1),
    ],
    "copper_migration_leads": [(ONE, "MICRO", 5, 1, 2, 10, 1)],
    "top_leads_per_executive": [
        ("Ana", 1, ONE, 2, 6),
        ("Berta", 1, ONE, 2, 6),
        ("Berta", 2, THREE, 1, 0),
        ("Mesa compartida", 1, TWO, 1, 2),
        ("MESA COMPARTIDA", 1, THREE, 1, 0),
        ("MESA COMPARTIDA", 2, FOUR, 1, 0),
    ],
    "cross_sell_rules": [
        ("adsl", "stb", 1, 0.5, 1.0),
        ("stb", "adsl", 1, 0.5, 1.0),
        ("adsl", "fo", 1, 0.5, 2.0),
        ("fo", "adsl", 1, 1.0, 2.0),
    ],
    "unassigned_prospect_routing": [
        (TWO, "NUNOA", "Ana", 1),
        (FOUR, "MAIPU", "Berta", 1),
    ],
    "presale_leads": [
        (THREE, "MICRO", 2, date(2024, 9, 13), 90, 2),
        (FOUR, "MICRO", 2, date(2024, 9, 13), 90, 1),
    ],
    "win_back_leads": [(ONE, 10, 1, "MICRO", MAY_LOAD_DATE)],
    "call_list_job": [
        (ONE, "MICRO", True, True, 1, date(2024, 5, 31), "call"),
        (TWO, "MEDIANA", True, False, 1, None, "opted_out"),
        (THREE, "MICRO", False, False, 1, JUNE_1, "resting"),
        (FOUR, "MICRO", False, False, 2, date(2024, 4, 4), "call"),
    ],
    "sale_attribution": [
        (THREE, "021", date(2024, 6, 3), 2, date(2024, 4, 4), None),
        (FOUR, "024", date(2024, 6, 4), None, None, None),
    ],
    "campaign_lift": [
        ("Otoño", "MICRO", 1, 1, 1, 1, 0, 1.0, 1 - 2**0.5 * 3.8416 / 4.8416, 1.0),
        ("Otoño", None, 0, 1, 0, 0, 0, None, None, None),
    ],
    "company_coverage": [
        (ONE, 3, 2, 0, 2, 0, "partial"),
        (TWO, 3, 2, 1, 1, 1, "partial"),
        (THREE, 2, 2, 0, 1, 0, "full"),
        (FOUR, 3, 3, 0, 1, 0, "full"),
        (FIVE, 3, 1, 1, 0, 0, "partial"),
        (".111.111-1", 1, 1, 0, 1, 0, "full"),
    ],
    "district_coverage": [
        (0, None, None, None, 4, 4, 1.0),
        (1, "R", None, None, 4, 4, 1.0),
        (2, "R", "P", None, 4, 4, 1.0),
        (2, "R", None, None, 1, 1, 1.0),
        (3, "R", "P", "ÑUÑOA", 2, 2, 1.0),
        (3, "R", "P", "MAIPÚ", 3, 2, 2 / 3),
        (3, "R", None, None, 1, 1, 1.0),
    ],
    "rival_overlap": [
        ("claro", "entel", 0, 2, 0, 0.0),
        ("claro", "gtd", 0, 0, 0, None),
        ("entel", "vtr", 2, 1, 0, 0.0),
        ("entel", "wom", 2, 1, 1, 0.5),
        ("vtr", "wom", 1, 1, 0, 0.0),
    ],
    "project_take_up": [
        (1, MAY_LOAD_DATE, 5, 5, 3, 2, 0.6, 2),
        (2, date(2024, 9, 13), -12, 2, 0, 1, 0.0, 1),
        (3, date(2024, 9, 14), -13, 1, 0, 0, 0.0, 0),
    ],
    "equipment_demand": [(1, 3, 2, 2, 3, 0), (2, 3, 3, 2, 1, 2), (4, 2, 1, 1, 2, 0)],
    "expansion_zones": [
        (-33001, -70001, -33002, -70002, 2, 2),
        (-33002, -70002, -33002, -70002, 2, 2),
        (-33004, -70002, -33004, -70002, 1, 1),
    ],
    "release_cohort_take_up": [
        (APRIL_1, MAY_LOAD_DATE, 1, 4, 2, 0.5),
        (APRIL_1, JUNE_LOAD_DATE, 1, 5, 3, 0.6),
    ],
    "inventory_snapshot_diff": [
        (10, 1, "changed", "Ocupada", "Disponible", 0, 1),
        (10, 3, "changed", "Ocupada", "Ocupada", 1, 1),
        (20, 2, "changed", "Ocupada", "Sin Vacancia", 0, 1),
        (20, 1, "added", None, "Disponible", 0, 0),
        (20, 3, "added", None, "No Disponible", 0, 0),
        (30, 1, "added", None, "Ocupada", 1, 0),
        (30, 2, "added", None, "Ocupada", 1, 0),
        (1, 23, "added", None, "Disponible", 0, 0),
        (12, 3, "added", None, "Disponible", 0, 0),
        (50, 1, "removed", None, None, 0, 0),
    ],
    "rival_monthly_moves": [
        (10, "entel", JUNE_1, MARCH_1, "entered"),
        (10, "wom", JUNE_1, MARCH_1, "entered"),
        (10, "vtr", JUNE_1, MARCH_1, "left"),
        (20, "entel", MAY_1, MARCH_1, "entered"),
        (20, "entel", JUNE_1, MAY_1, "left"),
    ],
    "holdings_monthly_change": [
        (ONE, "adsl", MAY_1, MARCH_1, 1, 2),
        (TWO, "fo", APRIL_1, MARCH_1, 0, 1),
    ],
    "segment_migration": [
        (JUNE_1, "MICRO", "MICRO", 1, 0),
        (JUNE_1, "GRANDE", "MEDIANA", 1, 1),
        (JUNE_1, "MEDIANA", "GRANDE", 1, -1),
        (JUNE_1, "MICRO", None, 1, -1),
        (JUNE_1, None, "MICRO", 2, 1),
        (JUNE_1, None, "Pequena", 1, 0),
    ],
    "subscription_churn": [
        (JUNE_1, "Micro", 2, 1, 0, 0.5),
        (JUNE_1, None, 1, 1, 0, 1.0),
        (JUNE_1, "Hogar", 0, 0, 1, None),
    ],
    "source_load_completeness": [
        ("fibre_inventory", MAY_LOAD_DATE, 5, 5, None, False),
        ("fibre_inventory", JUNE_LOAD_DATE, 13, 12, 2.4, False),
        ("line_subscriptions", MARCH_1, 3, 3, None, False),
        ("line_subscriptions", JUNE_1, 5, 5, 5 / 3, False),
        ("rival_coverage", MARCH_1, 3, 3, None, False),
        ("rival_coverage", MAY_1, 1, 1, 1 / 3, True),
        ("rival_coverage", JUNE_1, 5, 5, 5.0, False),
        ("company_segments", APRIL_1, 4, 4, None, False),
        ("company_segments", JUNE_1, 7, 7, 1.75, False),
        ("product_holdings", MARCH_1, 2, 2, None, False),
        ("product_holdings", APRIL_1, 1, 1, 0.5, False),
        ("product_holdings", MAY_1, 5, 5, 5.0, False),
    ],
    "source_column_profile": [
        ("legal_names", "rut10", 5, 0, 2, 0, 0, 10),
        ("legal_names", "razon_social", 5, 1, 3, 1, 1, 3),
        ("rollout_projects", "id_avba", 4, 0, 3, None, None, None),
        ("rollout_projects", "estado_hp", 4, 4, 0, 0, 0, None),
        ("rollout_projects", "fecha_liberacion_hp", 4, 0, 4, 0, 0, 10),
    ],
    "inventory_line_conflicts": [("022", 2, 2, 1, 30, 1, True)],
    "vacant_key_collisions": [("123", 1, 23, 2, True), ("123", 12, 3, 2, False)],
    "lookup_fanout_audit": [
        ("subscriptions", "021", 2),
        ("competitors", "10", 2),
        ("projects", "1", 2),
        ("segments", TWO, 2),
        ("legal_names", ONE, 3),
        ("portfolio", ONE, 2),
        ("portfolio", THREE, 2),
        ("portfolio", FOUR, 2),
        ("holdings", ONE, 2),
    ],
    # Company 1 has 12 profile rows and the others 2. Address 10, project 1 and line 021 each cause a 2x join fan-out.
    "footprint_funnel": [
        ("Ñuñoa", 3, 0, 2, 2, 2, 12 * 4 + 2 * 8),
        ("ÑUÑOA", 1, 0, 1, 1, 1, (12 + 2) * 4),
        ("Maipú", 5, 0, 4, 3, 3, 8),
        ("Lampa", 2, 0, 1, 1, 0, 0),
        (None, 2, 1, 1, 0, 0, 0),
    ],
    "correction_impact": [
        ("Ñuñoa", 64, 48, 0, 48),
        ("ÑUÑOA", 56, 56, 0, 56),
        ("Maipú", 8, 8, 0, 2),
        ("Lampa", 0, 0, 2, 2),
    ],
    "line_reconciliation": [
        ("021", 2, 2, 0, "matched"),
        ("022", 2, 0, 1, "closed"),
        ("024", 0, 1, 0, "no_port"),
        ("025", 1, 0, 0, "unbilled"),
    ],
    "holder_mismatch": [("021", THREE, 10, 3, 1, 2)],
    "recoverable_prospects": [(DOTTED_COMPANY_RUT, 1, 23, "PEQUEÑA", "Disponible")],
    "address_keys": [
        ("10", "1", 2, 1),
        ("010", "2", 2, 2),
        ("20", "2", 2, 2),
        ("73", None, 1, 1),
    ],
    "composite_keys": [
        (ONE, "10|1", "10|1|1", None),
        (ONE, "10|1", "10|1|01", None),
        (ONE, "010|2", "010|2|1", None),
        (ONE, "70|1", "70|1|1", None),
        (FIVE, None, None, None),
    ],
}

# For the larger reports, EXPECTED lists only the rows matching these filters.
REPORT_FILTERS = {
    "rival_overlap": "a_addresses > 0 AND b_addresses > 0 OR rival_a = 'claro' AND rival_b < 'h'",
    "source_column_profile": "source IN ('legal_names', 'rollout_projects')",
    "address_keys": "registry_rows > 1 OR id_dependencia IS NULL",
    "composite_keys": f"rut = '{ONE}' OR llave IS NULL",
}


def to_rounded_multiset(rows) -> Counter:
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    sources = TableSources(
        spark, write_tables(tmp_path_factory.mktemp("market"), MARKET_TABLES)
    )
    yield from run_cases_concurrently(
        request,
        lambda name: get_named_queries()[name](spark, sources)
        .filter(REPORT_FILTERS.get(name, "true"))
        .collect(),
    )


@pytest.mark.parametrize("case", EXPECTED)
def test_report_matches_expected_rows(results, case):
    assert to_rounded_multiset(results[case].result()) == to_rounded_multiset(
        EXPECTED[case]
    )


def test_single_snapshot_diff_has_only_additions_and_address_fields_are_concatenated(
    spark, tmp_path
):
    registry_columns = (
        "rut_cliente nombre_calle numero_municipal numero_dependencia nombre_comuna"
    )
    tables = {
        INVENTORY: MARKET_TABLES[INVENTORY][1:3],
        REGISTRY: make_records(registry_columns, (" 1", "Sol ", "4", "", "Maipú")),
    }
    data_dir = write_tables(tmp_path, tables)
    queries = get_named_queries()
    assert set(queries["inventory_snapshot_diff"](spark, data_dir).collect()) == {
        (10, 2, "added", None, "Disponible", 0, 0),
        (10, 3, "added", None, "Ocupada", 1, 0),
    }
    assert queries["composite_keys"](spark, data_dir).collect() == [
        ("00000000 1", None, None, "Sol 4Maipú")
    ]

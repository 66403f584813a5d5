"""Constants shared by the sources, the prospect table and the reports."""

from datetime import date

# Default process date for named queries. Scheduled jobs default to today.
REPORT_DATE = date(2024, 6, 15)

# Default dates for named queries that compare runs.
MONTHLY_REPORT_DATES = (date(2024, 4, 15), date(2024, 5, 15), REPORT_DATE)

# A site is a unit within a street address.
SITE_KEY = ["address_id", "unit_id"]

# Company size classes, and the subset targeted by sales.
SIZE_CLASSES = ("MICRO", "PEQUEÑA", "MEDIANA", "GRANDE", "CORPORATIVA")
TARGET_SEGMENTS = ("MEDIANA", "PEQUEÑA", "MICRO")

# Billing segments that identify a line holder as a business.
BUSINESS_HOLDER_SEGMENTS = (
    "Corporaciones",
    "Gran Empresa",
    "Mediana",
    "Pequeña",
    "Micro",
)

# Published labels for fibre port status.
OCCUPIED = "Ocupada"
AVAILABLE = "Disponible"
FULL = "Sin Vacancia"
UNKNOWN = "No Disponible"

# Flag column for each competitor network, and the competitors targeted by the free-month offer.
RIVAL_COLUMNS = {
    "claro": "ind_claro",
    "entel": "ind_entel",
    "gtd": "ind_gtd",
    "mundo": "ind_mundopacifico",
    "telsur": "ind_telsur",
    "vtr": "ind_vtr",
    "wom": "ind_wom",
}
FREE_MONTH_RIVALS = ("entel", "mundo", "wom")

# Count column for each product.
PRODUCT_COLUMNS = {
    "voz": "pq_voz",
    "bam": "pq_bam",
    "m2m": "pq_m2m",
    "stb": "pq_stb",
    "adsl": "pq_baf",
    "fo": "pq_fo",
    "tv": "pq_tv",
}

# Product columns reserved in the published table that no source populates yet.
RESERVED_PRODUCTS = ("sspp", "fijo_sspp", "dig_sspp", "dig_fijo")

# Account executive names in the portfolio that refer to a shared desk rather than a person.
SHARED_DESKS = ("MESA COMPARTIDA",)

# Sales call outcomes that may lead to a sale, and the do-not-call outcome.
PROMISING_OUTCOMES = ("INTERESADO", "VOLVER A LLAMAR")
OPT_OUT = "NO LLAMAR"

# Outcomes indicating that someone at the company answered the call.
ANSWERED_OUTCOMES = (*PROMISING_OUTCOMES, "RECHAZA", OPT_OUT)

# Portfolio column for each level of the sales hierarchy, from the top down.
SALES_LEVELS = {
    "gerente": "nombre_gerente_comercial",
    "subgerente": "nombre_subgerente_am",
    "jefe": "nombre_jefe_comercial_am",
    "supervisor": "nombre_supervisor_am",
    "ejecutivo": "nombre_am",
}

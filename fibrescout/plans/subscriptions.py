"""Active products per line, derived from billing data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibrescout.functions.text import format_sorted_array

# A line can have several holders, and a holder can belong to several segments.
HOLDER_KEY = ["service_id", "rut_contratado", "segmento_contratado"]


def get_active_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Keep active subscriptions and rename the holder columns to their output names."""
    return subscriptions.filter("valid_ind = 1").withColumnsRenamed(
        {
            "cnt_identification_doc_number": "rut_contratado",
            "customer_sub_type_desc": "segmento_contratado",
        }
    )


def aggregate_line_products(subscriptions: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate products and speeds into two sorted lists per line and holder. Also supports streaming input.

    The sets are aggregated map-side and contain only distinct values, so their size is bounded by the
    product catalogue rather than the number of rows per line.
    """
    return (
        get_active_subscriptions(subscriptions)
        .groupBy(*extra_keys, *HOLDER_KEY)
        .agg(
            format_sorted_array(F.collect_set("main_product_family")).alias(
                "productos_contratados"
            ),
            format_sorted_array(F.collect_set("pba_dw_speed")).alias(
                "velocidad_contratada"
            ),
        )
    )

"""Output schema of the prospect table."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from fibrescout.vocabulary import (
    PRODUCT_COLUMNS,
    RESERVED_PRODUCTS,
    RIVAL_COLUMNS,
    SALES_LEVELS,
)


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame does not match the expected schema."""


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


ENRICHED_PORT_SCHEMA = StructType(
    [
        *_fields(
            StringType(), "calle", "altura", "complemento", "depto", "comuna", "oc"
        ),
        *_fields(DecimalType(24, 20), "latitud", "longitud"),
        *_fields(IntegerType(), "idavba"),
        *_fields(StringType(), "estado_despliegue"),
        *_fields(IntegerType(), "semanas_liberacion"),
        *_fields(DateType(), "fecha_liberacion"),
        *_fields(StringType(), "estado_fibra"),
        *_fields(IntegerType(), "vacancia"),
        *_fields(
            StringType(),
            "areatel_contratado",
            "productos_contratados",
            "velocidad_contratada",
        ),
        *_fields(StringType(), "rut_contratado", "segmento_contratado"),
        *_fields(IntegerType(), "id_direccion_xygo", "id_dependencia_xygo"),
        *_fields(IntegerType(), "competencia", *RIVAL_COLUMNS, "mes_gratis"),
    ]
)

FOOTPRINT_SCHEMA = StructType(
    [
        *_fields(StringType(), "rut", "rutdv", "segmento", "razon_social"),
        *_fields(IntegerType(), *PRODUCT_COLUMNS),
        *ENRICHED_PORT_SCHEMA,
        *_fields(StringType(), *SALES_LEVELS),
        *_fields(IntegerType(), "direccion_comercial"),
        *_fields(DateType(), "fecha_proceso"),
    ]
)

# Columns derived from the process date, which can change even when the sources do not.
CALENDAR_COLUMNS = ("fecha_proceso", "semanas_liberacion")


def with_reserved_products(schema: StructType) -> StructType:
    """Return the schema with the reserved product columns inserted after the last existing product column."""
    insert_index = max(schema.names.index(product) for product in PRODUCT_COLUMNS) + 1
    reserved_fields = _fields(IntegerType(), *RESERVED_PRODUCTS)
    return StructType(
        [*schema.fields[:insert_index], *reserved_fields, *schema.fields[insert_index:]]
    )


def check_schema(df: DataFrame, schema: StructType) -> None:
    """Raise ``SchemaMismatchError`` unless ``df`` matches ``schema`` in column names, types and order."""
    expected_dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
    if df.dtypes != expected_dtypes:
        mismatched_columns = sorted(
            {name for name, _ in set(df.dtypes) ^ set(expected_dtypes)}
        )
        raise SchemaMismatchError(
            f"Rows differ from the schema in {', '.join(mismatched_columns) or 'column order'}"
        )

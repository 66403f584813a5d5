"""Single-column encodings of the composite site key (address id, unit id)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_OFFSET = 2**31


def concat_site_ids(address_id: Column, unit_id: Column) -> Column:
    """Concatenate both ids without a separator. Keys can collide: (1, 23) and (12, 3) both produce ``123``."""
    return F.concat(address_id.cast("string"), unit_id.cast("string"))


def pack_site(address_id: Column, unit_id: Column) -> Column:
    """Pack both ids into a unique 64-bit site key that sorts by address, then unit."""
    return F.shiftleft(address_id.cast("bigint"), 32).bitwiseOR(
        unit_id.cast("bigint") + _UNIT_OFFSET
    )


def unpack_site(packed_key: Column) -> tuple[Column, Column]:
    """Unpack a site key into ``address_id`` and ``unit_id``."""
    return (
        F.shiftright(packed_key, 32).cast("int").alias("address_id"),
        (packed_key.bitwiseAND(2**32 - 1) - _UNIT_OFFSET).cast("int").alias("unit_id"),
    )

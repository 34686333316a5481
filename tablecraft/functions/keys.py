"""Deterministic identifiers and hashes, reproducible across runs and SQL engines."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions.columns import ColumnOrName, column


def numeric_id(text: ColumnOrName) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint. Signs, whitespace and any other input return null."""
    value = column(text).cast("string")
    return F.when(value.rlike(r"^[0-9]{1,18}\z"), value.try_cast("bigint"))


def surrogate_key(*parts: ColumnOrName) -> Column:
    """Return the hex MD5 of the parts concatenated as strings, or null if any part is null."""
    return F.md5(F.concat(*(column(part).cast("string") for part in parts)))


def hash_fraction(seed: int, keys: Sequence[ColumnOrName]) -> Column:
    """Hash keys uniformly to ``[0, 1)`` using the first 32 bits of the MD5 of ``seed:key:key``."""
    hash_input = F.concat_ws(
        ":", F.lit(str(seed)), *(column(key).cast("string") for key in keys)
    )
    return F.conv(F.substring(F.md5(hash_input), 1, 8), 16, 10).cast("bigint") / 2.0**32

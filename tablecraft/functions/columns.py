"""Helpers for referencing columns by literal name and for small map lookups."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Resolve a name to a top-level column. Column expressions are returned unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def lookup(value: ColumnOrName, mapping: Mapping) -> Column:
    """Look up exact keys in a small literal map. Unmatched values and nulls return null."""
    if not mapping:
        return F.lit(None)
    map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(map_col, column(value))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)

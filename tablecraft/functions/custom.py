"""Python UDF wrappers for logic that built-in functions cannot express.

Prefer the vectorized batch variants: each call handles thousands of rows as Arrow-backed pandas
objects, so nullable integers keep their precision. The other variants are called once per row.
"""

from collections.abc import Callable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tablecraft.functions.columns import ColumnOrName, column


def _make_scalar_udf(function: Callable, return_type: str, skip_nulls: bool = True):
    def apply(value):
        result = None if skip_nulls and value is None else function(value)
        return str(result) if return_type == "string" and result is not None else result

    return F.udf(apply, return_type, useArrow=True)


def _make_batch_udf(function: Callable[[pa.Array], pd.Series], return_type: str):
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(values: pa.Array) -> pa.Array:
        return (
            pa.chunked_array([pa.array(function(values))])
            .combine_chunks()
            .cast(arrow_type)
        )

    return F.arrow_udf(apply, return_type)


def apply_scalar(
    function: Callable,
    value: ColumnOrName,
    return_type: str = "string",
    *,
    skip_nulls: bool = True
) -> Column:
    """Apply ``function`` to each value, returning strings unless ``return_type`` is overridden.

    Nulls return null without calling the function. Disable ``skip_nulls`` to pass them as ``None``.
    """
    return _make_scalar_udf(function, return_type, skip_nulls)(column(value))


def apply_rows(
    function: Callable[[Row], object],
    columns: Sequence[str],
    return_type: str = "string",
) -> Column:
    """Apply ``function`` to each row of ``columns``. A boolean result can be used as a filter."""
    return F.udf(function, return_type, useArrow=True)(F.struct(*map(column, columns)))


def apply_batches(
    function: Callable[[pd.Series], pd.Series], value: ColumnOrName, return_type: str
) -> Column:
    """Apply ``function`` to each column batch, nulls included. It must return one value per row."""

    def apply_to_series(values: pa.Array) -> pd.Series:
        return function(values.to_pandas(types_mapper=pd.ArrowDtype))

    return _make_batch_udf(apply_to_series, return_type)(column(value))


def apply_row_batches(
    function: Callable[[pd.DataFrame], pd.Series],
    columns: Sequence[str],
    return_type: str,
) -> Column:
    """Apply ``function`` to each batch of ``columns``. A boolean result can be used as a filter."""

    def apply_to_dataframe(rows: pa.StructArray) -> pd.Series:
        return function(
            pa.Table.from_struct_array(rows).to_pandas(types_mapper=pd.ArrowDtype)
        )

    return _make_batch_udf(apply_to_dataframe, return_type)(
        F.struct(*map(column, columns))
    )


def register_sql_function(
    spark: SparkSession, name: str, function: Callable, return_type: str = "string"
) -> None:
    """Register a single-argument SQL UDF, callable as ``name(value)`` or ``name(struct(*))``."""
    spark.udf.register(name, _make_scalar_udf(function, return_type))

"""Register external catalog tables and load data into them."""

import logging
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablecraft.functions.columns import column, quoted
from tablecraft.functions.numbers import build_parse_sql
from tablecraft.session import run_concurrently
from tablecraft.sources.folders import glob, qualify_path, join_path
from tablecraft.sources.json_files import LINES_OPTIONS, build_string_schema
from tablecraft.sources.tables import (
    Schema,
    as_struct,
    overwrite_partitions,
    create_small_dataframe,
)

logger = logging.getLogger(__name__)

# Dimension load modes that overwrite the table. Every other mode appends.
OVERWRITE_MODES = ("delete-load", "truncate")


class TableLoad(NamedTuple):
    """Specification of a single table load. Fact loads use mode ``append`` or ``replace``."""

    rows: DataFrame
    table: str
    loader: Literal["fact", "dimension"]
    mode: str


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns_ddl(fields: Sequence[StructField]) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def create_database(spark: SparkSession, name: str, root: str) -> None:
    """Create a database for the tables under ``root`` if it does not already exist."""
    # Dropping a database deletes its location, so keep it separate from the data directories.
    location = qualify_path(spark, join_path(root, "_database"))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_sql_string_literal(location)}"
    )


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return the fully qualified storage location of a table."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return qualify_path(
        spark, [row.data_type for row in details if row.col_name == "Location"][-1]
    )


def _table_exists_at(spark: SparkSession, name: str, path: str) -> bool:
    """Return whether the table exists, raising ``ValueError`` if its location is not ``path``."""
    if not spark.catalog.tableExists(name):
        return False
    if (existing_location := get_table_location(spark, name)) != qualify_path(
        spark, path
    ):
        raise ValueError(f"table {name} already names {existing_location}, not {path}")
    return True


def external_table(
    spark: SparkSession,
    name: str,
    schema: Schema,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Register a Parquet or JSON Lines directory as an external table.

    An existing table is only refreshed. Raises ``ValueError`` if it has a different location.
    """
    if _table_exists_at(spark, name, path):
        spark.catalog.refreshTable(name)
        return

    location = qualify_path(spark, path)
    options = dict(LINES_OPTIONS) if file_format == "json" else {}
    clauses = [
        f"CREATE TABLE {name} ({_columns_ddl(as_struct(schema).fields)}) USING {file_format}"
    ]
    if partition_by:
        # An overwrite must clear every partition, regardless of the session default.
        options.update(recursiveFileLookup="false", partitionOverwriteMode="static")
        clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
    if options:
        pairs = (
            f"{key} {_sql_string_literal(value)}" for key, value in options.items()
        )
        clauses.append(f"OPTIONS ({', '.join(pairs)})")
    spark.sql(" ".join([*clauses, f"LOCATION {_sql_string_literal(location)}"]))
    if partition_by:
        _recover_partitions(spark, name, location)


def register_landing_table(
    spark: SparkSession, name: str, schema: Schema, path: str
) -> None:
    """Register a typed view over a directory of unvalidated JSON Lines.

    The view ``name`` casts the columns of an all-string table, ``<name>_text``, so a type mismatch
    nulls the field instead of dropping the record.
    """
    struct = as_struct(schema)
    external_table(
        spark, f"{name}_text", build_string_schema(struct.names), path, "json"
    )
    cast_exprs = (
        f"{build_parse_sql(quoted(field.name), field.dataType.simpleString())} AS {quoted(field.name)}"
        for field in struct
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(cast_exprs)} FROM {name}_text"
    )


def _recover_partitions(spark: SparkSession, name: str, location: str) -> None:
    if glob(spark, location):
        spark.catalog.recoverPartitions(name)


def recreate_table(
    spark: SparkSession,
    name: str,
    schema: Schema,
    path: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Drop and recreate an external Parquet table before a full reload.

    Data files remain until the reload, so a run that fails to read its sources loses no data. A
    table with the same name at a different location is never dropped.
    """
    if _table_exists_at(spark, name, path):
        spark.sql(f"DROP TABLE {name}")
    external_table(spark, name, schema, path, partition_by=partition_by)


def _insert(df: DataFrame, table: str, overwrite: bool) -> None:
    df.write.insertInto(table, overwrite)
    logger.info("%s %s", "replaced" if overwrite else "added to", table)


def load_fact(df: DataFrame, table: str, append: bool = False) -> None:
    """Load a fact table by column position, overwriting it unless ``append`` is set."""
    _insert(df, table, overwrite=not append)


def load_dimension(df: DataFrame, table: str, mode: str = "append") -> None:
    """Load a dimension table by column position.

    Modes ``delete-load`` and ``truncate`` (case-insensitive) overwrite it; all others append.
    """
    _insert(df, table, overwrite=mode.lower() in OVERWRITE_MODES)


def run_audited_loads(spark: SparkSession, loads: Sequence[TableLoad]) -> DataFrame:
    """Load distinct tables concurrently and return their row counts before and after loading."""

    def load_and_audit(load: TableLoad) -> tuple:
        rows_before = spark.table(load.table).count()
        if load.loader == "fact":
            load_fact(load.rows, load.table, append=load.mode.lower() == "append")
        else:
            load_dimension(load.rows, load.table, load.mode)
        return (
            load.table,
            load.loader,
            load.mode,
            rows_before,
            spark.table(load.table).count(),
        )

    return create_small_dataframe(
        spark,
        run_concurrently(spark, [partial(load_and_audit, load) for load in loads]),
        "table_name string, loader string, load_mode string, rows_before bigint, rows_after bigint",
    )


def overwrite_date_partitions(
    df: DataFrame, table: str, partition_col: str, dates: Collection[date]
) -> None:
    """Overwrite the partitions for ``dates`` with ``df``, leaving other partitions unchanged."""
    spark = df.sparkSession
    location = get_table_location(spark, table)
    overwrite_partitions(df, location, partition_col, dates)
    _recover_partitions(spark, table, location)


def _cast_to_table_types(df: DataFrame, table_schema: StructType) -> DataFrame:
    """Cast ``df`` to the table's column types, raising ``ValueError`` if any cast is lossy."""
    target_types = {
        field.name.lower(): field.dataType.simpleString() for field in table_schema
    }
    casts = {
        name: column(name).try_cast(target_types[name.lower()])
        for name, source_type in df.dtypes
        if target_types.get(name.lower(), source_type) != source_type
    }
    loss_checks = {
        name: F.bool_or(~casts[name].try_cast(source_type).eqNullSafe(column(name)))
        for name, source_type in df.dtypes
        if name in casts
    }
    loss_flags = df.agg(*loss_checks.values()).first() if loss_checks else ()
    if lossy := {
        name: target_types[name.lower()]
        for name, is_lossy in zip(loss_checks, loss_flags)
        if is_lossy
    }:
        raise ValueError(
            f"the delivery has values that the stored types cannot hold: {lossy}"
        )
    return df.withColumns(casts)


def publish_table(
    df: DataFrame, name: str, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a batch to a table with schema evolution and return the table.

    The first batch creates the table. Later batches match columns by name and may add columns and
    partitions; missing columns are filled with null. Existing files are never rewritten.
    The whole batch is rejected if any value cannot be cast losslessly to the table's column type.
    """
    spark = df.sparkSession
    schema = df.schema
    if not spark.catalog.tableExists(name) and glob(spark, join_path(path, "[^_.]*")):
        # Data files exist without a catalog entry, and earlier batches may have had more columns.
        existing_df = spark.read.parquet(path, mergeSchema=True).drop(*partition_by)
        schema = existing_df.unionByName(
            df.drop(*existing_df.columns), allowMissingColumns=True
        ).schema
    external_table(spark, name, schema, path, partition_by=partition_by)
    df = _cast_to_table_types(df, spark.table(name).schema)

    table_columns = {col_name.lower() for col_name in spark.table(name).columns}
    if new_fields := [
        field for field in df.schema if field.name.lower() not in table_columns
    ]:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_columns_ddl(new_fields)})")

    batch_columns = {col_name.lower() for col_name in df.columns}
    aligned_columns = [
        (
            column(col_name)
            if col_name.lower() in batch_columns
            else F.lit(None).alias(col_name)
        )
        for col_name in spark.table(name).columns
    ]
    aligned_df = df.select(*aligned_columns)
    # Rebalance so that each task does not write a small file to every partition.
    _insert(
        aligned_df.hint("rebalance", *partition_by) if partition_by else aligned_df,
        name,
        overwrite=False,
    )
    return spark.table(name)


def sql_over_views(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Register ``views`` as temporary views and run ``sql``, which may also use catalog tables."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)

"""Load daily JSON batches into typed staging tables.

A path template such as ``logs/{date}`` or ``logs/*/{date}-events.json`` locates each batch, with
``{date}`` formatted as ``yyyy-MM-dd``.
"""

import posixpath
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.columns import column, quoted
from tablecraft.functions.numbers import build_parse_sql
from tablecraft.sources.folders import glob, qualify_path, join_path
from tablecraft.sources.json_files import (
    Fields,
    build_string_schema,
    extract_json_paths,
    read_json_lines,
    require_fields,
)
from tablecraft.sources.tables import Schema, as_struct

DATE_PLACEHOLDER = "{date}"
RUN_DATE = "run_date"

_ISO_DATE = r"\d{4}-\d{2}-\d{2}"


def _build_date_pattern(spark: SparkSession, template: str) -> str:
    """Build a regex whose only group captures the batch date from a directory or file path."""
    prefix = qualify_path(spark, template).partition(DATE_PLACEHOLDER)[0]
    prefix_date_count = len(re.findall(_ISO_DATE, prefix))
    return f"{_ISO_DATE}.*?" * prefix_date_count + f"({_ISO_DATE})"


def list_available_dates(
    spark: SparkSession, template: str, start_date: date, end_date: date
) -> list[date]:
    """Return the sorted batch dates available from ``start_date`` to ``end_date``, inclusive."""
    if DATE_PLACEHOLDER not in template:
        raise ValueError(f"the path template {template!r} has no {DATE_PLACEHOLDER}")
    pattern = re.compile(_build_date_pattern(spark, template))
    matches = map(
        pattern.search, glob(spark, template.replace(DATE_PLACEHOLDER, "????-??-??"))
    )
    batch_dates = {date.fromisoformat(match[1]) for match in matches if match}
    return sorted(day for day in batch_dates if start_date <= day <= end_date)


def _resolve_input_paths(
    spark: SparkSession, template: str, run_dates: Sequence[date] | None
) -> list[str]:
    """Return the input paths for ``run_dates``, or for all dates if it is ``None``.

    When reading all dates, a directory with no batches yet resolves to itself and yields no rows.
    """
    root = posixpath.dirname(template.partition(DATE_PLACEHOLDER)[0]) or "."
    if (
        run_dates is None
        and glob(spark, root)
        and not glob(spark, join_path(root, "[^_.]*"))
    ):
        return [root] if DATE_PLACEHOLDER in template else [template]
    date_globs = ["*"] if run_dates is None else [day.isoformat() for day in run_dates]
    return sorted(
        {template.replace(DATE_PLACEHOLDER, date_glob) for date_glob in date_globs}
    )


def read_records(
    spark: SparkSession,
    paths: list[str],
    schema: Schema,
    fields: Fields = None,
    required: Sequence[str] = (),
    parsers: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Read JSON Lines, cast the records to ``schema`` and add the source path as ``_file``.

    ``fields`` maps columns to source field names, or lists one JSON path per column, such as
    ``$.user.id``. Fields are read as strings and then cast, so quoted numbers are accepted and
    invalid values become null; ``parsers`` overrides the cast for individual columns. Fails if a
    line is not valid JSON, or if a ``required`` column has no value in any record.
    """
    struct = as_struct(schema)
    require_fields(spark, paths, struct.names, fields, required)
    source_file = F.col("_metadata.file_path").alias("_file")
    if isinstance(fields, Sequence):
        lines_df = spark.read.text(paths, recursiveFileLookup=True).filter(
            F.col("value").rlike(r"\S")
        )
        records_df = lines_df.select(
            F.parse_json("value").alias("_record"), source_file
        )
        raw_df = records_df.withColumns(
            extract_json_paths(F.col("_record"), struct.names, fields)
        )
    else:
        string_schema = build_string_schema(struct.names)
        records_df = read_json_lines(
            spark, paths, string_schema, field_names=fields, strict=True
        )
        raw_df = records_df.select("*", source_file)

    typed_columns = {
        f.name: F.expr(build_parse_sql(quoted(f.name), f.dataType.simpleString()))
        for f in struct
    }
    typed_columns |= {
        name: parse(column(name)) for name, parse in (parsers or {}).items()
    }
    return raw_df.select(
        *(value.alias(name) for name, value in typed_columns.items()), "_file"
    )


def stage_json(
    spark: SparkSession,
    table: str,
    template: str,
    run_dates: Sequence[date] | None = None,
    **read_options,
) -> DataFrame:
    """Overwrite a table with the batches for ``run_dates`` (all by default) and return it.

    ``read_options`` are passed to :func:`read_records`. If the table has a ``run_date`` column, it
    is populated from the date in each row's source path rather than from a JSON field.
    """
    target_df = spark.table(table)
    paths = _resolve_input_paths(spark, template, run_dates)
    records_df = read_records(
        spark, paths, target_df.drop(RUN_DATE).schema, **read_options
    )
    path_date = F.regexp_extract("_file", _build_date_pattern(spark, template), 1)
    run_date = (path_date if DATE_PLACEHOLDER in template else F.lit(None)).try_cast(
        "date"
    )
    staged_df = records_df.withColumn(RUN_DATE, run_date).select(
        *map(column, target_df.columns)
    )
    staged_df.write.insertInto(table, overwrite=True)
    return spark.table(table)

"""Read and write JSON Lines, and parse potentially malformed JSON strings.

Only invalid syntax makes a record malformed. A type mismatch nulls just the affected field,
because the rest of the record may still matter, such as a consent opt-out.
"""

import logging
import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tablecraft.functions.columns import column, quoted
from tablecraft.functions.numbers import build_parse_sql
from tablecraft.sources.tables import Schema, as_struct

logger = logging.getLogger(__name__)

# Maps column names to source JSON field names where they differ.
FieldNames = Mapping[str, str] | None
# Either a field name mapping or one JSON path per column, such as ``$.user.id``.
Fields = Mapping[str, str] | Sequence[str] | None

# Reader options for external JSON Lines tables.
LINES_OPTIONS = {"recursiveFileLookup": "true", "mode": "DROPMALFORMED"}

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Gzip files are not splittable, so limit their size. The fastest compression level already
# removes most of the redundancy in JSON Lines.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "200000",
}

# Randomized so that input data cannot collide with or spoof this field name.
_SENTINEL_FIELD = f"_{secrets.token_hex(8)}"


def build_string_schema(names: Sequence[str]) -> StructType:
    """Build a schema of string fields, which accept any JSON value."""
    return StructType([StructField(name, StringType()) for name in names])


def to_source_schema(schema: Schema, field_names: FieldNames) -> StructType:
    """Return the schema with its columns renamed to the source JSON field names."""
    source_names = field_names or {}
    fields = as_struct(schema)
    return StructType(
        [StructField(source_names.get(f.name, f.name), f.dataType) for f in fields]
    )


def extract_json_paths(
    record: Column, names: Sequence[str], paths: Sequence[str]
) -> dict[str, Column]:
    """Map each column name to the string at its JSON path in the variant ``record``."""
    if len(paths) != len(names):
        raise ValueError(f"{len(paths)} JSON paths were given for {len(names)} columns")
    return {
        name: F.variant_get(record, path, "string") for name, path in zip(names, paths)
    }


def read_json_lines(
    spark: SparkSession,
    path: str | list[str],
    schema: Schema | None = None,
    *,
    field_names: FieldNames = None,
    nested: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Read JSON Lines, inferring the schema in an extra pass if none is given.

    Field names are case-sensitive; ``field_names`` maps columns to differently named source fields.
    Malformed lines are skipped and type mismatches become null. A ``strict`` read fails on either
    and is faster. In strict mode, disable ``nested`` to discover ``column=value`` partitions.
    """
    if schema is not None and not strict:
        records_df = read_json_tolerant(
            spark, path, schema, field_names, drop_malformed=True
        )
        return records_df.drop("corrupt_body", "malformed")
    mode = "FAILFAST" if strict else "DROPMALFORMED"
    reader = spark.read.options(recursiveFileLookup=nested, mode=mode)
    if not field_names:
        return reader.json(path, schema)
    return reader.json(path, to_source_schema(schema, field_names)).toDF(
        *as_struct(schema).names
    )


def write_json_lines(
    df: DataFrame,
    path: str,
    *,
    append: bool = False,
    partition_by: Sequence[str] = (),
    compress: bool = False,
) -> DataFrame:
    """Overwrite or append to a JSON Lines directory and return a DataFrame of its full contents.

    ``compress`` writes ``.json.gz`` files, which this module's readers decompress transparently.
    """
    writer = df.write.options(**GZIP_OPTIONS) if compress else df.write
    writer.mode("append" if append else "overwrite").partitionBy(*partition_by).json(
        path
    )
    logger.info("%s %s", "added to" if append else "replaced", path)
    stored_df = read_json_lines(
        df.sparkSession, path, df.schema, nested=False, strict=True
    )
    return stored_df.select(*map(column, df.columns)) if partition_by else stored_df


def _typed(sql_expr: str, data_type: DataType) -> Column:
    """Parse the string-valued ``sql_expr`` as ``data_type``, returning null on failure."""
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        open_bracket = "[" if isinstance(data_type, ArrayType) else "{"
        return F.from_json(
            F.when(F.expr(sql_expr).startswith(open_bracket), F.expr(sql_expr)),
            data_type,
        )
    return F.expr(build_parse_sql(sql_expr, data_type.simpleString()))


def _with_parsed_object(
    df: DataFrame, output_col: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse ``text`` into the struct column ``output_col``.

    The result is null unless ``text`` is exactly one JSON object with no type mismatches.
    """
    # from_json ignores trailing content after the first value. Wrap the text in an envelope where
    # the sentinel is the second array element only if the text is exactly one value.
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL_FIELD}":['),
            text,
            F.lit(f',{{"{_SENTINEL_FIELD}":""}}]}}'),
        ),
        build_string_schema(["_failed"]).add(
            _SENTINEL_FIELD,
            ArrayType(StructType([*schema, *build_string_schema([_SENTINEL_FIELD])])),
        ),
        {**STRICT_JSON, "columnNameOfCorruptRecord": "_failed"},
    )
    # Use a generator to parse the JSON once; with a projection, each filter would parse it again.
    unwrapped_df = df.select("*", F.inline(F.array(envelope)))
    is_valid = (
        F.isnull("_failed") & F.get(_SENTINEL_FIELD, 1)[_SENTINEL_FIELD].isNotNull()
    )
    return unwrapped_df.withColumn(
        output_col, F.when(is_valid, F.get(_SENTINEL_FIELD, 0))
    ).drop("_failed", _SENTINEL_FIELD)


def parse_json_objects(
    df: DataFrame,
    json_col: str,
    schema: Schema,
    field_names: FieldNames = None,
    *,
    drop_malformed: bool = False,
) -> DataFrame:
    """Parse ``json_col``, adding a ``malformed`` flag and a column for each field in ``schema``.

    Regardless of the schema, a value is malformed unless it is exactly one complete JSON object.
    All fields of a malformed record are null, as are missing fields and type mismatches. For
    duplicate keys, the last value is used.
    """
    source_schema = to_source_schema(schema, field_names)
    # Only records that fail typed parsing are parsed again with an all-string schema.
    fallback_json = F.when(F.isnull("_typed"), column(json_col))
    records_df = _with_parsed_object(df, "_typed", column(json_col), source_schema)
    records_df = _with_parsed_object(
        records_df, "_texts", fallback_json, build_string_schema(source_schema.names)
    )

    def extract_field(field: StructField) -> Column:
        fallback_value = _typed(f"_texts.{quoted(field.name)}", field.dataType)
        return F.when(F.isnull("_typed"), fallback_value).otherwise(
            F.col("_typed")[field.name]
        )

    values = (
        extract_field(field).alias(name)
        for field, name in zip(source_schema, as_struct(schema).names)
    )
    is_malformed = (F.isnull("_typed") & F.isnull("_texts")).alias("malformed")
    parsed_df = records_df.select(*map(column, df.columns), is_malformed, *values)
    return parsed_df.filter(~F.col("malformed")) if drop_malformed else parsed_df


def parse_lines(
    lines_df: DataFrame, schema: Schema, fields: Fields = None
) -> DataFrame:
    """Parse a batch or streaming text source as JSON Lines, skipping blank lines.

    Returns the columns ``file``, ``line`` and ``malformed``, followed by the typed fields.
    """
    non_blank_df = lines_df.filter(F.btrim("value", F.lit(" \t")) != "")
    non_blank_df = non_blank_df.select("_metadata.file_path", "value").toDF(
        "file", "line"
    )
    if not isinstance(fields, Sequence):
        return parse_json_objects(non_blank_df, "line", schema, fields)

    struct = as_struct(schema)
    flagged_df = parse_json_objects(non_blank_df, "line", StructType())
    flagged_df = flagged_df.withColumn(
        "_record", F.when(~F.col("malformed"), F.try_parse_json("line"))
    )
    extracted_df = flagged_df.withColumns(
        extract_json_paths(F.col("_record"), struct.names, fields)
    )
    typed_columns = {
        field.name: _typed(quoted(field.name), field.dataType) for field in struct
    }
    return extracted_df.withColumns(typed_columns).drop("_record")


def read_json_tolerant(
    spark: SparkSession,
    path: str | list[str],
    schema: Schema,
    fields: Fields = None,
    *,
    drop_malformed: bool = False,
) -> DataFrame:
    """Read JSON Lines recursively, keeping the raw text of malformed lines in ``corrupt_body``."""
    parsed_df = parse_lines(
        spark.read.text(path, recursiveFileLookup=True), schema, fields
    )
    corrupt_body = F.when(F.col("malformed"), F.col("line")).alias("corrupt_body")
    records_df = parsed_df.select(
        corrupt_body, "malformed", *map(column, as_struct(schema).names)
    )
    return records_df.filter(~F.col("malformed")) if drop_malformed else records_df


def require_fields(
    spark: SparkSession,
    path: str | list[str],
    names: Sequence[str],
    fields: Fields,
    required: Sequence[str],
) -> None:
    """Raise ``ValueError`` if a ``required`` column in ``names`` is null in every record.

    This usually indicates a misnamed field. The scan stops at the first record that has all the
    required fields. Input with no records passes.
    """
    records_df = read_json_tolerant(
        spark, path, build_string_schema(names), fields, drop_malformed=True
    )
    if not required or not records_df.dropna(subset=list(required)).isEmpty():
        return
    total, *non_null_counts = records_df.agg(
        F.count("*"), *(F.count(column(name)) for name in required)
    ).first()
    if total and (
        missing_columns := [
            name for name, count in zip(required, non_null_counts) if not count
        ]
    ):
        raise ValueError(
            f"no record of {path} has a field for the columns {missing_columns}"
        )

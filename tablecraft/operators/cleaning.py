"""Missing-value handling, data cleaning and row-level validation rules."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import column, quoted
from tablecraft.functions.numbers import finite_or_null
from tablecraft.functions.text import contains_text
from tablecraft.sources.tables import Schema, as_struct


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns, which can contain NaN."""
    return [name for name, data_type in df.dtypes if data_type in ("float", "double")]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark otherwise treats NaN as greater than any other value."""
    return df.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in floating_columns(df)}
    )


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and positive or negative infinity with null."""
    return df.withColumns({name: finite_or_null(name) for name in floating_columns(df)})


def is_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """Return a predicate for rows with a null or NaN in ``subset`` (default: all columns)."""
    names = df.columns if subset is None else subset
    null_checks = [f"{quoted(name)} IS NULL" for name in names]
    nan_checks = [
        f"isnan({quoted(name)})" for name in floating_columns(df) if name in names
    ]
    return F.expr(" OR ".join(null_checks + nan_checks))


def drop_missing(
    df: DataFrame, subset: Sequence[str] | None = None, *, blank: bool = False
) -> DataFrame:
    """Drop rows with missing values. If ``blank`` is set, empty strings also count as missing."""
    is_complete = ~is_incomplete(df, subset)
    if blank:
        for name, data_type in df.dtypes:
            if data_type == "string" and (subset is None or name in subset):
                is_complete &= column(name) != ""
    return df.filter(is_complete)


def all_finite(columns: Sequence[str]) -> Column:
    """Return a predicate for rows where all the given numeric columns are finite."""
    conditions = [f"abs(double({quoted(name)})) < double('inf')" for name in columns]
    return F.expr(" AND ".join(conditions) or "true")


def filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows where all the given numeric columns are finite."""
    return df.filter(all_finite(columns))


def as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns and cast them to double."""
    return df.selectExpr(
        *(f"double({name}) AS {name}" for name in map(quoted, columns))
    )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns by name. Missing columns and failed casts yield null."""
    existing_columns = {name.lower() for name in df.columns}

    def column_or_null(name: str) -> Column:
        return column(name) if name.lower() in existing_columns else F.lit(None)

    fields = as_struct(schema)
    return df.select(
        *(column_or_null(f.name).try_cast(f.dataType).alias(f.name) for f in fields)
    )


def repair_sign(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Take the absolute value of columns that must be non-negative."""
    return df.withColumns({name: F.abs(column(name)) for name in columns})


def canonicalize_labels(
    df: DataFrame, name: str, labels: Mapping[str, str]
) -> DataFrame:
    """Map values to canonical labels by case-insensitive substring match.

    Mappings apply in order, each to the result of the previous one. Unmatched values are unchanged.
    """
    for substring, label in labels.items():
        df = df.withColumn(
            name, F.when(contains_text(name, substring), label).otherwise(column(name))
        )
    return df


def _filter_violating_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Keep rows that violate any rule, using a plain filter Spark can push down past shuffles."""
    return df.filter(reduce(operator.or_, rules.values()))


def rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per input row and violated rule, with ``rule_name`` as the first column.

    ``rules`` maps each rule name to a condition that is true for violating rows.
    """
    rule_names = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in rules.items()))
    )
    return _filter_violating_rows(df, rules).select(
        F.explode(rule_names).alias("rule_name"), "*"
    )


def violation_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count ``violations`` per ``rule_name`` in one scan, including rules with no violations.

    ``rules`` maps each rule name to a condition that is true for violating rows.
    """
    counts = (F.count_if(cond).alias(name) for name, cond in rules.items())
    return (
        _filter_violating_rows(df, rules)
        .agg(*counts)
        .unpivot([], None, "rule_name", "violations")
    )


def enforce_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the same rows with lazy checks that fail the job on the first rule violation.

    ``rules`` maps each rule name to a condition that is true for violating rows.
    """
    for name, cond in rules.items():
        error = F.raise_error(F.lit(f"a row breaks the rule {name}"))
        df = df.filter(F.when(cond, error).otherwise(True))
    return df

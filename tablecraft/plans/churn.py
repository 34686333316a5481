"""Build the sheets of a telecom churn dashboard.

Subscribers are scanned once to build an extract of sums and counts, grouped by the four filterable
columns. Every sheet, for any filter selection, is then a roll-up of that extract.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.cleaning import non_finite_to_null
from tablecraft.operators.joins import union_all
from tablecraft.sources.csv_files import read_csv_by_name
from tablecraft.sources.folders import require_no_overlap, join_path
from tablecraft.sources.outputs import write_outputs
from tablecraft.sources.tables import write_parquet

SUBSCRIBER_SCHEMA = """
    case_order bigint, state_name string, population int, area string, age int, income double,
    marital string, gender string, churn string, outage_sec_perweek double, contacts int,
    yearly_equip_failure int, contract string, tenure double, monthly_charge double,
    internet_service string, tablet string, phone string, multiple_lines string,
    streaming_tv string, streaming_movies string,
    item1 int, item2 int, item3 int, item4 int, item5 int, item6 int, item7 int, item8 int
"""

Selections = Mapping[str, Sequence[str]]


class Sheet(NamedTuple):
    """A sheet's grouping columns, and its measures in display order."""

    groups: Sequence[str]
    measures: Mapping[str, str]


SHEETS = {
    "revenue": Sheet(["contract", "retained"], {"monthly_charge": "sum"}),
    "states": Sheet(["state_name"], {"churn": "count"}),
    "marital": Sheet(["marital"], {"population": "sum"}),
    "profile": Sheet(
        ["churn"], {"income": "mean", "monthly_charge": "mean", "age": "mean"}
    ),
    "satisfaction": Sheet([], {f"item{number}": "mean" for number in range(1, 9)}),
    "reliability": Sheet(
        [],
        {
            "yearly_equip_failure": "mean",
            "outage_sec_perweek": "mean",
            "tenure": "mean",
            "contacts": "sum",
        },
    ),
}
SELECTABLE = ["churn", "state_name", "marital", "contract"]
SAVED_SELECTION = {"churn": ["Yes"]}

# The services that make up a bundle, and the bundle sheet's default monthly charge range.
SERVICES = [
    "internet_service",
    "multiple_lines",
    "streaming_tv",
    "streaming_movies",
    "tablet",
    "phone",
]
CHARGE_RANGE = (79.97886, 290.160419)

# Per aggregation type: the partial aggregates stored in the extract and their roll-up expression.
_PARTIAL_AGGREGATES = {"sum": ["sum"], "count": ["count"], "mean": ["sum", "count"]}
_ROLLUP_EXPRESSIONS = {
    "sum": "sum({0}_sum)",
    "count": "sum({0}_count)",
    "mean": "try_divide(sum({0}_sum), sum({0}_count))",
}


def _is_retained() -> Column:
    return (F.col("churn") == "No").alias("retained")


def build_extract(subscribers: DataFrame) -> DataFrame:
    """Pre-aggregate the sums and counts that the sheets need, grouped by the filterable columns."""
    agg_exprs = dict.fromkeys(
        f"{agg_func}({col_name}) AS {col_name}_{agg_func}"
        for sheet in SHEETS.values()
        for col_name, agg_type in sheet.measures.items()
        for agg_func in _PARTIAL_AGGREGATES[agg_type]
    )
    totals = (
        non_finite_to_null(subscribers)
        .groupBy(*SELECTABLE)
        .agg(*map(F.expr, agg_exprs))
    )
    return totals.select("*", _is_retained())


def build_sheet_table(
    extract: DataFrame, sheet_name: str, selections: Selections | None = None
) -> DataFrame:
    """Build a sheet's table with one column per measure.

    Each selection filters every sheet except its source sheet, which groups by the selected column.
    """
    sheet = SHEETS[sheet_name]
    for filter_col, values in (selections or {}).items():
        if filter_col not in SELECTABLE:
            raise ValueError(
                f"selections can be made on {SELECTABLE}, not on {filter_col!r}"
            )
        if filter_col not in sheet.groups:
            extract = extract.filter(F.col(filter_col).isin(list(values)))
    measures = (
        F.expr(_ROLLUP_EXPRESSIONS[agg_type].format(col_name)).alias(
            f"{col_name}_{agg_type}"
        )
        for col_name, agg_type in sheet.measures.items()
    )
    return extract.groupBy(*sheet.groups).agg(*measures)


def to_long_format(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union sheets into ``sheet``, ``member``, ``retained``, ``measure``, ``amount``."""

    def unpivot_sheet(sheet_name: str, table: DataFrame) -> DataFrame:
        member, retained = [*SHEETS[sheet_name].groups, "NULL", "NULL"][:2]
        measures = SHEETS[sheet_name].measures
        stack_args = ", ".join(
            f"'{col_name}', double({col_name}_{agg_type})"
            for col_name, agg_type in measures.items()
        )
        return table.selectExpr(
            f"'{sheet_name}' AS sheet",
            f"string({member}) AS member",
            f"boolean({retained}) AS retained",
            f"stack({len(measures)}, {stack_args}) AS (measure, amount)",
        )

    return union_all([unpivot_sheet(name, table) for name, table in tables.items()])


def cross_filter(extract: DataFrame, selections: Selections) -> DataFrame:
    """Apply the selections to all six sheets and combine them with :func:`to_long_format`."""
    return to_long_format(
        {name: build_sheet_table(extract, name, selections) for name in SHEETS}
    )


def service_bundle_matrix(
    subscribers: DataFrame, charge_range: tuple[float, float] = CHARGE_RANGE
) -> DataFrame:
    """Compute ``mean_charge`` per bundle for subscribers whose charge is in ``charge_range``."""
    in_range_df = subscribers.filter(F.col("monthly_charge").between(*charge_range))
    return in_range_df.groupBy(*SERVICES).agg(
        F.avg("monthly_charge").alias("mean_charge")
    )


def population_by_state(subscribers: DataFrame) -> DataFrame:
    """Sum the population of subscribers' local areas by state and retention status."""
    grouped = subscribers.groupBy("state_name", _is_retained())
    return grouped.agg(F.sum("population").alias("total_population"))


def run_churn_dashboard(
    spark: SparkSession,
    source: str,
    output: str,
    selections: Selections = SAVED_SELECTION,
    line_breaks: bool = True,
) -> DataFrame:
    """Refresh the dashboard from a subscriber CSV, filtered to churned subscribers by default.

    Overwrites the ``extract`` Parquet directory and one CSV directory per sheet under ``output``,
    and returns the sheets combined with :func:`to_long_format`.
    """
    require_no_overlap(spark, output, source)
    subscribers = read_csv_by_name(spark, source, SUBSCRIBER_SCHEMA, line_breaks)
    extract = write_parquet(build_extract(subscribers), join_path(output, "extract"))
    tables = {name: build_sheet_table(extract, name, selections) for name in SHEETS}
    return to_long_format(write_outputs(spark, output, tables))

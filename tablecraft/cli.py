"""Run a job or a report.

Required parameters are positional arguments and optional ones are --options. Pass dates as
yyyy-MM-dd, and lists and mappings as JSON.
"""

import argparse
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from tablecraft.plans import (
    churn,
    clickstream,
    discovery,
    employees,
    exploration,
    finance,
    housing,
    lakehouse,
    market_basket,
    products,
    purchases,
    restaurant_sales,
    warehouse,
)
from tablecraft.reports import all_reports
from tablecraft.session import build_session
from tablecraft.streaming import plays, sensors

JOBS = {
    "lakehouse": lakehouse.run_lakehouse,
    "customer-trusted": lakehouse.run_customer_trusted,
    "accelerometer-trusted": lakehouse.run_accelerometer_trusted,
    "customer-curated": lakehouse.run_customer_curated,
    "step-trainer-trusted": lakehouse.run_step_trainer_trusted,
    "training-curated": lakehouse.run_training_curated,
    "consent-append": lakehouse.run_consent_append,
    "publish-readings": lakehouse.run_publish_readings,
    "lake-sql": lakehouse.run_lake_sql,
    "quarantine": lakehouse.run_quarantine,
    "star-load": warehouse.run_star_load,
    "star-backfill": warehouse.run_star_backfill,
    "star-checks": warehouse.run_star_checks,
    "listener-upsert": warehouse.run_listener_upsert,
    "log-to-csv": clickstream.run_log_to_csv,
    "normalize-transactions": purchases.run_normalize_transactions,
    "clean-contacts": purchases.run_clean_contacts,
    "import-products": products.run_import_products,
    "clean-employees": employees.run_clean_employees,
    "financial-report": finance.run_financial_report,
    "market-basket": market_basket.run_market_basket,
    "normalize-order-lines": market_basket.run_normalize_order_lines,
    "inferred-load": discovery.run_inferred_load,
    "weather-stack": restaurant_sales.run_weather_stack,
    "daily-sales": restaurant_sales.run_daily_sales,
    "sales-by-city": restaurant_sales.run_city_exploration,
    "sales-model": restaurant_sales.run_sales_model,
    "price-model": housing.run_price_model,
    "luxury-model": housing.run_luxury_model,
    "component-regression": housing.run_component_regression,
    "price-estimates": housing.run_price_estimates,
    "churn-dashboard": churn.run_churn_dashboard,
    "exploration": exploration.run_exploration,
    "ingest-consenting": sensors.ingest_consenting,
    "ingest-trusted-readings": sensors.ingest_trusted_readings,
    "merge-trusted-customers": sensors.merge_trusted_customers,
    "ingest-play-fact": plays.ingest_play_fact,
    "stream-star-load": plays.stream_star_load,
    "count-hourly-plays": plays.count_hourly_plays,
}

_CONVERTERS = {str: str, int: int, float: float, date: date.fromisoformat}


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if typing.get_origin(param_type) in (types.UnionType, typing.Union):
        param_type = typing.get_args(param_type)[0]
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {"type": _CONVERTERS.get(param_type, json.loads)}

    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **kwargs
        )


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    summary = description.partition("\n")[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.set_defaults(function=function)
    for parameter in inspect.signature(function).parameters.values():
        if parameter.name != "spark":
            _add_parameter(parser, parameter)
    parser.add_argument(
        "--show", type=int, metavar="ROWS", help="print this many result rows"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    return parser


def build_parser(
    program: str = "tablecraft", commands: Mapping[str, Callable] | None = None
) -> argparse.ArgumentParser:
    """Build the argument parser for ``commands``, defaulting to all jobs and reports."""
    parser = argparse.ArgumentParser(prog=program, description=__doc__)
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting, which overrides the library's own; may be repeated",
    )
    jobs = parser.add_subparsers(metavar="job", required=True)
    for name, job in (commands or JOBS).items():
        _add_command(jobs, name, job)
    if commands:
        return parser

    report = jobs.add_parser(
        "report", help="Run a query over a folder of raw Parquet tables."
    )
    reports = report.add_subparsers(metavar="name", required=True)
    for name, query in all_reports().items():
        _add_command(reports, name.replace("_", "-"), query).set_defaults(show=20)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run a command in the session configured by ``spark-submit``, falling back to a local one."""
    args = vars((parser or build_parser()).parse_args(argv))
    function, num_rows, path = (
        args.pop(name, None) for name in ("function", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tablecraft").setLevel(logging.INFO)
    spark = build_session(
        f"tablecraft {function.__name__}", settings=dict(args.pop("conf"))
    )
    result = function(spark, **args)
    if path:
        result.write.parquet(path)
        result = spark.read.parquet(path)
    if num_rows:
        result.show(num_rows, truncate=False)

"""Check that each report with a ``*_SQL`` constant matches that query's result in DuckDB."""

import inspect

import pytest

from tablecraft.reports import all_reports
from tests.support import assert_matches_sql, get_physical_plan

REPORTS = {
    report: sql
    for name, report in all_reports().items()
    if (sql := getattr(inspect.getmodule(report), f"{name.upper()}_SQL", None))
}


def test_every_sql_constant_has_a_report():
    modules = {inspect.getmodule(report) for report in all_reports().values()}
    assert sum(
        name.endswith("_SQL") for module in modules for name in vars(module)
    ) == len(REPORTS)


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, data_dir, report):
    result = report(spark, data_dir)
    assert_matches_sql(result, data_dir, REPORTS[report])

    plan = get_physical_plan(result)
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
    assert ("EvalPython" in plan) == report.__name__.startswith("custom_function_")

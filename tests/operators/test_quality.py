import pytest

from tablecraft.operators.quality import (
    QualityCheck,
    QualityError,
    check_results_table,
    require_checks,
    run_checks,
)
from tests.support import collect_rows

CHECKS = [
    QualityCheck("right", "SELECT 3, 'ignored'", 3),
    QualityCheck("wrong", "SELECT 1"),
    QualityCheck("no row", "SELECT 0 WHERE false"),
    QualityCheck("unknown column", "SELECT count(absent) FROM range(1)"),
    QualityCheck("fails in a task", "SELECT sum(1 DIV id) FROM range(2)"),
]


def test_reports_all_check_results(spark):
    report = check_results_table(spark, run_checks(spark, CHECKS))
    assert collect_rows(report.selectExpr("* EXCEPT (error)", "error IS NOT NULL")) == [
        ("right", 3, 3, True, False),
        ("wrong", 0, 1, False, False),
        ("no row", 0, None, False, True),
        ("unknown column", 0, None, False, True),
        ("fails in a task", 0, None, False, True),
    ]


@pytest.mark.parametrize(
    ("fail_fast", "failed"), [(True, CHECKS[1:2]), (False, CHECKS[1:])]
)
def test_require_checks_fails_fast_or_collects_all_failures(spark, fail_fast, failed):
    require_checks(spark, CHECKS[:1], fail_fast=fail_fast)
    with pytest.raises(QualityError, match="wrong: expected 0, found 1") as exc_info:
        require_checks(spark, CHECKS, fail_fast=fail_fast)
    assert [result.check for result in exc_info.value.failures] == failed


@pytest.mark.parametrize(
    "checks",
    [[], [CHECKS[1], QualityCheck("blank", " ")], [QualityCheck("none", None)]],
)
def test_rejects_empty_check_list_or_missing_sql(spark, checks):
    with pytest.raises(ValueError):
        run_checks(spark, checks)
    with pytest.raises(ValueError):
        require_checks(spark, checks, fail_fast=True)

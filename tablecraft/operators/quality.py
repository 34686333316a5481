"""Data quality checks defined as SQL queries with expected values."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.session import run_concurrently
from tablecraft.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class QualityCheck:
    """A check that the first column of the first row returned by ``sql`` equals ``expected``."""

    name: str
    sql: str
    expected: object = 0


@dataclass(frozen=True)
class CheckResult:
    """The result of a check. ``error`` is set if the query failed or returned no rows."""

    check: QualityCheck
    actual: object = None
    error: str | None = None

    @property
    def passed(self) -> bool:
        return self.error is None and self.actual == self.check.expected

    def __str__(self) -> str:
        message = (
            self.error or f"expected {self.check.expected!r}, found {self.actual!r}"
        )
        return f"{self.check.name}: {message}"


class QualityError(RuntimeError):
    """Raised when one or more checks fail; ``failures`` holds their results."""

    def __init__(self, failures: Sequence[CheckResult]):
        super().__init__("; ".join(map(str, failures)))
        self.failures = list(failures)


def _validate_checks(checks: Sequence[QualityCheck]) -> None:
    if not checks:
        raise ValueError("no checks were given")
    for check in checks:
        if not (check.sql and check.sql.strip()):
            raise ValueError(f"the check {check.name} has no SQL")


def _evaluate(spark: SparkSession, check: QualityCheck) -> CheckResult:
    try:
        row = spark.sql(check.sql).first()
    except (PySparkException, Py4JJavaError) as exc:
        return CheckResult(check, error=str(exc).strip().partition("\n")[0])
    return (
        CheckResult(check, row[0])
        if row
        else CheckResult(check, error="the query returned no row")
    )


def run_checks(
    spark: SparkSession, checks: Sequence[QualityCheck]
) -> list[CheckResult]:
    """Run all checks concurrently. A query error or an empty result counts as a failure."""
    _validate_checks(checks)
    return run_concurrently(
        spark, [partial(_evaluate, spark, check) for check in checks]
    )


def require_checks(
    spark: SparkSession, checks: Sequence[QualityCheck], *, fail_fast: bool = False
) -> list[CheckResult]:
    """Return the results if all checks pass, otherwise raise :class:`QualityError`.

    With ``fail_fast``, raise on the first failure instead of running every check.
    """
    _validate_checks(checks)
    batches = [[check] for check in checks] if fail_fast else [checks]
    results = []
    for batch in batches:
        results += run_checks(spark, batch)
        if failures := [result for result in results if not result.passed]:
            raise QualityError(failures)
    return results


def check_results_table(
    spark: SparkSession, results: Sequence[CheckResult], value_type: str = "bigint"
) -> DataFrame:
    """Convert results to a DataFrame, casting expected and actual values to ``value_type``."""

    def to_optional_str(value: object) -> str | None:
        return None if value is None else str(value)

    rows = [
        (
            result.check.name,
            to_optional_str(result.check.expected),
            to_optional_str(result.actual),
            result.passed,
            result.error,
        )
        for result in results
    ]
    schema = "check_name string, expected string, actual string, passed boolean, error string"
    cast_exprs = {name: F.col(name).cast(value_type) for name in ("expected", "actual")}
    return create_small_dataframe(spark, rows, schema).withColumns(cast_exprs)

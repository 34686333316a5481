import math

import pytest

from tablecraft.plans import employees
from tablecraft.sources.csv_files import write_csv
from tests.support import assert_rows_equal


def record(employee_number, pay_method="Mail Check", hours=40, distance=1.0):
    return (employee_number, 30, "", "No", hours, pay_method, distance, 100.0)


@pytest.fixture
def records(table):
    return table(
        employees.EMPLOYEE_SCHEMA,
        *(record(1), record(1), record(1, distance=-1.0)),
        *(record(2, "Direct MAIL"), record(3, "direct-dep"), record(4, "pay card ")),
        *(
            record(5, hours=400),
            record(6, distance=math.nan),
            record(7, None, hours=None),
        ),
    )


def test_cleans_employee_csv(spark, records, folder):
    write_csv(records, folder("raw"))
    assert_rows_equal(
        employees.run_clean_employees(spark, folder("raw"), folder("clean")),
        [
            record(1),
            record(1),
            record(2),
            record(3, "Direct Deposit"),
            record(4, "pay card "),
        ],
    )


def test_counts_violations_before_and_after_cleaning(records):
    assert_rows_equal(
        employees.count_violations(records),
        [
            *(
                ("incomplete", 2, 0),
                ("negative_distance", 1, 0),
                ("negative_salary", 0, 0),
            ),
            *(("not_full_time", 1, 0), ("odd_pay_method", 2, 0)),
        ],
    )


def test_outlier_hours_are_reported_per_employee_number_bin(table):
    rows = [(0, 40), (4, 40), (4, 40), (5, 400), (100, 40), (None, 0), (999, None)]
    actual = employees.hours_by_employee_number(
        table("employee_number bigint, hours_weekly int", *rows)
    )
    expected_bins = [(0, 40, 3, 0, 4), (1, 400, 1, 5, 5), (19, 40, 1, 100, 100)]
    assert_rows_equal(actual, [*expected_bins, (None, 0, 1, None, None)])

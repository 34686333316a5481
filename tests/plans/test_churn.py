import math

import pytest

from tablecraft.plans import churn
from tablecraft.sources.csv_files import read_csv, write_csv
from tests.support import assert_rows_equal


@pytest.fixture
def subscribers(table):
    return table(
        churn.SUBSCRIBER_SCHEMA,
        {
            "state_name": "A",
            "churn": "Yes",
            "income": 10,
            "item1": 1,
            "monthly_charge": 80,
        },
        {
            "state_name": "B",
            "churn": "Yes",
            "income": math.inf,
            "item1": 4,
            "monthly_charge": 79,
        },
        {
            "state_name": "B",
            "churn": "Yes",
            "income": 40,
            "item1": 4,
            "monthly_charge": math.nan,
        },
        {"state_name": "B", "churn": "No", "income": 7},
        {"state_name": None, "churn": None},
    )


def test_default_filter_applies_to_all_sheets_except_profile(
    spark, subscribers, folder
):
    write_csv(subscribers, folder("in"))
    sheets = churn.run_churn_dashboard(spark, folder("in"), folder("out"))
    assert_rows_equal(
        sheets.filter("measure IN ('income', 'item1', 'churn')").select(
            "sheet", "member", "amount"
        ),
        [
            *(
                ("profile", "Yes", 25.0),
                ("profile", "No", 7.0),
                ("profile", None, None),
            ),
            *(("states", "A", 1.0), ("states", "B", 2.0), ("satisfaction", None, 3.0)),
        ],
    )
    satisfaction = read_csv(spark, folder("out", "satisfaction"))
    assert satisfaction.columns == [f"item{number}_mean" for number in range(1, 9)]


def test_cross_filter_without_matches_keeps_only_source_and_ungrouped_sheets(
    subscribers,
):
    sheets = churn.cross_filter(churn.build_extract(subscribers), {"state_name": ["Z"]})
    assert_rows_equal(
        sheets.groupBy("sheet").agg({"amount": "sum"}),
        [("states", 4.0), ("satisfaction", None), ("reliability", None)],
    )


def test_cross_filter_rejects_non_dashboard_columns(subscribers):
    with pytest.raises(ValueError, match="gender"):
        churn.cross_filter(churn.build_extract(subscribers), {"gender": ["Female"]})


def test_charge_range_is_inclusive_and_excludes_nan(subscribers):
    assert_rows_equal(
        churn.service_bundle_matrix(subscribers, (80, 90)), [(*[None] * 6, 80.0)]
    )

import math

import pytest

from tablecraft.plans import finance
from tests.support import assert_rows_equal


@pytest.fixture
def filings(table):
    return table(
        finance.FINANCE_SCHEMA,
        *((1, "A", 10, 5, -1), (1, "A", 30, 5, 3), (None, "B", None, 0, 1)),
        *(
            (3, "C", math.inf, 2, None),
            (3, "C", math.nan, 2, -math.inf),
            (4, None, 1, 1, -2),
        ),
    )


def test_financial_report_returns_ratios_and_writes_side_outputs(
    spark, filings, folder
):
    filings.write.parquet(folder("in"))
    businesses = finance.run_financial_report(spark, folder("in"), folder("out"))
    assert_rows_equal(
        businesses.select("business_id", "debt_to_income", "negative_equity"),
        [
            (1, 2.0, True),
            (1, 6.0, False),
            (None, 0.0, False),
            (3, None, False),
            (4, 1.0, True),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(folder("out", "negative_equity")).select("business_id"),
        [(1,), (4,)],
    )
    statistics = spark.read.parquet(folder("out", "state_statistics"))
    medians = statistics.select(finance.STATE_COLUMN, "total_long_term_debt_median")
    assert_rows_equal(medians, [("A", 20.0), ("B", None), ("C", None)])


def test_leverage_ranking_breaks_ties_by_name_and_sorts_nulls_last(filings):
    assert_rows_equal(
        finance.rank_states_by_leverage(finance.deduplicate_filings(filings)),
        [
            ("A", 2, 1.0, 4.0, 1, 1),
            ("B", 0, 1.0, 0.0, 2, 2),
            ("C", 1, None, None, 3, 3),
        ],
    )

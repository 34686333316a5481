from tablecraft.reports import finance
from tests import brute_force
from tests.support import assert_rows_equal, query_duckdb


def test_debt_revenue_grid(spark, data_dir):
    businesses = query_duckdb(
        data_dir, f"{finance.BUSINESSES_CTE} FROM businesses"
    ).df()
    expected = brute_force.scatter_grid(
        businesses, "total_long_term_debt", "total_revenue"
    )
    assert_rows_equal(finance.debt_revenue_grid(spark, data_dir), expected)

import pytest

from tablecraft.reports import clickstream, finance
from tests.support import query_duckdb


def test_approx_daily_listeners_are_within_tolerance(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """
        SELECT epoch_ms(ts)::DATE, count(*), count(DISTINCT user_id)
        FROM listen_log WHERE ts IS NOT NULL AND user_id <> '' GROUP BY ALL ORDER BY ALL
        """,
    ).fetchall()
    estimated = sorted(clickstream.approx_daily_listeners(spark, data_dir).collect())
    assert estimated == [
        (day, events, pytest.approx(n, rel=0.05, abs=2)) for day, events, n in exact
    ]


def test_approx_state_quartiles_are_within_rank_tolerance(spark, data_dir):
    businesses = query_duckdb(data_dir, f"{finance.BUSINESSES_CTE} FROM filings").df()
    metrics = businesses.drop(columns="business_id").melt("business_state").dropna()
    groups = dict(list(metrics.groupby(["business_state", "variable"]).value))
    estimated = finance.approx_state_quartiles(spark, data_dir).collect()
    assert len(estimated) == len(groups)
    for state, metric, n, *quartiles in estimated:
        values = groups[state, metric]
        tolerance = 0.001 * n + 1
        assert n == len(values)
        for p, actual in zip((0.25, 0.5, 0.75), quartiles):
            assert actual in set(values)
            assert (
                (values < actual).sum() + 1 - tolerance
                <= p * n
                <= (values <= actual).sum() + tolerance
            )

import math
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tablecraft.plans import restaurant_sales
from tablecraft.plans.restaurant_sales import MEASURES, WEATHER_SCHEMA
from tablecraft.reports.restaurant_sales import SALES_CTE, read_weather
from tablecraft.sources.csv_files import read_csv, write_csv
from tests import brute_force
from tests.support import assert_rows_equal, query_duckdb, write_lines

SATURDAY = date(2024, 7, 6)


def test_city_files_are_unioned_by_name_and_feed_sales_job(spark, folder):
    write_lines(
        folder("a.csv"), "station_id,obs_date,tavg,snow", f"1,{SATURDAY},20.5,0"
    )
    write_lines(folder("b.csv"), "prcp,obs_date,station_id,tavg", "3,2024-12-02,2,-1")
    city_paths = {"Ash": folder("a.csv"), "Oak": folder("b.csv")}
    weather = restaurant_sales.run_weather_stack(spark, city_paths, folder("stacked"))
    assert_rows_equal(
        weather.select("city", "station_id", "prcp", "month_name", "season", "weekend"),
        [
            ("Ash", 1, None, "July", "Summer", "Yes"),
            ("Oak", 2, 3.0, "December", "Winter", "No"),
        ],
    )

    weights = {"Yes": 3, "No": 1}
    sales = restaurant_sales.run_daily_sales(
        spark, folder("stacked"), folder("sales"), {"Ash": 2000}, weights
    )
    assert_rows_equal(
        sales.select("city", "prcp", "daily_sales"),
        [("Ash", 0.0, 50.5), ("Oak", 3.0, None)],
    )
    assert not {"snow", "weekend"} & set(sales.columns)


def test_non_finite_weather_values_are_treated_as_missing(table):
    day = {"obs_date": SATURDAY, "city": "Zelcombe"}
    weather = table(
        WEATHER_SCHEMA, day | {"tavg": 1, "prcp": math.inf}, day | {"tavg": math.nan}
    )
    assert_rows_equal(
        restaurant_sales.daily_sales(weather).select("daily_sales"),
        [(497.52,), (None,)],
    )


def expected_sales_model(data_dir: str, by_city: bool) -> list[tuple]:
    df = query_duckdb(data_dir, f"{SALES_CTE} FROM sales").df().dropna()
    df = df.assign(year=df.obs_date.dt.year, day_of_year=df.obs_date.dt.dayofyear)
    if by_city:
        dummies = pd.get_dummies(df.city, prefix="city", drop_first=True)
        df["season"] = df.month % 12 // 3 + 1
        features = [*MEASURES, "month", "season", "year", "day_of_year", *dummies]
    else:
        dummies = pd.get_dummies(df.season, prefix="season", drop_first=True)
        features = [
            *MEASURES,
            "estimated_population",
            "month",
            "year",
            "day_of_year",
            *dummies,
        ]
    df = df.join(dummies)
    is_test = brute_force.held_out(
        df.station_id.astype(str) + ":" + df.obs_date.astype(str), 0.2, 42
    )

    aic = partial(brute_force.linear_aic, df[~is_test], "daily_sales")
    selected = brute_force.search(features, aic, backward=True)[-1][3].split(",")
    coefficients, _ = brute_force.fit_least_squares(
        df[~is_test], "daily_sales", selected
    )
    sq_errors = (
        df.daily_sales - brute_force.build_design_matrix(df, selected) @ coefficients
    ) ** 2
    mse_by_split = [float(np.mean(sq_errors[mask])) for mask in (~is_test, is_test)]
    return [
        (*term, *mse_by_split)
        for term in zip(["intercept", *selected], coefficients.tolist())
    ]


@pytest.mark.parametrize("by_city", [True, False])
def test_sales_model_matches_brute_force_selection(spark, data_dir, folder, by_city):
    write_csv(
        restaurant_sales.daily_sales(read_weather(spark, data_dir)), folder("sales")
    )
    terms = restaurant_sales.run_sales_model(
        spark, folder("sales"), folder("out"), by_city
    )
    assert_rows_equal(terms, expected_sales_model(data_dir, by_city), 1e-7)

    summaries = read_csv(spark, folder("out", "summaries"), infer_types=True)
    trace = (
        read_csv(spark, folder("out", "trace"), infer_types=True)
        .orderBy("step")
        .collect()
    )
    expected_aics = [("full", trace[0].aic), ("selected", trace[-1].aic)]
    assert_rows_equal(summaries.select("fit", "selection_aic"), expected_aics)


def expected_city_exploration(data_dir):
    sales = query_duckdb(
        data_dir, f"{SALES_CTE} SELECT * FROM sales WHERE daily_sales IS NOT NULL"
    ).df()
    aggregations = {
        "days": "count",
        "min_sales": "min",
        "mean_sales": "mean",
        "max_sales": "max",
    }
    city_stats = (
        sales.groupby("city").daily_sales.agg(**aggregations).astype(float).unstack()
    )

    complete_df = sales.dropna()
    columns = [
        *(
            complete_df[name]
            for name in [*restaurant_sales.MEASURES, "month", "estimated_population"]
        ),
        *(
            complete_df.month % 12 // 3,
            complete_df.obs_date.dt.year,
            complete_df.obs_date.dt.dayofyear,
        ),
        *(complete_df.city == city for city in sorted(set(complete_df.city))[1:]),
    ]
    variance_ratios = np.linalg.eigvalsh(np.corrcoef(columns))[::-1] / len(columns)
    return [
        *((*key, value) for key, value in city_stats.items()),
        *(
            ("explained_ratio", str(n), r if r >= 1e-9 else 0.0)
            for n, r in enumerate(variance_ratios, 1)
        ),
    ]


def test_city_exploration_matches_reference(spark, data_dir, folder):
    write_csv(
        restaurant_sales.daily_sales(read_weather(spark, data_dir)), folder("sales")
    )
    actual = restaurant_sales.run_city_exploration(
        spark, folder("sales"), folder("out")
    )
    assert_rows_equal(actual, expected_city_exploration(data_dir), 1e-7)

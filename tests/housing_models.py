"""Input data and expected results for the housing models, computed with pandas."""

from functools import partial

import numpy as np
import pandas as pd

from tablecraft.plans.housing import LUXURY, MODEL_FEATURES, NUMERIC_FEATURES, PRICE
from tablecraft.sources.tables import table_path
from tests import brute_force


def read_complete_rows(data_dir: str, columns: list[str]) -> pd.DataFrame:
    houses = pd.read_parquet(table_path(data_dir, "housing")).sort_values("house_id")
    houses["garage"] = houses.garage.map({"Yes": 1.0, "No": 0.0})
    houses[LUXURY] = houses[LUXURY].where(houses[LUXURY].isin([0, 1]))
    return houses[np.isfinite(houses[columns]).all(axis=1)]


def split(
    data_dir, target, test_fraction, seed, features=MODEL_FEATURES
) -> tuple[pd.DataFrame, pd.DataFrame]:
    df = read_complete_rows(data_dir, [target, *features])
    is_test = brute_force.held_out(df.house_id, test_fraction, seed)
    return df[~is_test], df[is_test]


def compute_price_residuals(
    train: pd.DataFrame, df: pd.DataFrame, features
) -> pd.Series:
    coefficients, _ = brute_force.fit_least_squares(train, PRICE, features)
    return df[PRICE] - brute_force.build_design_matrix(df, features) @ coefficients


def select_price_features(
    train: pd.DataFrame, backward: bool, features=MODEL_FEATURES
) -> list[tuple]:
    return brute_force.search(
        features, partial(brute_force.linear_aic, train, PRICE), backward
    )


def select_luxury_features(train: pd.DataFrame) -> list[tuple]:
    aic = partial(brute_force.logistic_aic, train, LUXURY)
    return brute_force.search(MODEL_FEATURES, aic, backward=True)


def expected_price_run(data_dir: str) -> list[tuple]:
    train, test = split(data_dir, PRICE, 0.2, 42)
    selected = select_price_features(train, backward=False)[-1][3]
    result = []
    for split_name, df in (("train", train), ("test", test)):
        residuals = compute_price_residuals(train, df, selected.split(","))
        pct_errors = 100 * residuals / df[PRICE]
        mse = (residuals**2).mean()
        bias = residuals.mean() if split_name == "test" else 0
        absolute_metrics = map(float, (bias, mse, mse**0.5, residuals.abs().mean()))
        relative_metrics = (None, None)
        if df[PRICE].all():
            relative_metrics = (
                float(pct_errors.mean()),
                float(pct_errors.abs().mean()),
            )
        result.append(
            (split_name, selected, len(df), *absolute_metrics, *relative_metrics)
        )
    return result


def expected_luxury_run(data_dir: str) -> list[tuple]:
    train, test = split(data_dir, LUXURY, 0.4, 1)
    selected = select_luxury_features(train)[-1][3]
    coefficients = brute_force.logistic(train, LUXURY, selected.split(","))[0]
    result = []
    for split_name, df in (("train", train), ("test", test)):
        predicted = (
            brute_force.build_design_matrix(df, selected.split(",")) @ coefficients > 0
        )
        confusion = np.bincount(
            2 * df[LUXURY].astype(int) + predicted, minlength=4
        ).tolist()
        result.append(
            (split_name, selected, *confusion, (confusion[0] + confusion[3]) / len(df))
        )
    return result


def expected_component_run(data_dir: str) -> list[tuple]:
    train, test = split(data_dir, PRICE, 0.4, 42, NUMERIC_FEATURES)
    train_features = train[NUMERIC_FEATURES]
    pc_columns = ["pc1", "pc2"]
    components = brute_force.components(train_features)[0][:2]
    train, test = (
        df.assign(
            **dict(
                zip(
                    pc_columns,
                    components
                    @ brute_force.z_scores(df[NUMERIC_FEATURES], train_features).T,
                )
            )
        )
        for df in (train, test)
    )
    selected = select_price_features(train, backward=True, features=pc_columns)[-1][
        3
    ].split(",")
    intercept, *slopes = brute_force.fit_least_squares(train, PRICE, selected)[
        0
    ].tolist()
    mse_by_split = [
        float((compute_price_residuals(train, df, selected) ** 2).mean())
        for df in (train, test)
    ]
    r_squared = float(1 - mse_by_split[0] / train[PRICE].var(ddof=0))
    pc_coefficients = map(dict(zip(selected, slopes)).get, pc_columns)
    return [
        (len(train), len(test), intercept, *pc_coefficients, r_squared, *mse_by_split)
    ]

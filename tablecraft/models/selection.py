"""Stepwise feature selection by AIC, for any model that can score a batch of feature sets."""

from collections.abc import Callable, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablecraft.sources.tables import create_small_dataframe

Features = tuple[str, ...]
Direction = Literal["backward", "forward", "both"]

_ALLOWED_ACTIONS = {
    "backward": {"remove"},
    "forward": {"add"},
    "both": {"add", "remove"},
}

# Scores within this tolerance are ties: they differ only due to floating-point summation order.
_TIE_TOLERANCE = 1e-7


class SelectionStep(NamedTuple):
    """One selection step, with the resulting features and AIC."""

    action: str
    feature: str | None
    features: Features
    aic: float


def _toggle_feature(features: Sequence[str], current: Features, name: str) -> Features:
    """Return ``current`` with ``name`` added or removed, in the order of ``features``."""
    selected = set(current) ^ {name}
    return tuple(feature for feature in features if feature in selected)


def select_features(
    features: Sequence[str],
    compute_aic: Callable[[list[Features]], Sequence[float]],
    direction: Direction,
) -> list[SelectionStep]:
    """Greedily add or remove one feature at a time until AIC stops improving; return all steps.

    ``backward`` starts with all features and removes them. ``forward`` starts with none and adds
    them. ``both`` works like ``forward`` but also allows removals. Ties go to the feature listed
    first.
    """
    if direction not in _ALLOWED_ACTIONS:
        raise ValueError(
            f"direction must be one of {list(_ALLOWED_ACTIONS)}, not {direction!r}"
        )
    action, changed_feature = "start", None
    current = tuple(features) if direction == "backward" else ()
    steps = []
    while True:
        moves = [("remove" if name in current else "add", name) for name in features]
        moves = [
            (kind, name) for kind, name in moves if kind in _ALLOWED_ACTIONS[direction]
        ]
        candidates = [_toggle_feature(features, current, name) for _, name in moves]
        aic, *scores = compute_aic([current, *candidates])
        steps.append(SelectionStep(action, changed_feature, current, aic))

        best_aic = min(scores, default=aic)
        if not best_aic < aic - _TIE_TOLERANCE:
            return steps
        best_index = next(
            i for i, score in enumerate(scores) if score <= best_aic + _TIE_TOLERANCE
        )
        (action, changed_feature), current = moves[best_index], candidates[best_index]


def trace_table(spark: SparkSession, steps: Sequence[SelectionStep]) -> DataFrame:
    """Return one row per selection step, numbered from 0, with comma-separated features."""
    return create_small_dataframe(
        spark,
        [
            (n, s.action, s.feature, ",".join(s.features), s.aic)
            for n, s in enumerate(steps)
        ],
        "step int, action string, feature string, features string, aic double",
    )

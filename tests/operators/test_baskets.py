import random
from collections import Counter
from itertools import combinations

import pytest

from tablecraft.operators.baskets import (
    association_rules,
    build_baskets,
    frequent_itemsets,
)
from tests.support import assert_rows_equal


def create_baskets_df(table, baskets):
    return table("items array<string>", *([list(basket)] for basket in baskets))


def nonempty_subsets(items):
    return [
        subset
        for size in range(1, len(items) + 1)
        for subset in combinations(items, size)
    ]


def test_baskets_are_net_of_returns(table):
    rows = [
        (1, "b", 1),
        (1, "a", 3),
        (1, "a", -1),
        (1, "c", None),
        (2, "a", 2),
        (2, "a", -2),
    ]
    order_lines = table(
        "o int, item string, n int", *rows, (3, None, 1), (None, "a", 1)
    )
    assert_rows_equal(
        build_baskets(order_lines, "o", "item", "n"), [(1, ["a", "b"]), (2, [])]
    )


def test_min_support_threshold_is_inclusive(table):
    baskets = create_baskets_df(table, ["a"] * 7 + ["b"] * 6 + [""] * 87)
    assert_rows_equal(frequent_itemsets(baskets, 0.07), [(["a"], 7, 100, 0.07)])


def test_identical_three_item_baskets_yield_twelve_rules_with_lift_one(table):
    rules = association_rules(
        frequent_itemsets(create_baskets_df(table, ["abc"] * 3), 0.5)
    )
    assert_rows_equal(
        rules.select("support", "confidence", "lift"), [(1.0, 1.0, 1.0)] * 12
    )


def test_itemsets_and_rules_match_brute_force(table):
    rng = random.Random(7)
    baskets = [sorted(rng.sample("abcdef", rng.randrange(6))) for _ in range(120)]
    counts = Counter(
        subset for basket in baskets for subset in nonempty_subsets(basket)
    )
    frequent = {items: n for items, n in counts.items() if n >= 9}
    rules = []
    for items, n in frequent.items():
        for antecedent in nonempty_subsets(items)[:-1]:
            consequent = tuple(item for item in items if item not in antecedent)
            if 2 * n * 120 >= 3 * counts[antecedent] * counts[consequent]:
                lift = n * 120 / (counts[antecedent] * counts[consequent])
                rules.append(
                    (
                        list(antecedent),
                        list(consequent),
                        n / 120,
                        n / counts[antecedent],
                        lift,
                    )
                )
    assert any(len(rule[1]) > 1 for rule in rules)

    itemsets = frequent_itemsets(create_baskets_df(table, baskets), 0.075)
    assert_rows_equal(
        itemsets, [(list(items), n, 120, n / 120) for items, n in frequent.items()]
    )
    assert_rows_equal(association_rules(itemsets, 1.5), rules)


def test_empty_input_yields_no_rules(table):
    assert_rows_equal(
        association_rules(frequent_itemsets(create_baskets_df(table, []), 0.1)), []
    )


def test_rejects_zero_min_support(table):
    with pytest.raises(ValueError, match="min_support"):
        frequent_itemsets(create_baskets_df(table, ["a"]), 0)

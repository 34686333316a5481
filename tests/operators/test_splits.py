import pytest

from tablecraft.operators.splits import get_train_test_sets, train_test_split


def collect_split_ids(df, share=0.2, seed=42):
    splits = get_train_test_sets(train_test_split(df, ["id"], share, seed))
    return [{row.id for row in split_df.collect()} for split_df in splits.values()]


def test_splits_are_disjoint_complete_and_approximate_requested_ratio(spark):
    train, test = collect_split_ids(spark.range(2000))
    assert not train & test
    assert train | test == set(range(2000))
    assert len(test) == pytest.approx(400, abs=60)


def test_split_assignment_depends_only_on_seed_and_key(spark):
    _, test = collect_split_ids(spark.range(500))
    assert test == collect_split_ids(spark.range(900).repartition(5))[1] & set(
        range(500)
    )
    assert test != collect_split_ids(spark.range(500), seed=1)[1]


def test_rejects_out_of_range_test_share(spark):
    with pytest.raises(ValueError, match="test_share"):
        collect_split_ids(spark.range(1), share=20)

import math
from collections import Counter
from functools import partial

import pytest

from installcast.operators import sampling
from installcast.operators.balancing import EmptyClassError, balance
from installcast.operators.sampling import sample_with_replacement, shuffle
from installcast.plans import sampling as queries
from installcast.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.conftest import EXECUTION_CONFIGS


def is_within_poisson_tolerance(count: int, expected: float) -> bool:
    """Return whether a Poisson count is within five standard deviations of its mean."""
    return abs(count - expected) <= 5 * math.sqrt(expected) + 1


@pytest.mark.parametrize(
    "draw",
    [
        partial(sample_with_replacement, fraction=0.7),
        partial(sample_with_replacement, fraction=9),
        shuffle,
    ],
)
def test_sampling_is_independent_of_partitioning_and_execution_config(
    spark, odd_tables, configure, draw
):
    clicks_df = read_table(spark, odd_tables, "click_log")
    expected = draw(clicks_df).toArrow()
    configure(EXECUTION_CONFIGS["hot"] | {"spark.sql.shuffle.partitions": "11"})
    assert_same_rows(draw(clicks_df.repartition(7)), expected)


def test_small_sample_is_identical_with_and_without_prefiltering(
    spark, route, monkeypatch
):
    # One value occurs 20,000 times, 200 values occur 1 to 399 times each, and 10,000 values occur twice.
    df = spark.range(80_000).selectExpr(
        "CASE WHEN id < 40000 THEN floor(sqrt(id)) WHEN id < 60000 THEN id DIV 2 END AS x"
    )
    sample = sample_with_replacement(df, 0.01).toArrow()
    assert is_within_poisson_tolerance(sample.num_rows, 800)
    monkeypatch.setattr(sampling, "_SMALL_FRACTION", 0.0)
    assert_same_rows(sample, sample_with_replacement(df, 0.01))


def test_different_seeds_produce_different_samples(spark):
    first, second = (
        sample_with_replacement(spark.range(200), 1.0, seed).collect()
        for seed in (1, 2)
    )
    assert sorted(first) != sorted(second)


def test_click_log_sample_has_poisson_multiplicities(spark, small_tables):
    source_counts = Counter(read_table(spark, small_tables, "click_log").collect())
    sample_counts = Counter(
        queries.sample_with_replacement(spark, small_tables).collect()
    )
    assert sample_counts.keys() <= source_counts.keys()
    assert is_within_poisson_tolerance(
        sample_counts.total(), 1.5 * source_counts.total()
    )
    histogram = Counter(
        sample_counts[row] for row, n in source_counts.items() if n == 1
    )
    for k in range(5):
        assert is_within_poisson_tolerance(
            histogram[k],
            histogram.total() * math.exp(-1.5) * 1.5**k / math.factorial(k),
        )


def test_duplicate_rows_are_sampled_independently(spark):
    duplicated_df = spark.range(20_000).selectExpr("id DIV 2 AS id")
    n_distinct = sample_with_replacement(duplicated_df, 0.5).distinct().count()
    assert is_within_poisson_tolerance(n_distinct, 10_000 * (1 - math.exp(-1)))


@pytest.mark.parametrize(
    ("n_copies", "fraction"), [(300_000, 0.5), (1, 200_000.0), (1000, 0.0)]
)
def test_sampling_handles_extreme_duplicate_counts_and_fractions(
    spark, n_copies, fraction
):
    df = spark.range(n_copies).selectExpr("1 AS x")
    assert is_within_poisson_tolerance(
        sample_with_replacement(df, fraction).count(), n_copies * fraction
    )


@pytest.mark.parametrize("fraction", [-0.1, math.inf, math.nan])
def test_sampling_rejects_invalid_fraction(spark, fraction):
    with pytest.raises(ValueError, match="fraction"):
        sample_with_replacement(spark.range(1), fraction)


def test_shuffle_rows_is_random_permutation_that_separates_duplicates(
    spark, odd_tables
):
    shuffled = queries.shuffle_rows(spark, odd_tables).toArrow()
    assert_same_rows(
        shuffled.drop_columns("row_position"),
        read_table(spark, odd_tables, "click_log"),
    )
    pdf = shuffled.select(["row_position", "click_id"]).to_pandas()
    assert sorted(pdf.row_position) == list(range(1, len(pdf) + 1))
    assert abs(pdf.row_position.corr(pdf.click_id.rank())) < 5 / math.sqrt(len(pdf))
    duplicate_positions = pdf.row_position[pdf.click_id == pdf.click_id.mode()[0]]
    assert duplicate_positions.max() - duplicate_positions.min() > 0.8 * len(pdf)


@pytest.mark.parametrize(
    ("query", "kept"), [(queries.balance_downsample, 1), (queries.balance_upsample, 0)]
)
def test_balancing_preserves_one_class_and_resamples_the_other_to_match(
    spark, odd_tables, query, kept
):
    source_rows = read_table(spark, odd_tables, "click_log").collect()
    balanced = query(spark, odd_tables).collect()
    preserved_counts = Counter(row for row in source_rows if row.is_attributed == kept)
    resampled_rows = [row for row in balanced if row.is_attributed != kept]
    assert (
        Counter(row for row in balanced if row.is_attributed == kept)
        == preserved_counts
    )
    assert set(resampled_rows) <= {
        row for row in source_rows if row.is_attributed == 1 - kept
    }
    assert is_within_poisson_tolerance(len(resampled_rows), preserved_counts.total())
    n_label_changes = sum(
        a.is_attributed != b.is_attributed
        for a, b in zip(balanced, balanced[1:], strict=False)
    )
    assert is_within_poisson_tolerance(n_label_changes, len(balanced) / 2)


@pytest.mark.parametrize("labels", [[], [0, 0, None], [1, 2]])
def test_balancing_requires_both_classes(table, labels):
    with pytest.raises(EmptyClassError, match="both classes"):
        balance(table("is_attributed int", [(label,) for label in labels]))

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from installcast.operators.ordering import (
    SLICE,
    estimate_slice_boundaries,
    number_rows,
    running_totals,
    slice_by_value,
    top_per_group,
)


@pytest.mark.parametrize(
    "cuts", [[], [3.0, 3.0, 17.5], [float(boundary) for boundary in range(-30, 30)]]
)
def test_running_totals_are_independent_of_slice_boundaries(table, cuts):
    rng = random.Random(1)
    weights = {
        group: [rng.randrange(9) for _ in range(40)] for group in ("a", "b", None)
    }
    records = [(g, x, w) for g in weights for x, w in enumerate(weights[g], start=-20)]
    df = table("g string, x int, w bigint", records)
    result = (
        running_totals(slice_by_value(df, "x", cuts), ["g"], "x", ["w"])
        .orderBy("x")
        .collect()
    )
    for group, values in weights.items():
        assert [row.w_running for row in result if row.g == group] == list(
            itertools.accumulate(values)
        )
        assert {row.w_total for row in result if row.g == group} == {sum(values)}


def test_slices_are_balanced_for_narrow_value_range(spark):
    df = spark.range(32_000).selectExpr("0.5 + id * 1e-12 AS x")
    slice_sizes_df = (
        slice_by_value(df, "x", estimate_slice_boundaries(df, "x"))
        .groupBy(SLICE)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 4_000


def test_row_numbers_are_consecutive_across_slices(spark):
    df = spark.range(2_000).selectExpr("id", "if(id % 10 = 0, id, 0) AS score")
    numbered_rows = number_rows(df, [desc("score"), "id"], "place").collect()
    sorted_rows = sorted(numbered_rows, key=lambda row: (-row.score, row.id))
    assert [row.place for row in sorted_rows] == list(range(1, 2_001))
    assert number_rows(df.limit(0), ["id"], "place").count() == 0


def test_top_per_group_breaks_ties_by_sort_order(table):
    df = table(
        "g int, id int, n int", [(1, 3, 5), (1, 2, 5), (1, 1, 4), (1, 4, 9), (2, 7, 0)]
    )
    top_df = top_per_group(df, ["g"], [desc("n"), "id"], 2).select("g", "place", "id")
    assert sorted(top_df.collect()) == [(1, 1, 4), (1, 2, 2), (2, 1, 7)]

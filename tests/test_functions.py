import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, timestamp_micros

from installcast.functions.columns import is_number, named, explode_records, sum_if
from installcast.functions.draws import poisson, random_bits
from installcast.functions.rates import confidence, weighted_rate
from installcast.functions.timeparts import (
    calendar_parts,
    hour_start,
    to_utc_ntz,
    timestamp_ntz_literal,
)


def test_calendar_parts_at_day_week_and_year_boundaries(table):
    expected = {
        datetime(2017, 11, 6, 16): (6, 16, 0, 0, 310, 2, 45),
        datetime(2017, 11, 12, 23, 59, 59, 900_000): (12, 23, 59, 59, 316, 1, 45),
        datetime(2017, 1, 1): (1, 0, 0, 0, 1, 1, 52),
        datetime(2018, 12, 31, 12, 30, 45): (31, 12, 30, 45, 365, 2, 1),
        datetime(2020, 12, 31, 1, 2, 3): (31, 1, 2, 3, 366, 5, 53),
        None: (None,) * 7,
    }
    df = table("t timestamp_ntz", [(timestamp,) for timestamp in expected]).withColumns(
        calendar_parts("t")
    )
    assert {row[0]: row[1:] for row in df.collect()} == expected


def test_hour_start_preserves_hour_in_session_time_zone_dst_gap(table):
    df = table("t timestamp_ntz", [(datetime(2024, 3, 10, 2, 30, 1),)])
    assert df.select(hour_start("t")).first()[0] == datetime(2024, 3, 10, 2)


def test_confidence_grows_logarithmically_and_saturates(table):
    df = table(
        "n_labels bigint", [(n,) for n in (1, 10, 1000, 100_000, 1_000_000, 0, None)]
    )
    actual = [row[0] for row in df.select(confidence()).collect()]
    assert actual == pytest.approx([0, 0.2, 0.6, 1, 1, None, None])


def test_weighted_rate_is_float32_and_shrinks_towards_zero(table):
    counts = table(
        "n_labels bigint, n_positive bigint",
        [(1, 1), (4, 2), (200_000, 50_000), (0, 0)],
    )
    rates = counts.select(weighted_rate().alias("rate"))
    assert rates.dtypes == [("rate", "float")]
    assert [row.rate for row in rates.collect()] == pytest.approx(
        [0, 0.060206, 0.25, None]
    )
    assert counts.select(weighted_rate(saturation=4)).collect()[1][0] == 0.5


def test_confidence_rejects_saturation_of_one(spark):
    with pytest.raises(ValueError, match="saturation"):
        confidence(saturation=1)


@pytest.mark.parametrize("mean", [0.0, 0.01, 1.5, 4.0])
def test_poisson_samples_match_expected_distribution(spark, mean):
    n = 200_000
    bits_df = spark.range(n).withColumn("bits", random_bits(["id"], seed=1))
    observed = dict(bits_df.groupBy(poisson("bits", mean)).count().collect())
    for count in range(20):
        expected = n * math.exp(-mean) * mean**count / math.factorial(count)
        assert abs(observed.get(count, 0) - expected) <= 5 * math.sqrt(expected) + 1


def test_random_bits_depend_on_null_position(table):
    df = table("a int, b int", [(None, 1), (1, None)])
    assert df.select(random_bits(["a", "b"], seed=0)).distinct().count() == 2


def test_ntz_literals_and_conversions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 5)
    micros = (dst_gap_time - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    df = spark.range(1).select(
        timestamp_ntz_literal(dst_gap_time), to_utc_ntz(timestamp_micros(lit(micros)))
    )
    assert tuple(df.first()) == (dst_gap_time, dst_gap_time)


def test_named_escapes_dots_and_backticks(spark):
    name = "odd `name`.x"
    assert spark.range(1).toDF(name).select(named(name)).first().asDict() == {name: 0}


def test_is_number_is_false_only_for_null_and_nan(table):
    df = table("x double", [(0.0,), (-math.inf,), (math.nan,), (None,)])
    assert [row[0] for row in df.select(is_number("x")).collect()] == [
        True,
        True,
        False,
        False,
    ]


def test_explode_records_returns_all_aggregate_rows_even_for_empty_input(table):
    records = [
        {"above": threshold, "total": sum_if(col("x") > threshold, "x")}
        for threshold in (0, 2)
    ]
    assert table("x int", [(1,), (5,), (None,)]).agg(
        explode_records(records)
    ).collect() == [(0, 6), (2, 5)]
    assert table("x int").agg(explode_records(records)).collect() == [(0, 0), (2, 0)]

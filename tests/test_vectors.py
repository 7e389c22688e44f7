import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array

from installcast.operators.cleaning import fill_missing, keep_complete
from installcast.operators.scaling import Range, apply_ranges, fit_ranges
from installcast.operators.vectors import assemble, pack, unpack
from installcast.plans.signals import MEASUREMENT_COLUMNS
from installcast.sources.tables import read_table
from tests.comparison import assert_same_rows

ROWS_WITH_MISSING_VALUES = [(1.0, 5.0), (3.0, 5.0), (None, 5.0), (math.nan, 5.0)]


def test_fill_missing_preserves_dtypes_and_other_columns(table):
    df = table(
        "k int, n int, x float, s string",
        [(None, None, math.nan, "NaN"), (1, -2, -0.5, None)],
    )
    filled_df = fill_missing(df, ["n", "x"])
    assert filled_df.dtypes == df.dtypes
    assert filled_df.collect() == [(None, 0, 0.0, "NaN"), (1, -2, -0.5, None)]
    assert fill_missing(filled_df, ["n", "x"]).collect() == filled_df.collect()
    with pytest.raises(TypeError, match="numeric"):
        fill_missing(df, ["s"])


@pytest.mark.parametrize("keep", [assemble, keep_complete])
def test_invalid_rows_are_skipped_or_fail_the_job(table, keep):
    df = table("a double, b double", ROWS_WITH_MISSING_VALUES)
    assert [row.a for row in keep(df, ["a", "b"]).collect()] == [1.0, 3.0]
    assert keep(df, ["b"], on_invalid="error").count() == 4
    with pytest.raises(SparkRuntimeException, match="columns a, b"):
        keep(df, ["a", "b"], on_invalid="error").count()
    with pytest.raises(ValueError, match="policy"):
        keep(df, ["a"], on_invalid="ignore")


def test_assemble_concatenates_scalars_arrays_and_mllib_vectors_in_order(table):
    df = table(
        "n int, pair array<float>",
        [(0, [1.5, 2.5]), (1, [1.5]), (2, [1.5, None]), (3, None)],
    )
    mixed_types_df = VectorAssembler(
        inputCols=["n", "n"], outputCol="vector"
    ).transform(df)
    result_df = assemble(
        mixed_types_df, ["pair", "vector", "n"], widths={"pair": 2, "vector": 2}
    )
    assert result_df.columns == [*mixed_types_df.columns, "features"]
    assert [row.features for row in result_df.collect()] == [[1.5, 2.5, 0.0, 0.0, 0.0]]
    with pytest.raises(ValueError, match="length of pair"):
        assemble(df, ["pair"])


def test_pack_unpack_round_trip(table):
    df = table(
        "id int, a double, b double",
        [(row_id, *row) for row_id, row in enumerate(ROWS_WITH_MISSING_VALUES)],
    )
    assert_same_rows(unpack(pack(df, ["a", "b"]), ["a", "b"]), df)


def test_out_of_range_values_are_not_clipped_and_constant_column_scales_to_midpoint(
    table,
):
    ranges = fit_ranges(
        table("a double, b double", ROWS_WITH_MISSING_VALUES), ["a", "b"]
    )
    assert ranges == {"a": Range(2, 1.0, 3.0), "b": Range(4, 5.0, 5.0)}
    scaled_df = apply_ranges(
        table("a int, b int", [(1, 5), (3, 5), (7, 9), (None, None)]), ranges
    )
    assert scaled_df.collect() == [(0.0, 0.5), (1.0, 0.5), (3.0, 0.5), (None, None)]


def test_range_fitted_on_empty_input_scales_to_null(table):
    ranges = fit_ranges(table("a int"), ["a"])
    assert apply_ranges(table("a int", [(1,)]), ranges).collect() == [(None,)]


def test_vector_assembly_and_scaling_match_mllib(spark, odd_tables):
    signals_df = read_table(spark, odd_tables, "click_signals").select(
        "click_id", *MEASUREMENT_COLUMNS
    )
    assembler = VectorAssembler(
        inputCols=MEASUREMENT_COLUMNS, outputCol="raw", handleInvalid="skip"
    )
    vectors_df = assembler.transform(signals_df)
    scaled_df = (
        MinMaxScaler(inputCol="raw", outputCol="scaled")
        .fit(vectors_df)
        .transform(vectors_df)
    )
    expected_df = scaled_df.select(
        "click_id", vector_to_array(scaled_df["scaled"]).alias("features")
    )

    unpacked_df = unpack(
        assemble(signals_df, MEASUREMENT_COLUMNS).select("click_id", "features"),
        MEASUREMENT_COLUMNS,
    )
    assert_same_rows(
        apply_ranges(unpacked_df, fit_ranges(unpacked_df, MEASUREMENT_COLUMNS)),
        unpack(expected_df, MEASUREMENT_COLUMNS),
    )

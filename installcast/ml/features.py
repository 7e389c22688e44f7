"""Click feature engineering, and the fitted parameters needed to transform new clicks.

The three feature blocks are fitted on progressively filtered rows:

1. Calendar features are scaled over all clicks with a timestamp.
2. Rates are fitted on the same clicks and are not scaled.
3. Clicks missing an IP or any of the four rates are dropped. Group statistics are computed and
   scaled over the remaining clicks.

The clicks are scanned three times (five if there is a hot IP) and shuffled once, by IP. Everything else is
pre-aggregated and joined as a lookup.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, isnull, when

from installcast.concurrency import run_concurrently
from installcast.functions.columns import all_not_null, named, explode_records
from installcast.functions.timeparts import calendar_parts
from installcast.ml.blocks import with_group_features
from installcast.ml.feature_set import FEATURES, RATE_FEATURES, STATISTIC_FEATURES
from installcast.ml.first_pass import first_pass
from installcast.ml.learned_rates import LearnedRates
from installcast.operators.cleaning import filter_valid
from installcast.operators.scaling import (
    Range,
    apply_ranges,
    fit_ranges,
    stage_with_ranges,
)
from installcast.operators.skew import HotKeys, find_hot_keys
from installcast.schema import CATEGORY_COLUMNS, CLICK_TIME, IP, LABEL
from installcast.sources.published import resolve_published_path, publishing
from installcast.sources.scratch import stage
from installcast.sources.tables import create_parameter_table, write_parameters

_RANGES_SCHEMA = (
    "slot int, feature string, n_rows bigint, min_value double, max_value double"
)


@dataclass(frozen=True)
class FeatureModel:
    """Rates and scaling ranges fitted on a labelled click log."""

    rates: LearnedRates
    ranges: Mapping[str, Range]

    def transform(self, clicks: DataFrame, on_null_ip: str = "skip") -> DataFrame:
        """Return the eligible clicks with feature columns added. No label is required.

        Uses the fitted rates and ranges. Group statistics are computed from the input clicks only.
        """
        features_df = _compute_raw_features(
            clicks, self.rates, find_hot_keys(clicks, [IP]), on_null_ip
        )
        return apply_ranges(
            _select_ordered_features(features_df, clicks.columns), self.ranges
        )

    def accepted(self, clicks: DataFrame) -> DataFrame:
        """Return the clicks that `transform` keeps, without adding features."""
        return (
            self.rates.attach_to(clicks)
            .filter(_has_required_inputs())
            .drop(*RATE_FEATURES)
        )

    def rejected(self, clicks: DataFrame) -> DataFrame:
        """Return the clicks that `transform` drops."""
        return (
            self.rates.attach_to(clicks)
            .filter(~_has_required_inputs())
            .drop(*RATE_FEATURES)
        )

    def save(self, path: str) -> None:
        """Publish the model under `path`. Readers see the previous version until the write completes."""
        with publishing(self.rates.table.sparkSession, path) as folder:
            self.write(folder)

    def write(self, folder: str) -> None:
        """Write the `rates` and `ranges` tables to an unpublished folder."""
        spark = self.rates.table.sparkSession
        records = [
            (FEATURES.index(name), name, *fitted_range)
            for name, fitted_range in self.ranges.items()
        ]
        ranges_df = create_parameter_table(spark, records, _RANGES_SCHEMA)
        run_concurrently(
            spark,
            lambda: self.rates.save(folder),
            lambda: write_parameters(ranges_df, f"{folder}/ranges"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        folder = resolve_published_path(spark, path)
        range_rows = read_ranges(spark, folder).collect()
        ranges = {
            row.feature: Range(row.n_rows, row.min_value, row.max_value)
            for row in range_rows
        }
        return cls(LearnedRates.load(spark, folder), ranges)


def read_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Read the range of each scaled feature from a saved model."""
    return spark.read.schema(_RANGES_SCHEMA).parquet(
        f"{resolve_published_path(spark, path)}/ranges"
    )


def fit_features(clicks: DataFrame, on_null_ip: str = "skip") -> FeatureModel:
    """Fit rates and scaling ranges on labelled clicks. `on_null_ip` is "skip" or "error"."""
    rates, calendar_ranges, features_df = _fit_and_compute_features(clicks, on_null_ip)
    return FeatureModel(
        rates, calendar_ranges | fit_ranges(features_df, STATISTIC_FEATURES)
    )


def build_features(
    clicks: DataFrame, on_null_ip: str = "skip", keep: Sequence[str] | None = None
) -> tuple[FeatureModel, DataFrame]:
    """Combine `fit_features` and `transform` on the same clicks, computing the group statistics only once.

    `keep` lists the input columns to retain (all by default). Each retained column is shuffled
    and materialized.
    """
    rates, calendar_ranges, features_df = _fit_and_compute_features(clicks, on_null_ip)
    selected_df = _select_ordered_features(
        features_df, clicks.columns if keep is None else keep
    )
    unscaled_df, statistic_ranges = stage_with_ranges(selected_df, STATISTIC_FEATURES)
    model = FeatureModel(rates, calendar_ranges | statistic_ranges)
    return model, apply_ranges(unscaled_df, model.ranges)


def feature_rows(clicks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the rows from `build_features`, keeping only `passthrough_cols` and the label from the input."""
    _, features_df = build_features(clicks, keep=[*passthrough_cols, LABEL])
    return features_df


def audit_dropped_clicks(clicks: DataFrame) -> DataFrame:
    """Count the clicks that `build_features` keeps or drops, by class and first matching drop reason."""
    clicks_with_rates = LearnedRates.fit(
        clicks.filter(isnotnull(CLICK_TIME))
    ).attach_to(clicks)
    outcome_expr = (
        when(isnull(CLICK_TIME), "no_time")
        .when(~all_not_null(*CATEGORY_COLUMNS), "no_code")
        .when(~all_not_null(*RATE_FEATURES), "no_rate")
        .when(isnull(IP), "no_ip")
        .otherwise("kept")
    )
    records = []
    for outcome in ("no_time", "no_code", "no_rate", "no_ip", "kept"):
        has_outcome = col("fate") == outcome
        records.append(
            {
                "outcome": outcome,
                "n_rows": count_if(has_outcome),
                "n_positive": count_if(has_outcome & (col(LABEL) == 1)),
                "n_negative": count_if(has_outcome & (col(LABEL) == 0)),
                "n_unlabelled": count_if(has_outcome & isnull(LABEL)),
            }
        )
    return clicks_with_rates.withColumn("fate", outcome_expr).agg(
        explode_records(records)
    )


def _fit_and_compute_features(
    clicks: DataFrame, on_null_ip: str
) -> tuple[LearnedRates, dict[str, Range], DataFrame]:
    """Return the fitted rates, the calendar ranges and the `_compute_raw_features` result for those rates."""
    rates, has_rates, calendar_ranges, hot_ips = first_pass(clicks)
    if has_rates is None:
        return (
            rates,
            calendar_ranges,
            _compute_raw_features(clicks, rates, hot_ips, on_null_ip),
        )
    # Join the rates last to keep them out of the shuffle and the sorts.
    stats_df = with_group_features(
        _filter_eligible_clicks(clicks, has_rates, on_null_ip), hot_ips
    )
    return rates, calendar_ranges, rates.attach_to(stats_df)


def _compute_raw_features(
    clicks: DataFrame, rates: LearnedRates, hot_ips: HotKeys, on_null_ip: str
) -> DataFrame:
    """Return the eligible clicks with their rates and unscaled group statistics."""
    eligible_df = _filter_eligible_clicks(
        rates.attach_to(clicks), all_not_null(*RATE_FEATURES), on_null_ip
    )
    if not rates.fit_broadcast:
        eligible_df = stage(eligible_df, "rated-clicks")
    return with_group_features(eligible_df, hot_ips)


def _has_required_inputs() -> Column:
    return all_not_null(CLICK_TIME, IP, *RATE_FEATURES)


def _filter_eligible_clicks(
    clicks: DataFrame, has_rates: Column, on_null_ip: str
) -> DataFrame:
    is_eligible = isnotnull(CLICK_TIME) & has_rates
    # A null IP is only an error if the click would not be dropped for another reason.
    valid_df = filter_valid(
        clicks, isnotnull(IP) | ~is_eligible, on_null_ip, "a click has a null ip"
    )
    return valid_df.filter(is_eligible)


def _select_ordered_features(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    return df.withColumns(calendar_parts(CLICK_TIME)).select(
        *map(named, input_cols), *FEATURES
    )

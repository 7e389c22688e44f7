"""Queries on landing-page measurements, which contain nulls and NaNs."""

from pyspark.sql import DataFrame, SparkSession

from installcast.ml.logistic import fit_to_convergence
from installcast.operators import cleaning
from installcast.operators.group_stats import GroupStats, compute_group_stats
from installcast.operators.scaling import apply_ranges, fit_ranges
from installcast.operators.vectors import assemble, unpack
from installcast.schema import CLICK_ID, LABEL, PROBABILITY
from installcast.sources.tables import read_table

MEASUREMENT_COLUMNS = ("dwell_seconds", "load_ms", "scroll_px", "sdk_level")

# The x coordinate, y coordinate and pressure of the touch event.
TOUCH_SLOTS = ("touch_0", "touch_1", "touch_2")

SIGNAL_SLOTS = (*MEASUREMENT_COLUMNS, *TOUCH_SLOTS)


def _build_signal_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    signals = read_table(spark, tables_dir, "click_signals")
    vectors = assemble(
        signals, [*MEASUREMENT_COLUMNS, "touch"], widths={"touch": len(TOUCH_SLOTS)}
    )
    return vectors.select(CLICK_ID, LABEL, "features")


VALID_SIGNALS_SQL = """
SELECT * FROM (
    SELECT click_id, dwell_seconds, load_ms::DOUBLE AS load_ms, scroll_px::DOUBLE AS scroll_px, sdk_level,
           touch[1] AS touch_0, touch[2] AS touch_1, touch[3] AS touch_2
    FROM click_signals WHERE len(touch) = 3)
WHERE NOT isnan(COLUMNS(* EXCLUDE click_id))
"""


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill null and NaN measurements with 0, leaving key, label and text columns unchanged."""
    return cleaning.fill_missing(
        read_table(spark, tables_dir, "click_signals").drop("touch"),
        MEASUREMENT_COLUMNS,
    )


FILL_MISSING_SQL = """
SELECT click_id, channel, is_attributed,
       CASE WHEN NOT isnan(dwell_seconds) THEN dwell_seconds ELSE 0 END AS dwell_seconds,
       CASE WHEN NOT isnan(load_ms) THEN load_ms ELSE 0 END AS load_ms,
       coalesce(scroll_px, 0) AS scroll_px,
       CASE WHEN NOT isnan(sdk_level) THEN sdk_level ELSE 0 END AS sdk_level,
       referrer
FROM click_signals
"""


def drop_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop clicks with a null or NaN in any of the four measurements."""
    signals = read_table(spark, tables_dir, "click_signals").select(
        CLICK_ID, LABEL, *MEASUREMENT_COLUMNS
    )
    return cleaning.keep_complete(signals, MEASUREMENT_COLUMNS)


DROP_INVALID_SQL = """
SELECT click_id, is_attributed, dwell_seconds, load_ms, scroll_px, sdk_level FROM click_signals
WHERE NOT (isnan(dwell_seconds) OR isnan(load_ms) OR scroll_px IS NULL OR isnan(sdk_level))
"""


def assemble_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assemble the four measurements and three touch values into a vector for clicks where all are valid."""
    return _build_signal_vectors(spark, tables_dir).drop(LABEL)


ASSEMBLE_VECTOR_SQL = f"SELECT click_id, [{', '.join(SIGNAL_SLOTS)}] AS features FROM ({VALID_SIGNALS_SQL})"


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-max scale each feature of the signal vectors to [0, 1]."""
    features = unpack(assemble_vector(spark, tables_dir), SIGNAL_SLOTS)
    return apply_ranges(features, fit_ranges(features, SIGNAL_SLOTS))


_SCALED_SLOTS_SQL = ", ".join(
    f"coalesce(({name} - min({name}) OVER ()) / nullif(max({name}) OVER () - min({name}) OVER (), 0), 0.5) AS {name}"
    for name in SIGNAL_SLOTS
)
MINMAX_SCALE_SQL = f"SELECT click_id, {_SCALED_SLOTS_SQL} FROM ({VALID_SIGNALS_SQL})"


def signal_stats_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute all five dwell-time aggregates per channel, using 0 for undefined results."""
    spec = GroupStats(
        "dwell", "dwell_seconds", "channel", ("count", "sum", "mean", "var", "nunique")
    )
    return compute_group_stats(read_table(spark, tables_dir, "click_signals"), spec)


SIGNAL_STATS_BY_CHANNEL_SQL = """
SELECT channel, count(dwell_seconds) AS dwell_count, coalesce(sum(defined), 0) AS dwell_sum,
       coalesce(avg(defined), 0) AS dwell_mean, coalesce(var_samp(defined), 0) AS dwell_var,
       count(DISTINCT dwell_seconds) AS dwell_nunique
FROM (SELECT *, CASE WHEN NOT bool_or(isnan(dwell_seconds)) OVER (PARTITION BY channel)
                     THEN dwell_seconds END AS defined
      FROM click_signals WHERE channel IS NOT NULL)
GROUP BY channel
"""


def logreg_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each click's install probability with a maximum-likelihood logistic regression on its signals."""
    features = unpack(_build_signal_vectors(spark, tables_dir), SIGNAL_SLOTS)
    model = fit_to_convergence(features, SIGNAL_SLOTS)
    return model.score(features).select(CLICK_ID, LABEL, PROBABILITY)

"""Target encoding of app, device, OS and channel as weighted rates, fitted once and joined to any clicks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from installcast.functions.columns import all_of, all_not_null
from installcast.operators.lookup import join_lookups
from installcast.operators.rates import (
    build_rate_lookups,
    build_rate_table,
    estimate_rate_table_bytes,
)
from installcast.schema import CATEGORY_COLUMNS
from installcast.sources.scratch import stage_measured
from installcast.sources.tables import write_table

# Maximum number of codes to inline as literals in a predicate.
_MAX_LISTED_CODES = 1000


class LearnedRates:
    """A materialized lookup table of `rate` by `key_name` and `code`."""

    def __init__(self, table: DataFrame, n_bytes: int | None = None):
        self.table = table
        n_bytes = (
            table.agg(estimate_rate_table_bytes(table)).first()[0]
            if n_bytes is None
            else n_bytes
        )
        self._lookups = build_rate_lookups(table, n_bytes)

    @classmethod
    def fit(cls, clicks: DataFrame) -> "LearnedRates":
        rates_df = build_rate_table(clicks).select("key_name", "code", "rate")
        staged_df, [n_bytes] = stage_measured(
            rates_df, "rates", estimate_rate_table_bytes(rates_df)
        )
        return cls(staged_df, n_bytes)

    def save(self, path: str) -> None:
        """Write the rate table to the `rates` folder under `path`."""
        write_table(self.table, f"{path}/rates")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LearnedRates":
        return cls(spark.read.parquet(f"{path}/rates"))

    @property
    def fit_broadcast(self) -> bool:
        """Whether all rate lookups are small enough to broadcast, so joining them needs no shuffle."""
        return all(lookup.fits_broadcast for lookup in self._lookups)

    def attach_to(self, clicks: DataFrame) -> DataFrame:
        """Add the four rate columns. Null or unseen codes get a null rate."""
        return join_lookups(clicks, *self._lookups)

    def covers_own_click(self) -> Column | None:
        """Build a predicate that checks, without a join, whether a training click has all four rates.

        The table contains every code in the training clicks, so it is enough to exclude the codes with
        no labels. Returns None if there are too many of them to inline.
        """
        null_rates = (
            self.table.filter(isnull("rate")).limit(_MAX_LISTED_CODES + 1).collect()
        )
        if len(null_rates) > _MAX_LISTED_CODES:
            return None
        codes = {
            key: [row.code for row in null_rates if row.key_name == key]
            for key in CATEGORY_COLUMNS
        }
        return all_not_null(*CATEGORY_COLUMNS) & all_of(
            ~col(key).isin(codes[key]) for key in CATEGORY_COLUMNS
        )

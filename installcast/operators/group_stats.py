"""Exact per-group statistics of a column, returned as a table or attached to every row.

Statistics are attached with one of two equivalent strategies:

* Lookup joins. All group tables are aggregated in one scan and joined back. Partial aggregation runs
  before the shuffle, so group size does not matter. This suits low-cardinality keys.
* Window functions. Rows are shuffled once by a key that several groupings share, and each grouping is
  a sort within partitions. This suits high-cardinality keys, where joining each table would cost a full
  shuffle. Hot keys are split off first and use lookup joins. Task count, not task size, grows with input.

Distinct counts of the shared key itself also use lookup joins, but partial aggregation would barely
reduce the row count. Their rows are deduplicated after a shuffle by that key instead.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    dense_rank,
    isnotnull,
    isnull,
    var_samp,
    when,
)

from installcast.concurrency import run_concurrently
from installcast.functions.columns import all_not_null, named, explode_records
from installcast.operators.cleaning import fill_missing
from installcast.operators.lookup import (
    Lookup,
    join_lookups,
    require_new_columns,
    size_in_bytes,
)
from installcast.operators.skew import HotKeys, repartition_by_keys, find_hot_keys
from installcast.sources.scratch import stage_measured

STATISTICS = {
    "count": count,
    "sum": F.sum,
    "mean": avg,
    "var": var_samp,
    "distinct": count_distinct,
    "nunique": count_distinct,
}


def as_names(names: str | Sequence[str]) -> tuple[str, ...]:
    """Normalize a name or a sequence of names to a tuple."""
    return (names,) if isinstance(names, str) else tuple(names)


@dataclass(frozen=True)
class GroupStats:
    """Spec for statistics of the non-null values of `column` per `keys`, named `<prefix>_<statistic>`.

    Undefined results, such as the variance of a single value or a mean involving NaN, are returned as 0.
    """

    prefix: str
    column: str
    keys: str | Sequence[str]
    statistics: str | Sequence[str]

    def __post_init__(self):
        object.__setattr__(self, "keys", as_names(self.keys))
        object.__setattr__(self, "statistics", as_names(self.statistics))
        if not self.keys or not self.statistics:
            raise ValueError("group statistics need at least one key and one statistic")
        if unknown := [name for name in self.statistics if name not in STATISTICS]:
            raise ValueError(
                f"unknown statistics {unknown}; choose from {list(STATISTICS)}"
            )

    @property
    def outputs(self) -> dict[str, str]:
        """Mapping from output column name to statistic."""
        return {
            f"{self.prefix}_{statistic}": statistic for statistic in self.statistics
        }

    @property
    def is_mean_of_key(self) -> bool:
        """Whether this is only the mean of a key, which is constant per group and needs no aggregation."""
        return self.column in self.keys and self.statistics == ("mean",)


def compute_group_stats(rows: DataFrame, spec: GroupStats) -> DataFrame:
    """Return one row of keys and statistics per group, excluding groups with a null key."""
    aggregates = [
        STATISTICS[statistic](spec.column).alias(name)
        for name, statistic in spec.outputs.items()
    ]
    groups = rows.filter(all_not_null(*spec.keys)).groupBy(*spec.keys)
    return fill_missing(groups.agg(*aggregates), list(spec.outputs))


def attach_group_stats(
    rows: DataFrame,
    specs: Sequence[GroupStats],
    colocate_by: str | Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Append group statistics to every row; a null key yields nulls for that grouping.

    Pass a high-cardinality key as `colocate_by` so that all groupings that include it share one
    shuffle. Hot keys are detected from `rows`, unless `hot` supplies them from a cheaper table.
    `rows` is scanned several times, so materialize it first if it is expensive to compute.
    """
    output_cols = [name for spec in specs for name in spec.outputs]
    require_new_columns(rows, output_cols)
    partition_keys = as_names(colocate_by)
    agg_specs = [spec for spec in specs if not spec.is_mean_of_key]
    colocated_specs = [
        spec
        for spec in agg_specs
        if partition_keys and set(partition_keys) <= set(spec.keys)
    ]
    distinct_specs, lookup_specs = _split_distinct_count_specs(
        partition_keys, [spec for spec in agg_specs if spec not in colocated_specs]
    )
    if distinct_specs and hot is None:
        hot = find_hot_keys(rows, partition_keys)

    colocated_df, lookups, distinct_lookups, output_exprs = run_concurrently(
        rows.sparkSession,
        lambda: (
            _attach_colocated(rows, colocated_specs, partition_keys, hot)
            if colocated_specs
            else rows
        ),
        lambda: _build_group_lookups(rows, lookup_specs),
        lambda: [
            lookup
            for same_type_specs in _group_specs_by_type(rows, distinct_specs)
            for lookup in _aggregate_distinct_counts(rows, same_type_specs, hot)
        ],
        lambda: [expr for spec in specs for expr in _mask_stats_for_null_keys(spec)],
    )
    joined_df = join_lookups(colocated_df, *lookups, *distinct_lookups)
    with_stats_df = _with_key_means(
        joined_df, [spec for spec in specs if spec.is_mean_of_key]
    )
    return fill_missing(with_stats_df, output_cols).select(
        *map(named, rows.columns), *output_exprs
    )


def _split_distinct_count_specs(
    partition_keys: Sequence[str], specs: Sequence[GroupStats]
) -> tuple[list[GroupStats], list[GroupStats]]:
    """Split specs into distinct counts whose keys and column cover `partition_keys`, and everything else."""
    distinct_specs, other_specs = [], []
    for spec in specs:
        covers_partition_keys = partition_keys and set(partition_keys) <= {
            *spec.keys,
            spec.column,
        }
        distinct_stats = [
            name
            for name in spec.statistics
            if covers_partition_keys and STATISTICS[name] is count_distinct
        ]
        if distinct_stats:
            distinct_specs.append(replace(spec, statistics=distinct_stats))
        if other_stats := [
            name for name in spec.statistics if name not in distinct_stats
        ]:
            other_specs.append(replace(spec, statistics=other_stats))
    return distinct_specs, other_specs


def _mask_stats_for_null_keys(spec: GroupStats) -> list[Column]:
    has_keys = all_not_null(*spec.keys)
    return [when(has_keys, col(name)).alias(name) for name in spec.outputs]


def _with_key_means(rows: DataFrame, specs: Sequence[GroupStats]) -> DataFrame:
    means = {
        name: col(spec.column).cast("double") for spec in specs for name in spec.outputs
    }
    return rows.withColumns(means)


def _attach_colocated(
    rows: DataFrame,
    specs: Sequence[GroupStats],
    partition_keys: Sequence[str],
    hot: HotKeys | None,
) -> DataFrame:
    if hot is None:
        hot = find_hot_keys(rows, partition_keys)
    if not hot:
        return _attach_by_windows(
            repartition_by_keys(rows, partition_keys, hot.n_rows), specs, partition_keys
        )
    hot_df, non_hot_df = hot.split(rows)
    windowed_df, joined_df = run_concurrently(
        rows.sparkSession,
        lambda: _attach_by_windows(
            repartition_by_keys(non_hot_df, partition_keys, hot.n_rows),
            specs,
            partition_keys,
        ),
        lambda: join_lookups(hot_df, *_build_group_lookups(hot_df, specs)),
    )
    return windowed_df.unionByName(joined_df)


def _attach_by_windows(
    rows: DataFrame, specs: Sequence[GroupStats], partition_keys: Sequence[str]
) -> DataFrame:
    """Append statistics using window functions. `rows` is already partitioned by `partition_keys`.

    Distinct counts use the maximum dense rank in the group, which avoids holding a set of values in memory.
    """
    exprs_by_sort_order = defaultdict(dict)
    for spec in specs:
        keys = (
            *partition_keys,
            *(key for key in spec.keys if key not in partition_keys),
        )
        window = Window.partitionBy(*keys)
        for name, statistic in spec.outputs.items():
            if STATISTICS[statistic] is count_distinct:
                exprs_by_sort_order[(*keys, spec.column)][name] = dense_rank().over(
                    window.orderBy(spec.column)
                )
                # Null is ranked like any other value, but must be excluded from the distinct count.
                has_null = bool_or(isnull(spec.column)).over(window)
                exprs_by_sort_order[keys][name] = F.max(name).over(
                    window
                ) - has_null.cast("bigint")
            else:
                exprs_by_sort_order[keys][name] = STATISTICS[statistic](
                    spec.column
                ).over(window)

    # Iterate in reverse so that a prefix comes after the longer sort orders and reuses their sort.
    sorted_by = ()
    for sort_order in sorted(exprs_by_sort_order, reverse=True):
        if sorted_by[: len(sort_order)] != sort_order:
            rows = rows.sortWithinPartitions(*sort_order)
            sorted_by = sort_order
        rows = rows.withColumns(exprs_by_sort_order[sort_order])
    return rows


def _build_group_lookups(rows: DataFrame, specs: Sequence[GroupStats]) -> list[Lookup]:
    """Build a lookup table per spec. Specs whose columns have the same type share one aggregation."""
    return [
        lookup
        for same_type_specs in _group_specs_by_type(rows, specs)
        for lookup in _aggregate_specs(rows, same_type_specs)
    ]


def _group_specs_by_type(
    rows: DataFrame, specs: Sequence[GroupStats]
) -> list[list[GroupStats]]:
    specs_by_type = defaultdict(list)
    for spec in specs:
        specs_by_type[rows.schema[spec.column].dataType].append(spec)
    return list(specs_by_type.values())


def _distinct_keys(specs: Sequence[GroupStats]) -> list[str]:
    return list(dict.fromkeys(key for spec in specs for key in spec.keys))


def _explode_by_spec(
    rows: DataFrame, specs: Sequence[GroupStats], *passthrough_cols: Column
) -> DataFrame:
    """Explode each row into one row per spec with that spec's keys and value, like grouping sets."""
    records = [
        {
            "_spec": when(all_not_null(*spec.keys), i),
            **{
                key: col(key) if key in spec.keys else None
                for key in _distinct_keys(specs)
            },
            "_value": col(spec.column),
        }
        for i, spec in enumerate(specs)
    ]
    return rows.select(*passthrough_cols, explode_records(records)).filter(
        isnotnull("_spec")
    )


def _aggregate_specs(rows: DataFrame, specs: Sequence[GroupStats]) -> list[Lookup]:
    statistics = dict.fromkeys(
        statistic for spec in specs for statistic in spec.statistics
    )

    def build_aggregate(statistic: str) -> Column:
        """Aggregate only the specs that request `statistic`; summing another spec's values might overflow."""
        agg_func = STATISTICS[statistic]
        spec_indices = [
            i
            for i, spec in enumerate(specs)
            if agg_func in map(STATISTICS.get, spec.statistics)
        ]
        return agg_func(when(col("_spec").isin(spec_indices), col("_value"))).alias(
            f"_{statistic}"
        )

    groups = _explode_by_spec(rows, specs).groupBy("_spec", *_distinct_keys(specs))
    return _as_lookups(groups.agg(*map(build_aggregate, statistics)), specs)


def _aggregate_distinct_counts(
    rows: DataFrame, specs: Sequence[GroupStats], hot: HotKeys
) -> list[Lookup]:
    """Compute distinct counts whose keys and column cover `hot.keys`, so duplicates share those keys."""
    statistics = dict.fromkeys(
        statistic for spec in specs for statistic in spec.statistics
    )
    # Keep the partition keys in the projection so that Spark can skip a second shuffle.
    partition_cols = [col(key).alias(f"_shared_{i}") for i, key in enumerate(hot.keys)]
    hot_df, non_hot_df = hot.split(rows)
    distinct_df = _explode_by_spec(
        repartition_by_keys(non_hot_df, hot.keys, hot.n_rows), specs, *partition_cols
    ).distinct()
    if hot:
        distinct_df = distinct_df.unionByName(
            _explode_by_spec(hot_df, specs, *partition_cols).distinct()
        )
    groups = distinct_df.groupBy("_spec", *_distinct_keys(specs))
    return _as_lookups(
        groups.agg(*(count("_value").alias(f"_{name}") for name in statistics)), specs
    )


def _as_lookups(stats_df: DataFrame, specs: Sequence[GroupStats]) -> list[Lookup]:
    size_exprs = (
        size_in_bytes(stats_df.schema, col("_spec") == i) for i in range(len(specs))
    )
    stats_df, sizes = stage_measured(stats_df, "groups", *size_exprs)

    lookups = []
    for i, spec in enumerate(specs):
        value_cols = [
            col(f"_{statistic}").alias(name) for name, statistic in spec.outputs.items()
        ]
        table = stats_df.filter(col("_spec") == i).select(*spec.keys, *value_cols)
        lookups.append(Lookup(table, spec.keys, sizes[i]))
    return lookups

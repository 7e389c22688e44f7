"""Names, definitions and feature vector slots of the 29 click features."""

from collections.abc import Sequence

from installcast.functions.timeparts import CALENDAR_PARTS
from installcast.operators.group_stats import GroupStats
from installcast.operators.rates import rate_column
from installcast.schema import CATEGORY_COLUMNS

# Group statistics in slot order: name prefix, aggregated column, grouping keys and aggregations.
GROUP_STATS = (
    GroupStats("app", "channel", ("ip", "app"), "count"),
    GroupStats(
        "channel_device", "dt_day", ("ip", "app", "channel"), ("var", "count", "mean")
    ),
    GroupStats("channel_app", "channel", "app", ("count", "distinct")),
    GroupStats("app_os_hour", "dt_hour", ("ip", "app", "os"), ("var", "count", "mean")),
    GroupStats("app_channel", "app", "channel", ("count", "distinct")),
    GroupStats("app_day_hour", "dt_hour", ("ip", "app", "dt_day", "dt_hour"), "mean"),
    GroupStats("ip_channel", "channel", "ip", "distinct"),
    GroupStats("ip_device", "device", "ip", "distinct"),
    GroupStats("ip_device_os_app", "app", ("ip", "device", "os"), "distinct"),
    GroupStats("app_os", "os", ("ip", "app"), "distinct"),
    GroupStats("ip_app", "app", "ip", "distinct"),
    GroupStats("ip_day", "dt_hour", ("ip", "dt_day"), "distinct"),
)

CALENDAR_FEATURES = tuple(CALENDAR_PARTS)
RATE_FEATURES = tuple(map(rate_column, CATEGORY_COLUMNS))
STATISTIC_FEATURES = tuple(name for spec in GROUP_STATS for name in spec.outputs)

FEATURE_BLOCKS = {
    "calendar": CALENDAR_FEATURES,
    "rates": RATE_FEATURES,
    "statistics": STATISTIC_FEATURES,
}

# A feature's slot is its index in this tuple.
FEATURES = (*CALENDAR_FEATURES, *RATE_FEATURES, *STATISTIC_FEATURES)


def get_feature_slots(features: Sequence[str]) -> dict[str, int]:
    """Map each given feature name to its slot."""
    return {name: FEATURES.index(name) for name in features}

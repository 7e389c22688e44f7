"""Check reports against hand-computed results on a small dataset with ties, nulls, duplicates and code 0."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from installcast.ml.diagnostics import compare_features, profile_by_label
from installcast.plans import evaluation, features, rates, traffic
from installcast.sources.tables import table_path
from tests.odd_tables import arrow_table

MONDAY, TUESDAY, THURSDAY = (date(2025, 1, day) for day in (6, 7, 9))
MON_9, MON_10, TUE_9, THU_9 = (
    datetime(2025, 1, *day_hour) for day_hour in [(6, 9), (6, 10), (7, 9), (9, 9)]
)
MON_9_59 = datetime(2025, 1, 6, 9, 59, 59, 999_999)

# Columns: click_id, ip, app, device, os, channel, click_time, is_attributed.
CLICKS = [
    (1, 0, 0, 0, 0, 0, MON_9, 1),
    (2, 0, 0, 1, 0, 0, MON_9_59, 0),
    (3, 1, 0, 0, 0, 1, MON_9, 0),
    (3, 1, 0, 0, 0, 1, MON_9, 0),
    (4, 2, 1, 0, None, 1, MON_9, 0),
    (5, 2, None, 1, 0, 1, MON_10, None),
    (6, None, 0, 0, 0, 0, THU_9, 1),
    (7, 3, 2, 0, 0, 0, None, 0),
    (8, 3, 3, 0, 0, 2, TUE_9, None),
    (9, 1, 4, 0, 0, None, TUE_9, 1),
    (10, 4, 0, 0, 0, 3, TUE_9, 0),
    (11, 4, 0, 0, 0, 2, TUE_9, 0),
]
NEW_CLICKS = [(20, 0, 3, 0, None, 0), (21, 9, 3, 0, None, 2), (22, None, 0, 7, None, 8)]

# Columns: click_id, run_name, is_attributed, probability.
SCORES = [
    (1, "a", 1, 1.0),
    (2, "a", 0, 0.5),
    (2, "a", 0, 0.5),
    (6, "a", 1, 0.5),
    (3, "a", 0, 0.3),
    (9, "a", 1, 0.0),
    (4, "a", 0, math.nan),
    (5, "a", None, 0.9),
    (1, "B", 1, 0.2),
    (2, "B", 0, 0.2),
    (6, "B", 1, 0.6),
    (9, "B", 1, 0.5),
    (4, "B", 0, None),
]


def rate(n_positive: int, n_labels: int) -> float:
    return n_positive / n_labels * math.log10(n_labels) / 5


def expected_calibration_rows(
    run_name: str, nonempty_bins: dict[int, tuple]
) -> list[tuple]:
    return [
        (run_name, bin_index, *nonempty_bins.get(bin_index, (0, None, None)))
        for bin_index in range(10)
    ]


EXPECTED = {
    traffic.ip_profile: [
        (0, 2, 1, 1, 2, 1, 1, 2, MON_9, MON_9_59),
        (1, 3, 1, 2, 1, 1, 1, 1, MON_9, TUE_9),
        (2, 2, 0, 1, 2, 1, 1, 1, MON_9, MON_10),
        (3, 2, 0, 2, 1, 1, 2, 1, TUE_9, TUE_9),
        (4, 2, 0, 1, 1, 1, 2, 1, TUE_9, TUE_9),
    ],
    traffic.suspect_ip_days: [
        (MONDAY, 1, 1, 2, 1, 1, 1),
        (MONDAY, 2, 2, 2, 2, 1, 2),
        (TUESDAY, 1, 4, 2, 1, 1, 1),
    ],
    traffic.channel_traffic_quality: [
        (0, 3, 1, 2, 2, 0, 2 / 3, 1 / 3),
        (1, 4, 0, 2, 2, 1, 0.5, 0.5),
        (2, 2, 0, 2, 2, 3, 0.5, 1.0),
        (3, 1, 0, 1, 1, 4, 1.0, 1.0),
    ],
    traffic.hourly_attribution: [
        (0, MON_9, 2, 1, 2, 1, 0.5),
        (0, THU_9, 1, 0, 1, 1, 1.0),
        (1, MON_9, 3, 2, 3, 0, 0.0),
        (1, MON_10, 1, 1, 0, 0, None),
        (2, TUE_9, 2, 2, 1, 0, 0.0),
        (3, TUE_9, 1, 1, 1, 0, 0.0),
    ],
    traffic.new_click_coverage: [
        ("app", 3, 0, 2, 2, 1),
        ("channel", 3, 0, 1, 3, 1),
        ("device", 3, 0, 1, 2, 1),
        ("ip", 3, 1, 1, 2, 1),
        ("os", 3, 3, 0, 0, 0),
    ],
    rates.app_ranking: [
        (0, 1, 7, 7, 2, 4, rate(2, 7)),
        (1, 2, 1, 1, 0, 1, 0.0),
        (2, 3, 1, 1, 0, 1, 0.0),
        (4, 4, 1, 1, 1, 0, 0.0),
    ],
    rates.top_channels_per_app: [
        (0, 1, 0, 3, 2, rate(2, 3)),
        (0, 2, 1, 2, 0, 0.0),
        (0, 3, 2, 1, 0, 0.0),
        (1, 1, 1, 1, 0, 0.0),
        (2, 1, 0, 1, 0, 0.0),
    ],
    rates.rate_history_by_day: [
        (0, MONDAY, 4, 0, 0, None),
        (0, TUESDAY, 2, 4, 1, rate(1, 4)),
        (0, THURSDAY, 1, 6, 1, rate(1, 6)),
        (1, MONDAY, 1, 0, 0, None),
        (3, TUESDAY, 1, 0, 0, None),
        (4, TUESDAY, 1, 0, 0, None),
    ],
    # Each term counts the negatives ranked below one positive; a tie counts as 0.5.
    rates.rate_feature_auc: [
        ("app", 10, (4.5 + 4.5 + 1) / 21),
        ("channel", 9, (6 + 6) / 14),
        ("device", 10, (4 + 4 + 4) / 21),
        ("os", 9, 0.5),
    ],
    features.feature_drop_audit: [
        ("kept", 6, 1, 5, 0),
        ("no_code", 3, 1, 1, 1),
        ("no_ip", 1, 1, 0, 0),
        ("no_rate", 1, 0, 0, 1),
        ("no_time", 1, 0, 1, 0),
    ],
    evaluation.run_comparison: [("B", "a", 4, 1, 1, 1, 1)],
    evaluation.metrics_by_channel: [
        ("B", 0, 3, 2, 2 / 3, 0.75),
        ("a", 0, 4, 2, 0.75, 0.75),
        ("a", 1, 1, 0, 1.0, None),
    ],
    evaluation.score_calibration: [
        *expected_calibration_rows(
            "B", {2: (2, 0.2, 0.5), 5: (1, 0.5, 1.0), 6: (1, 0.6, 1.0)}
        ),
        *expected_calibration_rows(
            "a",
            {0: (1, 0.0, 1.0), 3: (1, 0.3, 0.0), 5: (3, 0.5, 1 / 3), 9: (1, 1.0, 1.0)},
        ),
    ],
}


def assert_rows(actual_df, expected: list[tuple]) -> None:
    approx_rows = [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in expected
    ]
    assert sorted(map(tuple, actual_df.collect())) == approx_rows


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    tables_dir = str(tmp_path_factory.mktemp("by-hand"))
    rows_by_table = {
        "click_log": [(*row, THU_9) for row in CLICKS],
        "new_clicks": [(*row, THU_9, THU_9) for row in NEW_CLICKS],
        "click_scores": [(*row, THU_9) for row in SCORES],
    }
    for name, rows in rows_by_table.items():
        pq.write_table(arrow_table(name, rows), table_path(tables_dir, name))
    return tables_dir


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(spark, tables, query):
    assert_rows(query(spark, tables), EXPECTED[query])


def test_feature_profile_by_label(table):
    df = table(
        "x double, is_attributed int",
        [(0.0, 0), (0.5, 0), (1.0, 0), (0.25, 1), (9.0, None)],
    )
    expected = [("x", 0, 3, 0.5, 0.5, 0.0, 1.0), ("x", 1, 1, 0.25, None, 0.25, 0.25)]
    assert_rows(profile_by_label(df, ["x"]), expected)


def test_feature_drift(table):
    train_df = table("x double, constant double", [(0.0, 0.5), (0.5, 0.5), (1.0, 0.5)])
    new_df = table("x double, constant double", [(1.0, 0.5), (2.0, 0.5)])
    expected = [("constant", 0.5, 0.0, 0.5, 0.0, None), ("x", 0.5, 0.5, 1.5, 0.5, 2.0)]
    assert_rows(compare_features(train_df, new_df, ["x", "constant"]), expected)

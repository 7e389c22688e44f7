"""Fitted weights are subject to floating-point error, so models are evaluated on loss and held-out accuracy."""

import math

import numpy as np
import pandas as pd
import pytest

from installcast.jobs.ingest import LoadedExports
from installcast.jobs.train import TrainingOptions, train_on_files
from installcast.ml.feature_set import FEATURES
from installcast.plans.features import FEATURE_TABLE_SQL, NEW_CLICK_FEATURES_SQL
from installcast.sources.tables import read_table
from tests.brute_force import fit_reference_margins, log_loss
from tests.comparison import run_sql


def labelled_features(tables_path: str) -> pd.DataFrame:
    return run_sql(
        f"FROM ({FEATURE_TABLE_SQL}) WHERE is_attributed IS NOT NULL", tables_path
    ).to_pandas()


@pytest.fixture(scope="module")
def examples(medium_tables) -> pd.DataFrame:
    return labelled_features(medium_tables)


def loss_bounds(
    examples: pd.DataFrame, feature_columns=FEATURES
) -> tuple[float, float]:
    """Return the minimum achievable log loss and the log loss of the best intercept-only model."""
    labels = examples.is_attributed.to_numpy()
    positive_rate = examples.is_attributed.mean()
    min_loss = log_loss(
        labels,
        fit_reference_margins(examples[list(feature_columns)].to_numpy(), labels),
    )
    return min_loss, -positive_rate * math.log(positive_rate) - (
        1 - positive_rate
    ) * math.log(1 - positive_rate)


def test_training_on_exports_keeps_all_positives_and_samples_deterministically(
    spark, medium_tables, tmp_path
):
    lines = run_sql("SELECT line FROM click_lines", medium_tables)["line"].to_pylist()
    reports = []
    for n_files in (1, 3):
        export_dir = tmp_path / f"exports-{n_files}"
        export_dir.mkdir()
        for file_index in range(n_files):
            (export_dir / f"{file_index}.csv").write_text(
                "\n".join(lines[file_index::n_files]), encoding="utf-8"
            )
        report_df = train_on_files(
            spark, str(export_dir), f"{tmp_path}/out", TrainingOptions()
        )
        reports.append(sorted(report_df.collect()))

    (negative, positive), multi_file_report = reports
    complete_df = LoadedExports.at(spark, f"{tmp_path}/out").clicks.dropna()
    assert positive.n_rows == complete_df.where("is_attributed = 1").count()
    assert (
        negative.n_rows == pytest.approx(positive.n_rows, rel=0.3)
        and negative.auc == positive.auc >= 0.85
    )
    assert negative.recall + positive.false_positive_rate == pytest.approx(1)
    assert positive.accuracy == pytest.approx(
        (negative.n_correct + positive.n_correct) / (negative.n_rows + positive.n_rows)
    )
    assert [row.n_rows for row in multi_file_report] == [
        negative.n_rows,
        positive.n_rows,
    ]

import numpy as np
import pytest
from installcast.operators.metrics import label_report, to_outcome_counts
from installcast.plans.signals import SIGNAL_SLOTS, VALID_SIGNALS_SQL, logreg_converged
from tests.brute_force import fit_reference_margins
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def examples(table):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(400, 2))
    labels = rng.random(400) < 1 / (1 + np.exp(1 - 2 * x[:, 0] + x[:, 1]))
    rows = zip(
        *x.T.tolist(),
        labels.astype(int).tolist(),
        rng.integers(1, 4, 400).tolist(),
        strict=True,
    )
    return table("a double, b double, is_attributed int, n int", rows)


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables", "odd_tables"])
def test_converged_fit_matches_maximum_likelihood_reference(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    predictions = (
        logreg_converged(spark, tables_dir)
        .toPandas()
        .sort_values("click_id", ignore_index=True)
    )
    signals = run_sql(f"{VALID_SIGNALS_SQL} ORDER BY click_id", tables_dir).to_pandas()
    assert (
        list(predictions.click_id) == list(signals.click_id)
        and predictions.probability.notna().all()
    )

    has_label = predictions.is_attributed.notna()
    features = signals[list(SIGNAL_SLOTS)][has_label]
    labels = predictions.is_attributed[has_label]
    margins = fit_reference_margins(features.to_numpy(), labels.to_numpy())
    np.testing.assert_allclose(
        predictions.probability[has_label], 1 / (1 + np.exp(-margins)), atol=1e-11
    )

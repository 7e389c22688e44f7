"""Single-machine reference implementations used to verify the library's results."""

import numpy as np


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    negatives = scores[labels == 0]
    concordance = [
        np.mean(score > negatives) + np.mean(score == negatives) / 2
        for score in scores[labels == 1]
    ]
    return float(np.mean(concordance))


def log_loss(labels: np.ndarray, margins: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, margins) - labels * margins))


def fit_reference_margins(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a maximum-likelihood logistic regression with damped Newton steps and return each row's log-odds."""
    design = np.column_stack([np.ones(len(labels)), features])
    margins = np.zeros(len(labels))
    for _ in range(60):
        p = np.exp(-np.logaddexp(0, -margins))
        hessian = design.T @ (design * (p * (1 - p))[:, None])
        step = (
            design @ np.linalg.lstsq(hessian, design.T @ (labels - p), rcond=1e-14)[0]
        )
        while log_loss(labels, margins + step) > log_loss(labels, margins) + 1e-15:
            step /= 2
        margins += step
    return margins

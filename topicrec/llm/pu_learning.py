"""Positive-unlabelled (PU) learning for a linear classifier.

The unlabelled examples are a mixture in which a fraction ``prior`` is positive. The risk on the
unobserved negatives therefore equals the risk of classifying the unlabelled examples as negative,
minus ``prior`` times the risk of classifying the positives as negative. Following Kiryo et al.
(2017), this unbiased estimate is clamped at zero; otherwise the model would overfit and reject the
unlabelled positives.
"""

from collections.abc import Callable

import numpy as np

_STEPS = 400
_LEARNING_RATE = 0.1
# L2 regularisation strength. The effective penalty is larger when there are fewer positives.
_REG_PARAM = 0.2


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Map margins to scores between 0 and 1 with the logistic function."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the positive class prior using best-bin estimation (Garg et al., 2021).

    A logistic model trained to separate the two samples gives its highest scores only to positives.
    Above such a threshold, the fraction of unlabelled examples equals the prior times the fraction
    of positives. Scores are computed out of fold, using two folds.
    """
    scores = np.empty(len(positives)), np.empty(len(unlabelled))
    for fold in (0, 1):
        weights = _fit_logistic_regression(
            positives[1 - fold :: 2], unlabelled[1 - fold :: 2]
        )
        for sample_scores, examples in zip(
            scores, (positives, unlabelled), strict=True
        ):
            sample_scores[fold::2] = examples[fold::2] @ weights
    positive_tail, unlabelled_tail = (
        1 - np.sort(sample).searchsorted(scores[0]) / len(sample) for sample in scores
    )
    uncertainty = sum(np.sqrt(np.log(40) / (2 * len(sample))) for sample in scores)
    best_bin = np.argmin((unlabelled_tail + uncertainty) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_bin] / positive_tail[best_bin], 0.01, 0.99)
    )


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the sigmoid loss."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        mean_scores, gradients = zip(
            *(
                _mean_score_and_gradient(examples, weights)
                for examples in (positives, unlabelled)
            ),
            strict=True
        )
        negative_risk = mean_scores[1] - prior * mean_scores[0]
        negative_risk_gradient = gradients[1] - prior * gradients[0]
        return -prior * gradients[0] + (
            negative_risk_gradient if negative_risk >= 0 else 0
        )

    return _run_adam(
        compute_gradient,
        _fit_logistic_regression(positives, unlabelled),
        len(positives),
    )


def _mean_score_and_gradient(
    examples: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean score (the sigmoid loss for a negative label) and its gradient."""
    scores = sigmoid(examples @ weights)
    return scores.mean(), (scores * (1 - scores)) @ examples / len(examples)


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return sum(
            (sigmoid(examples @ weights) - label) @ examples / max(len(examples), 1)
            for examples, label in ((positives, 1), (unlabelled, 0))
        )

    return _run_adam(compute_gradient, np.zeros(positives.shape[1]), len(positives))


def _run_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    n_positives: int,
) -> np.ndarray:
    """Run full-batch Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    m, v = np.zeros((2, len(weights)))
    for step in range(1, _STEPS + 1):
        gradient = gradient_fn(weights) + _REG_PARAM / (n_positives + 1) * weights
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        direction = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        weights = weights - _LEARNING_RATE * (1 - step / _STEPS) * direction
    return weights

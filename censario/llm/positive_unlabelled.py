"""A linear classifier trained only on positive and unlabelled examples (PU learning).

The unlabelled examples contain a known fraction of positives, the class ``prior``. The risk on negatives can therefore
be estimated as the loss on the unlabelled examples minus ``prior`` times the loss on the positives. A flexible model
can push this estimate below zero by overfitting the positives, so it is clamped at zero, and training switches to
gradient ascent on it whenever it is negative (Kiryo et al., 2017, "Positive-unlabeled learning with non-negative risk
estimator").
"""

from dataclasses import dataclass

import numpy as np

_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class Presence:
    """A sparse binary feature matrix in COO format: example ``rows[i]`` has feature ``columns[i]``."""

    rows: np.ndarray
    columns: np.ndarray
    n_rows: int
    n_columns: int

    def thinned(self, dropout_rate: float, rng: np.random.Generator) -> "Presence":
        """Return a copy with each nonzero entry dropped with probability ``dropout_rate``."""
        keep_mask = rng.random(len(self.rows)) >= dropout_rate
        return Presence(
            self.rows[keep_mask], self.columns[keep_mask], self.n_rows, self.n_columns
        )


@dataclass(frozen=True)
class OptimizerConfig:
    """Full-batch Adam settings. Each step applies feature ``dropout`` so that features become predictive on their own."""

    steps: int = 300
    rate: float = 0.1
    dropout: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class LinearClassifier:
    """A linear model with one weight per feature. ``bias`` is the log odds of an example with no features."""

    weights: np.ndarray
    bias: float

    def probability(self, examples: Presence) -> np.ndarray:
        logits = (
            np.bincount(examples.rows, self.weights[examples.columns], examples.n_rows)
            + self.bias
        )
        return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class NonNegativeRisk:
    """Non-negative PU risk estimator with sigmoid loss. The ``positive`` and ``unlabelled`` masks may overlap."""

    positive: np.ndarray
    unlabelled: np.ndarray
    prior: float

    def __call__(self, scores: np.ndarray) -> float:
        positive_weights, negative_weights = self._shares()
        return float(
            positive_weights @ (1 - scores) + max(negative_weights @ scores, 0)
        )

    def slope(self, scores: np.ndarray) -> np.ndarray:
        """Return the gradient of the next step's objective with respect to the scores."""
        positive_weights, negative_weights = self._shares()
        return (
            negative_weights - positive_weights
            if negative_weights @ scores >= 0
            else -negative_weights
        )

    def _shares(self) -> tuple[np.ndarray, np.ndarray]:
        positive_weights = self.prior * self.positive / self.positive.sum()
        return (
            positive_weights,
            self.unlabelled / self.unlabelled.sum() - positive_weights,
        )


def fit_classifier(
    examples: Presence,
    risk: NonNegativeRisk,
    config: OptimizerConfig = OptimizerConfig(),
) -> LinearClassifier:
    """Fit a classifier by minimising ``risk``. Weights stay non-negative, so adding a feature never lowers a score."""
    rng = np.random.default_rng(config.seed)
    params = np.append(
        np.zeros(examples.n_columns), np.log(risk.prior / (1 - risk.prior))
    )
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, config.steps + 1):
        batch = examples.thinned(config.dropout, rng)
        scores = LinearClassifier(params[:-1], params[-1]).probability(batch)
        logit_grad = risk.slope(scores) * scores * (1 - scores)
        gradient = np.append(
            np.bincount(batch.columns, logit_grad[batch.rows], batch.n_columns),
            logit_grad.sum(),
        )
        moment1 += (1 - _MOMENTUM) * (gradient - moment1)
        moment2 += (1 - _SCALE_MOMENTUM) * (gradient**2 - moment2)
        params -= (
            config.rate
            * moment1
            / (1 - _MOMENTUM**step)
            / (np.sqrt(moment2 / (1 - _SCALE_MOMENTUM**step)) + 1e-8)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return LinearClassifier(params[:-1], float(params[-1]))

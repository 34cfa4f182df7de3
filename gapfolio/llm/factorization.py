"""Second-order factorization machine for binary classification on sparse, hashed features (S. Rendle, 2010).

The logit is ``bias + sum(w[i] x[i]) + sum over i < j of (v[i] . v[j]) x[i] x[j]``. The latent vectors ``v`` model
all pairwise interactions, including pairs that never co-occur in training, in time linear in the number of features.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gapfolio.llm.batches import expand_ranges, sizes_to_offsets

MODEL_SCHEMA = "bias DOUBLE, factors INT, features ARRAY<INT>, scales ARRAY<FLOAT>, parameters ARRAY<FLOAT>"
PRIOR_ROWS = 5
CLASS_ASSOCIATION_WEIGHT = 200


class SparseRows(NamedTuple):
    """CSR matrix: row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``features`` (unique per row) and ``values``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def among(self, vocabulary: np.ndarray) -> "SparseRows":
        """Keep only the features in the sorted ``vocabulary`` and remap each to its index in that array."""
        indices = np.searchsorted(vocabulary, self.features).astype(np.int32)
        found = np.append(vocabulary, -1)[indices] == self.features
        return SparseRows(
            sizes_to_offsets(found)[self.bounds], indices[found], self.values[found]
        )

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        _, indices = expand_ranges(self.bounds[rows], self.bounds[rows + 1])
        return SparseRows(
            sizes_to_offsets(np.diff(self.bounds)[rows]),
            self.features[indices],
            self.values[indices],
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms``, which holds one vector per stored value, within each sparse row."""
        non_empty = np.diff(self.bounds) > 0
        totals = np.zeros((len(non_empty), terms.shape[1]), terms.dtype)
        totals[non_empty] = np.add.reduceat(terms, self.bounds[:-1][non_empty])
        return totals


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for AdaGrad training on class-balanced mini-batches.

    Features in fewer than ``min_rows`` rows are dropped. With ``factors=0`` the model reduces to logistic regression.
    """

    factors: int = 4
    min_rows: int = 3
    epochs: int = 3
    min_steps: int = 200
    batch_rows: int = 64
    learning_rate: float = 0.5
    penalty: float = 1e-5
    seed: int = 0


@dataclass
class FactorizationMachine:
    """Binary classifier with a scale and a ``[w, *v]`` row in ``parameters`` for each of the sorted ``features``."""

    features: np.ndarray
    scales: np.ndarray
    parameters: np.ndarray
    bias: float

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the positive-class probability of each row."""
        return _sigmoid(self._forward(rows.among(self.features))[0])

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, config: TrainingConfig
    ) -> "FactorizationMachine":
        """Train on rows labelled 0 or 1. If either class is missing, the model predicts the smoothed positive rate."""
        class_counts = np.bincount(labels, minlength=2)
        features, feature_counts = np.unique(rows.features, return_counts=True)
        features = features[(feature_counts >= config.min_rows) & class_counts.all()]
        rows = rows.among(features)
        rng = np.random.default_rng(config.seed)
        parameters = rng.normal(0, 0.01, (len(features), 1 + config.factors)).astype(
            np.float32
        )
        bias = math.log((class_counts[1] + 1) / (class_counts[0] + 1))
        model = cls(
            features,
            _compute_feature_scales(rows, labels, len(features)),
            parameters,
            bias,
        )
        if len(features):
            model._descend(rows, labels, config, rng)
        return model

    def to_arrow(self) -> pa.RecordBatch:
        """Serialize the model to a single row matching ``MODEL_SCHEMA``."""
        arrays = {
            "features": self.features,
            "scales": self.scales,
            "parameters": self.parameters.ravel(),
        }
        factors = pa.array([self.parameters.shape[1] - 1], pa.int32())
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
        return pa.record_batch(
            {"bias": [self.bias], "factors": factors, **list_columns}
        )

    @classmethod
    def from_arrow(cls, row: pa.Table) -> "FactorizationMachine":
        """Deserialize a model from a row produced by ``to_arrow``."""
        features, scales, parameters = (
            row[name][0].values.to_numpy()
            for name in ("features", "scales", "parameters")
        )
        return cls(
            features,
            scales,
            parameters.reshape(-1, 1 + row["factors"][0].as_py()),
            row["bias"][0].as_py(),
        )

    def _forward(
        self, rows: SparseRows
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the logits, plus the scaled values, products and row sums reused to compute the gradient."""
        values = (rows.values * self.scales[rows.features])[:, None]
        products = self.parameters.take(rows.features, axis=0) * values
        sums = rows.sums(products)
        interactions = (sums[:, 1:] ** 2 - rows.sums(products[:, 1:] ** 2)).sum(
            axis=1
        ) / 2
        return (
            self.bias + sums[:, 0].astype(np.float64) + interactions,
            values,
            products,
            sums,
        )

    def _descend(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        config: TrainingConfig,
        rng: np.random.Generator,
    ) -> None:
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        grad_sq_sum = np.ones_like(self.parameters)
        bias_grad_sq_sum = 1.0
        for _ in range(
            max(config.min_steps, config.epochs * len(labels) // config.batch_rows)
        ):
            batch_indices = np.concatenate(
                [
                    rng.choice(indices, config.batch_rows // 2)
                    for indices in class_indices
                ]
            )
            batch = rows.take(batch_indices)
            logits, values, products, sums = self._forward(batch)
            errors = (_sigmoid(logits) - labels[batch_indices]).astype(np.float32)

            grad_terms = np.repeat(sums, np.diff(batch.bounds), axis=0) - products
            grad_terms[:, 0] = 1
            grad_terms *= (
                values
                * np.repeat(errors / len(batch_indices), np.diff(batch.bounds))[:, None]
            )
            active_features, inverse = np.unique(batch.features, return_inverse=True)
            gradient = np.stack(
                [np.bincount(inverse, column) for column in grad_terms.T], axis=1
            )
            gradient = gradient + config.penalty * self.parameters[active_features]
            grad_sq_sum[active_features] += gradient**2
            self.parameters[active_features] -= (
                config.learning_rate * gradient / np.sqrt(grad_sq_sum[active_features])
            )
            bias_grad_sq_sum += float(errors.sum()) ** 2
            self.bias -= (
                config.learning_rate * float(errors.sum()) / math.sqrt(bias_grad_sq_sum)
            )


def _compute_feature_scales(
    rows: SparseRows, labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Upweight features associated with the positive class so that few labels are needed (Wang and Manning, 2012)."""
    is_positive = np.repeat(labels.astype(bool), np.diff(rows.bounds))
    totals, positives = (
        np.bincount(ids, minlength=num_features)
        for ids in (rows.features, rows.features[is_positive])
    )
    prior = (is_positive.sum() + 1) / (len(is_positive) + 2)
    association = np.maximum(
        (positives + PRIOR_ROWS * prior) / (totals + PRIOR_ROWS) - prior, 0
    ) / (1 - prior)
    return (1 + CLASS_ASSOCIATION_WEIGHT * association**2).astype(np.float32)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

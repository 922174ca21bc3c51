"""A small fully connected network for two classes, all epochs trained in one Spark stage."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.models.together import Peers, train_together

#: Rows that pass through the network together in training.
BLOCK_ROWS = 8_192


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


@dataclass
class Network:
    """Layers of sigmoid units, then the softmax of two outputs; ``weights`` has all layers in a row."""

    sizes: list[int]
    weights: np.ndarray

    @classmethod
    def random(cls, sizes: list[int], seed: int) -> Network:
        rng = np.random.default_rng(seed)
        return cls(sizes, np.concatenate([rng.uniform(-2.4, 2.4, (before + 1) * size) / before**0.5
                                          for before, size in zip(sizes, sizes[1:], strict=False)]))

    def layers(self) -> list[np.ndarray]:
        """A matrix for each layer, the biases in its last row."""
        shapes = [(before + 1, size) for before, size in zip(self.sizes, self.sizes[1:], strict=False)]
        parts = np.split(self.weights, np.cumsum([rows * columns for rows, columns in shapes])[:-1])
        return [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)]

    def outputs(self, x: np.ndarray) -> list[np.ndarray]:
        """What each layer passes on, the rows themselves first and the chance of class 1 last."""
        found, layers = [x], self.layers()
        for layer in layers[:-1]:
            found.append(_sigmoid(found[-1] @ layer[:-1] + layer[-1]))
        last = found[-1] @ layers[-1][:-1] + layers[-1][-1]
        return [*found, _sigmoid(last[:, 1] - last[:, 0])]

    def gradient(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Of the log loss, summed over the rows."""
        *passed, chance = self.outputs(x)
        error, found = np.column_stack([y - chance, chance - y]), []
        for layer, given in zip(self.layers()[::-1], passed[::-1], strict=True):
            found.append(np.vstack([given.T @ error, error.sum(axis=0)]).ravel())
            error = error @ layer[:-1].T * given * (1.0 - given)
        return np.concatenate(found[::-1])


def train_epochs(train: DataFrame, sizes: list[int], epochs: int, step_size: float, seed: int) -> list[Network]:
    """The network after each epoch, a step along the gradient of all rows with ``features`` and ``label``."""
    def run(batches: Iterator[pd.DataFrame], peers: Peers) -> pd.DataFrame:
        blocks = [(np.vstack(rows["x"].to_numpy()), rows["y"].to_numpy(float)) for rows in batches if len(rows)]
        blocks = [(x[at:at + BLOCK_ROWS], y[at:at + BLOCK_ROWS]) for x, y in blocks for at in range(0, len(y), BLOCK_ROWS)]
        network, found = Network.random(sizes, seed), []
        for _ in range(epochs):
            own = sum((network.gradient(x, y) for x, y in blocks), np.zeros(len(network.weights)))
            *total, rows = peers.total(np.append(own, sum(len(y) for _, y in blocks)))
            network = Network(sizes, network.weights - step_size * np.array(total) / rows)
            found.append(network.weights.tolist())
        return pd.DataFrame({"epoch": range(epochs), "weights": found})

    data = train.select(vector_to_array("features").alias("x"), F.col("label").cast("double").alias("y"))
    learnt = train_together(data, run, "epoch int, weights array<double>")
    return [Network(sizes, np.array(row["weights"])) for row in sorted(learnt)]


def chances(networks: list[Network], features: str = "features") -> Column:
    """An array of each network's chance of class 1."""
    @F.pandas_udf("array<double>")
    def predict(x: pd.Series) -> pd.Series:
        if x.empty:
            return pd.Series([], dtype=object)
        values = np.vstack(x.to_numpy())
        return pd.Series(list(np.column_stack([network.outputs(values)[-1] for network in networks])))

    return predict(vector_to_array(features))

"""Models trained in one stage: the same, however many tasks share the rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from rentlens.models.network import Network


@pytest.fixture
def rows(spark):
    cells = [F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1000)) / 1000.0 for i in range(3)]
    found = spark.range(600, numPartitions=3).select("id", F.array(*cells).alias("x"))
    label = F.when(F.col("x")[0] > 0.5, 10 * F.col("x")[1]).otherwise(-5 * F.col("x")[2]).alias("label")
    return found.select("id", label, array_to_vector("x").alias("features")).localCheckpoint()


def _jobs(spark, group: str, work) -> int:
    spark.sparkContext.setJobGroup(group, "")
    work()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    spark.sparkContext._jsc.clearJobGroup()
    return jobs


def test_network_follows_the_gradient_of_its_log_loss():
    rng = np.random.default_rng(1)
    x, y, network = rng.normal(size=(20, 3)), rng.integers(0, 2, 20).astype(float), Network.random([3, 4, 2], 5)

    def loss(weights: np.ndarray) -> float:
        chance = Network(network.sizes, weights).outputs(x)[-1]
        return -(y * np.log(chance) + (1 - y) * np.log(1 - chance)).sum()

    steps = 1e-6 * np.eye(len(network.weights))
    slopes = [(loss(network.weights + step) - loss(network.weights - step)) / 2e-6 for step in steps]
    assert np.allclose(network.gradient(x, y), slopes, atol=1e-5)

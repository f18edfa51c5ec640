"""Broadcast models to executors that do not have this package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Serialise the wrapped object with its class definitions. Spark broadcasts pickle classes by reference only."""

    def __init__(self, content: object):
        self._content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._content),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model whose size is bounded by its hyperparameters."""
    return spark.sparkContext.broadcast(_PickleByValue(model))

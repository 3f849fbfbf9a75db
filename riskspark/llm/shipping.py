"""Broadcast a bounded-size model to the executors once instead of serializing it with each task."""

from __future__ import annotations

import pickle
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Model = TypeVar("Model")


class PortableBroadcast(Generic[Model]):
    """A broadcast variable serialized with cloudpickle, so executors need not import its classes."""

    def __init__(self, spark: SparkSession, value: Model) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._loaded: list[Model] = []

    def __getstate__(self) -> dict:
        return {"_pickled": self._pickled, "_loaded": []}

    @property
    def value(self) -> Model:
        """The model, deserialized on first access."""
        if not self._loaded:
            self._loaded.append(pickle.loads(self._pickled.value))
        return self._loaded[0]

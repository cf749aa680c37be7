"""Broadcast this package's objects to executors that do not have it installed."""

import pickle
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


class PortableBroadcast(Generic[Value]):
    """A broadcast that includes its value's class definition. Each worker deserialises it once."""

    def __init__(self, spark: SparkSession, value: Value):
        self._parcel = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        """The worker-local value, deserialised on first access and then cached."""
        payload = self._parcel.value
        if "value" not in payload:
            payload["value"] = pickle.loads(payload.pop("pickled"))
        return payload["value"]

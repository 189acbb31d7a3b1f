"""Broadcast objects of this package to executors that do not have it installed."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class WorkerCachedObject:
    """An object of bounded size that is broadcast together with its class definition.

    Each Python worker deserialises it once and reuses it across tasks, including any state it has cached.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self._parcel = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        payload = self._parcel.value
        if "packed" in payload:
            payload["value"] = pickle.loads(payload.pop("packed"))
        return payload["value"]

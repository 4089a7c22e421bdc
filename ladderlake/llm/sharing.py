"""Objects that every task needs, such as a trained model or a tokenizer."""

from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Send ``value`` to the executors once; the returned function gives it there.

    A Python worker unpacks it once and keeps it between tasks, with whatever
    the value itself has worked out meanwhile.
    """
    packed = spark.sparkContext.broadcast([cloudpickle.dumps(value)])

    def unpacked() -> Any:
        box = packed.value
        if len(box) == 1:
            box.append(cloudpickle.loads(box[0]))
        return box[1]

    return unpacked

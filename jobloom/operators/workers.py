"""Per-worker caching of objects that are expensive to initialize."""

from __future__ import annotations

import gc
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_CACHE_SIZE = 1 << 14


def cache_per_worker[Tool](
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter for use inside tasks that lazily calls ``factory()`` once per Python worker.

    The factory and its closure are broadcast once. Later tasks on a worker reuse the instance and any cache it holds.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> Tool:
        if "tool" not in broadcast.value:
            # The instance from the worker's previous job may not have been garbage collected yet.
            gc.collect()
            broadcast.value["tool"] = cloudpickle.loads(broadcast.value["recipe"])()
        return broadcast.value["tool"]

    return get_or_create


class _TransientCache(dict):
    """A cache that is pickled as an empty dict."""

    def __reduce__(self) -> tuple:
        return dict, ()


def remembering[Result](function: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize a function called from Spark tasks, using a bounded cache.

    Unlike ``functools`` caches, the wrapper is pickled by value, so executors do not need this library installed.
    """
    cache = _TransientCache()

    def memoized(*args) -> Result:
        if (result := cache.get(args)) is None:
            if len(cache) >= _CACHE_SIZE:
                cache.clear()
            result = cache[args] = function(*args)
        return result

    return memoized

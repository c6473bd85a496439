"""Reuse of large column expressions within one Spark application.

Building a big expression (the record checks, the unrolled flattening) takes thousands
of calls into the JVM; the result only depends on column names and parameters, so it
is built once per SparkContext and reused by every job of the application.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

from pyspark import SparkContext
from pyspark.sql import Column

_BUILT: dict[tuple, Column] = {}


def cached(key: Hashable, build: Callable[[], Column]) -> Column:
    sc = SparkContext._active_spark_context
    k = (id(sc), key)
    col = _BUILT.get(k)
    if col is None:
        col = build()
        _BUILT[k] = col
    return col

"""Default Spark settings for these jobs. User and cluster settings always take precedence."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

WRITE_SETTINGS = {
    # The JVM does not JIT-compile methods over 8000 bytes. Whole-stage codegen exceeds that when parsing a dozen
    # raw fields, and then runs up to three times slower than per-expression codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # All rows of a hot key hash to one join partition, which is worth splitting even if it costs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_lock = threading.Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    name: str = "tablecook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with a session built by the caller."""
    return (
        SparkSession.builder.appName(name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set. Safe to use from concurrent threads."""
    with _lock:
        managed_keys = [
            key
            for key in settings
            if _ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _lock:
            for key in managed_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)

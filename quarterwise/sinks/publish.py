"""Publication of a written folder, whole or not at all.

A run writes into a folder beside its target whose name starts with ``_``, so
readers of the target's parent pass it over.  Only when it is complete is it
renamed to the target, which any reader can then open as it is.  A folder that
was there before is renamed aside first; nothing is deleted, and the storage's
own retention rules can clear what is left.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from quarterwise.sinks import storage

OVERWRITE = "overwrite"
SKIP = "skip"


def is_kept(spark: SparkSession, target: str, mode: str) -> bool:
    """True when ``mode`` leaves an existing ``target`` as it is, so that nothing need be computed."""
    if mode not in (OVERWRITE, SKIP):
        raise ValueError(f"mode must be {OVERWRITE!r} or {SKIP!r}, not {mode!r}")
    return mode == SKIP and storage.exists(spark, target)


def publish(spark: SparkSession, target: str, write: Callable[[str], None], mode: str = OVERWRITE) -> str:
    """Run ``write(folder)`` into a hidden folder and rename it to ``target``; return ``target``.

    ``mode='skip'`` leaves an existing target untouched; ``'overwrite'`` (the
    default) replaces it.
    """
    target = target.rstrip("/")
    if is_kept(spark, target, mode):
        return target
    parent, _, name = target.rpartition("/")
    run = uuid.uuid4().hex[:12]
    staged = f"{parent}/_{name}-{run}"
    write(staged)
    if storage.exists(spark, target):
        storage.rename(spark, target, f"{parent}/_{name}-before-{run}")
    storage.rename(spark, staged, target)
    return target

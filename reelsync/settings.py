"""Settings from the Spark configuration, given as ``--conf spark.reelsync.<section>.<name>``."""

from __future__ import annotations

from dataclasses import fields
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")


def load_settings(spark: SparkSession, section: str, settings_type: type[T]) -> T:
    """Load a config section into a dataclass whose fields all have defaults.

    If a field's default is numeric, the configured value is cast to the same type.
    """
    values = {}
    for field in fields(settings_type):
        raw_value = spark.conf.get(f"spark.reelsync.{section}.{field.name}", None)
        if raw_value is not None:
            is_numeric = isinstance(field.default, (int, float))
            values[field.name] = (
                type(field.default)(raw_value) if is_numeric else raw_value
            )
    return settings_type(**values)

"""Serialization helper that lets executors run the package's task functions without installing the package."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions and classes by value, so their code ships with the tasks that use them."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

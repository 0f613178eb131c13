"""Serialization support for the few NumPy functions that run inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle

Function = TypeVar("Function", bound=Callable)


def runs_in_tasks(function: Function) -> Function:
    """Register the function's module for pickling by value, so executors do not need this package installed.

    The function may call others in its own module, but nothing else in the package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function

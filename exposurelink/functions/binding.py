"""Helpers for let-bindings and inline lookup maps in column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark recomputes an expression for every element when it is used inside an array lambda.
    """
    return F.transform(F.array(value), body)[0]


def literal_map(entries: dict[str, object], value_type: str) -> Column:
    """Build a constant map with string keys and values of the given DDL type, adding only one node to the plan."""
    return F.from_json(F.lit(json.dumps(entries)), f"map<string, {value_type}>")

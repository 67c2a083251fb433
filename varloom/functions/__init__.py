"""Row-level expression builders.

Most functions here take and return Spark SQL strings, so they can be nested in one another and in
the lambdas of higher-order functions. `aliased_columns` and `derive` convert those strings to columns.
The few vectorized NumPy functions return columns directly.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` and `agg` from `name="SQL expression"` pairs."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def derive(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns from `name="SQL expression"` pairs. Each expression can reference earlier ones."""
    pending_columns = {}
    for name, sql in expressions.items():
        if not pending_columns.keys().isdisjoint(re.findall(r"\w+", sql)):
            df = df.withColumns(pending_columns)
            pending_columns = {}
        pending_columns[name] = expr(sql)
    return df.withColumns(pending_columns)


def bind(body: str, **bindings: str) -> str:
    """Return SQL for `body` with local variables, each evaluated once. A binding can reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def only_if(condition: str, value: str) -> str:
    """Return SQL that evaluates `value` only when `condition` is true, and is null otherwise."""
    return f"CASE WHEN {condition} THEN {value} END"

"""Declared schemas and their enforcement at read time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def check_schema(found: StructType, declared: StructType, source: str) -> None:
    """Fail unless every declared column exists in ``found`` with the declared type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name!r}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name!r} is {have[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, declared: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table with its declared schema, never inferring one.

    The file footers are checked against the declaration first, so a missing
    or mistyped column fails here instead of turning silently into nulls.
    """
    found = spark.read.format(fmt).load(path).schema
    check_schema(found, declared, path)
    return spark.read.format(fmt).schema(declared).load(path)

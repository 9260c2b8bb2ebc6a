"""Renaming, typing and schema conformance of layer tables.

All three are single projections, so Catalyst merges them with the scan below and the
operators after them; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.functions.typing import convert_typed


class SchemaMismatchError(ValueError):
    """A table lacks a column its declared schema requires."""


def repair_column_names(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Rename misspelt columns in place; names that are absent are ignored."""
    present = {old: new for old, new in renames.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def _require(df: DataFrame, schema: T.StructType) -> None:
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatchError(f"columns missing for schema: {missing}")


def typed_columns(df: DataFrame, schema: T.StructType) -> list[Column]:
    """One conversion expression per schema field, chosen by target type."""
    _require(df, schema)
    source = {f.name: f.dataType for f in df.schema.fields}
    return [
        convert_typed(F.col(f.name), source[f.name], f.dataType).alias(f.name, metadata=f.metadata or {})
        for f in schema.fields
    ]


def cast_to_schema(df: DataFrame, schema: T.StructType, keep: list[str] = ()) -> DataFrame:
    """Select the schema's columns by name and convert each to its declared type.

    Text follows the delivered-format rules (day-first dates, UTC minute timestamps,
    trimmed integers, half-up decimals); malformed values become NULL.  Typed columns carry
    the schema's field metadata (key flags).  Columns named in
    ``keep`` are carried along unchanged after the schema's columns.
    """
    return df.select(*typed_columns(df, schema), *[F.col(c) for c in keep])


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and order the schema's columns, cast plainly, and attach field metadata.

    Extra columns are dropped and a missing one raises.  NOT NULL is declared in the
    metadata-carrying schema but enforced by the not-null check, not here.
    """
    _require(df, schema)
    source = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if source[f.name] != f.dataType:
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name, metadata=f.metadata or {}))
    return df.select(*cols)

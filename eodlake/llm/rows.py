"""Carrying whole rows through an operator, so that none of their columns can clash with its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack(docs: DataFrame) -> Column:
    """All columns of a row as one column ``_row``."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")


def unpack(docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` out of ``_row``."""
    return [F.col("_row")[c].alias(c) for c in docs.columns]

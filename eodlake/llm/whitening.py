"""Whitening embeddings with an exact covariance from bit planes.

Entries become integers: floor(SCALE * entry) + OFFSET. The model is fitted on each distinct integer vector once, so
groups of copies weigh no more than one. In every task the entries of a batch are shifted by the least of their
dimension, and their bits are scattered: each bit plane of each dimension is packed over the rows into words. The
AND of two planes, counted and weighted by the planes' places, sums to the cross-product of two dimensions without
rounding. Shifts are added back as integers, the totals are centred as integers, and only then does numpy find
the eigenvectors. What reaches the driver is one number for each pair of dimensions.

Vectors that are null, or hold a null or non-finite entry, are left out. So are those shorter than the longest one,
which lack entries, and those with an entry so large that a double can't hold its integer. Components without
variance can't be whitened and are left out too, so equal vectors and a single one give no rows; neither does an
empty table. Repeated rows and ids each get their results; columns not carried may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.session import discarding_intermediates, materialize

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
# Doubles hold every integer below this.
LARGEST = 1 << 52


class Whitening(NamedTuple):
    """``n`` vectors with their sum (without the offset), and unit axes with their variances, largest first."""

    n: int
    total: list[int]
    axes: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float = 0.0


def whole_vectors(column: pa.Array, scale: int, width: int | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows whose vectors are complete, and their entries as integers without the offset: one array, or one a row without a width."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    entries = column.flatten().cast(pa.float64())
    values = np.floor(entries.to_numpy(zero_copy_only=False) * scale)
    with np.errstate(invalid="ignore"):
        usable = np.abs(values) < LARGEST
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    spoilt = np.concatenate([[0], np.cumsum(~usable)])
    whole = (sizes > 0) & (spoilt[ends] == spoilt[ends - sizes])
    if width is not None:
        whole &= sizes == width
        at = (ends - sizes)[whole][:, None] + np.arange(width)
        return np.flatnonzero(whole), values[at].astype(np.int64)
    return np.flatnonzero(whole), [values[b - s : b].astype(np.int64) for b, s in zip(ends[whole], sizes[whole])]


def _vector_rows(scale: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, vectors = whole_vectors(batch.column(0), scale)
        yield pa.RecordBatch.from_pydict({"vector": pa.array([v.tobytes() for v in vectors], pa.binary())})


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Exact cross-products (Python integers) of the columns of an integer array and a last column of ones."""
    least = rows.min(axis=0)
    shifted = np.column_stack([rows - least, np.ones(len(rows), np.int64)]).astype(np.uint64)
    width = shifted.shape[1]
    depth = int(shifted.max()).bit_length()
    planes = np.zeros((width, depth, -(-len(rows) // 64) * 8), np.uint8)
    for bit in range(depth):
        packed = np.packbits((shifted >> np.uint64(bit)).astype(np.uint8) & 1, axis=0)
        planes[:, bit, : len(packed)] = packed.T
    words = planes.view(np.uint64)
    found = np.zeros((width, width), object)
    for column in range(width):
        # Pairs with the columns before are known by symmetry.
        others = words[column:].reshape(-1, words.shape[2])
        for bit in range(depth):
            both = np.bitwise_count(words[column, bit] & others).sum(axis=1, dtype=np.int64).reshape(-1, depth)
            found[column, column:] += sum(both[:, other].astype(object) << (bit + other) for other in range(depth))
        found[column:, column] = found[column, column:]
    # (x + a)(y + b) = xy + a y + b x + ab, summed over the rows.
    back = np.append(least, 0).astype(object)
    total = found[-1]
    return found + np.outer(back, total) + np.outer(total, back) + len(rows) * np.outer(back, back)


def _product_rows(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cross-products of the task's vectors, one row for each pair of columns."""
    a, b = np.triu_indices(width + 1)
    found = np.zeros((width + 1, width + 1), object)
    for batch in batches:
        if batch.num_rows:
            found += cross_products(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(-1, width))
    yield pa.RecordBatch.from_pydict({"a": a, "b": b, "total": pa.array([Decimal(x) for x in found[a, b]], pa.decimal128(38, 0))})


def project(model: Whitening, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The whitened coordinates of integer rows, and their summed squared deviation n*x - total, in Python integers if need be."""
    total = np.array(model.total, object)
    widest = max(int(np.abs(rows).max(initial=0)) * model.n + int(np.abs(total).max()), 1)
    kind = np.int64 if len(total) * widest**2 < 1 << 63 else object
    apart = model.n * rows.astype(kind) - total.astype(kind)
    return (apart.astype(np.float64) / model.n) @ model.axes / np.sqrt(model.variances), (apart * apart).sum(axis=1)


def _moment_rows(model: Whitening, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cross-products of the whitened coordinates and a last column of ones."""
    width = len(model.variances) + 1
    found = np.zeros((width, width))
    for batch in batches:
        if batch.num_rows:
            rows = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(-1, len(model.total))
            white = np.column_stack([project(model, rows)[0], np.ones(len(rows))])
            found += white.T @ white
    a, b = np.indices(found.shape).reshape(2, -1)
    yield pa.RecordBatch.from_pydict({"a": a, "b": b, "total": found.ravel()})


def _square(parts: DataFrame, width: int, kind: type) -> np.ndarray:
    """The summed parts of a symmetric matrix."""
    found = np.zeros((width, width), kind)
    for row in parts.groupBy("a", "b").agg(F.sum("total").alias("total")).collect():
        found[row["a"], row["b"]] = found[row["b"], row["a"]] = int(row["total"]) if kind is object else row["total"]
    return found


@discarding_intermediates()
def fit_whitening(embeddings: DataFrame, vector: str = "embedding", scale: int = SCALE, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct integer vectors; None if there is nothing to whiten."""
    distinct = materialize(embeddings.select(vector).mapInArrow(partial(_vector_rows, scale), "vector binary").distinct(), "distinct-vectors")
    width = (distinct.agg(F.max(F.octet_length("vector"))).first()[0] or 0) // 8
    if not width:
        return None
    fitted = distinct.where(F.octet_length("vector") == 8 * width)
    sums = _square(fitted.mapInArrow(partial(_product_rows, width), "a long, b long, total decimal(38,0)"), width + 1, object)
    n, total = sums[-1, -1], sums[-1, :-1]
    covariance = ((n * sums[:-1, :-1] - np.outer(total, total)) / n**2).astype(np.float64)
    trace = float(np.trace(covariance))
    variances, axes = np.linalg.eigh(covariance)
    real = np.flatnonzero(variances > trace * width * np.finfo(float).eps)[::-1][:components]
    if not len(real):
        return None
    model = Whitening(n, total.tolist(), axes[:, real], variances[real], trace)
    moments = _square(fitted.mapInArrow(partial(_moment_rows, model), "a long, b long, total double"), len(real) + 1, float) / n
    spread = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return model._replace(identity_error=float(np.abs(spread - np.eye(len(real))).max()))


def _whitened_rows(model: Whitening, scale: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, vectors = whole_vectors(batch.column("_vector"), scale, len(model.total))
        white, deviation = project(model, vectors)
        keep = [i for i, name in enumerate(batch.schema.names) if name != "_vector"]
        yield pa.RecordBatch.from_arrays(
            [batch.column(i).take(pa.array(rows)) for i in keep]
            + [pa.FixedSizeListArray.from_arrays(white.ravel(), white.shape[1]).cast(pa.list_(pa.float64()))]
            + [pa.array([Decimal(int(x)) for x in deviation], pa.decimal128(38, 0))],
            [batch.schema.names[i] for i in keep] + ["whitened", "deviation"],
        )


def whiten(
    embeddings: DataFrame, vector: str = "embedding", carry: tuple[str, ...] = ("vec_id",), model: Whitening | None = None, scale: int = SCALE
) -> DataFrame:
    """The carried columns with ``whitened``, the coordinates along the components, and ``deviation``.

    ``deviation`` is the exact sum over the dimensions of (n * x - sum of x) squared. Without a model the rows
    themselves are fitted.
    """
    source = embeddings.select(*carry, F.col(vector).alias("_vector"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "_vector"]
    schema = ", ".join([*fields, "whitened array<double>, deviation decimal(38,0)"])
    model = model or fit_whitening(embeddings, vector, scale)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    return source.mapInArrow(partial(_whitened_rows, model, scale), schema)

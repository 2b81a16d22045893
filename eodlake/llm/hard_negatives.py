"""Mining hard negatives: for an anchor and each of its positives, the rows of other labels that score nearly as high.

Entries become integers, floor(SCALE * entry), and a score is the inner product with the anchor. All rows are laid
along a Hilbert curve within their label and written as Parquet files in blocks of BLOCK_ROWS rows. A zone map beside
them holds the least and the greatest entry of each block in every dimension. Interval arithmetic on these gives the
range of scores that a block can have for an anchor, and a block is read only if that range meets one of the
anchor's windows and can still change its result. So every block counts, but only those that matter are read.

Anchors near each other on the curve share a task, which goes through the zone map in pieces and holds one block at a
time. How much is skipped depends on the data: clustered vectors let blocks go unread, evenly spread ones hardly any.

Rows with a null label, or a null vector, or one with a null or non-finite entry take no part; neither do vectors
shorter than the longest, nor those with an entry beyond LARGEST, whose scores might not fit a long. A row without an
id can be no anchor and is no candidate. Higher scores come first, equal ones by id; rows with the anchor's own id are
not its positives. An anchor without positives gives no rows, and neither does an empty table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodlake.files import remove_own_folder
from eodlake.llm.whitening import whole_vectors
from eodlake.session import materialize, run_dir

SCALE = 256
NEAREST = 5
# Least share of the positive's score that makes a negative hard, in percent.
LEAST_PERCENT = 80
BLOCK_ROWS = 1024
LARGEST = 1 << 26
# Bits of each entry that place a vector on the curve.
CURVE_BITS = 4
# Anchors searched together, and the fewest worth a task.
ANCHORS, FEW_ANCHORS = 512, 32

_NONE = -(1 << 62)
_ROWS = "id long, label long, curve binary, vector binary"
_ZONE = "file string, block long, first_label long, last_label long, low binary, high binary"


def curve_keys(vectors: np.ndarray, scale: int = SCALE, bits: int = CURVE_BITS) -> list[bytes]:
    """Places on a Hilbert curve through the cube [-scale, scale) in every dimension, as sortable bytes.

    This is Skilling's transform (2004) between coordinates and the curve, for all vectors at once.
    """
    cells = np.clip((vectors + scale) * (1 << bits) // (2 * scale), 0, (1 << bits) - 1).T.astype(np.uint8)
    for bit in range(bits - 1, 0, -1):
        below = np.uint8((1 << bit) - 1)
        for axis in cells:
            # Where the bit is set, turn the first axis round; elsewhere swap it with this one.
            is_set = (axis >> bit & 1).astype(bool)
            swap = np.where(is_set, 0, (cells[0] ^ axis) & below).astype(np.uint8)
            cells[0] ^= np.where(is_set, below, swap)
            axis ^= swap
    cells = np.bitwise_xor.accumulate(cells, axis=0)
    turn = np.zeros(cells.shape[1], np.uint8)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(cells[-1] >> bit & 1, (1 << bit) - 1, 0).astype(np.uint8)
    cells ^= turn
    levels = np.stack([cells >> bit & 1 for bit in range(bits - 1, -1, -1)]).reshape(-1, cells.shape[1])
    return [key.tobytes() for key in np.packbits(levels, axis=0).T]


def _candidate_rows(width: int, scale: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, vectors = whole_vectors(batch.column("vector"), scale, width)
        fits = np.abs(vectors).max(axis=1, initial=0) <= LARGEST
        rows, vectors = pa.array(rows[fits]), vectors[fits]
        packed = [v.tobytes() for v in vectors.astype(np.int32)]
        columns = [batch.column("id").take(rows), batch.column("label").take(rows), pa.array(curve_keys(vectors, scale), pa.binary())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(packed, pa.binary())], ["id", "label", "curve", "vector"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(len(column), -1)


def _block_rows(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write the sorted rows of a task to one file, a row group for each block; yields the blocks' zone map."""
    store, root = fs.FileSystem.from_uri(folder)
    name, writer, held, zones = f"{uuid.uuid4().hex}.parquet", None, None, []

    def write(rows: pa.Table) -> None:
        writer.write_table(rows, row_group_size=BLOCK_ROWS)
        labels, vectors = rows["label"].to_numpy(), _matrix(rows["vector"])
        low, high = vectors.min(axis=0).tobytes(), vectors.max(axis=0).tobytes()
        zones.append((name, len(zones), int(labels.min()), int(labels.max()), low, high))

    for batch in batches:
        rows = pa.Table.from_batches([batch]).select(["id", "label", "vector"])
        held = rows if held is None else pa.concat_tables([held, rows])
        writer = writer or pq.ParquetWriter(store.open_output_stream(f"{root}/{name}"), held.schema)
        while len(held) >= BLOCK_ROWS:
            write(held.slice(0, BLOCK_ROWS))
            held = held.slice(BLOCK_ROWS)
    if held is not None and len(held):
        write(held)
    if writer:
        writer.close()
    columns = list(zip(*zones)) or [()] * 6
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
    names = [field.split()[0] for field in _ZONE.split(", ")]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact products of integer rows with integer rows; through doubles where these hold every sum."""
    if a.shape[1] * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


class Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class Blocks:
    """Reads single blocks; the file last used stays open."""

    def __init__(self, folder: str):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.name: str | None = None

    def zones(self) -> Iterator[dict[str, np.ndarray]]:
        """The zone map in pieces."""
        for batch in ds.dataset(f"{self.root}/zones", filesystem=self.store, format="parquet").to_batches(batch_size=BLOCK_ROWS):
            if batch.num_rows:
                plain = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in ("file", "block", "first_label", "last_label")}
                yield plain | {c: _matrix(batch.column(c)) for c in ("low", "high")}

    def read(self, name: str, block: int) -> Anchors:
        """The rows of a block in order of their ids."""
        if name != self.name:
            self.name, self.file = name, pq.ParquetFile(self.store.open_input_file(f"{self.root}/rows/{name}"))
        rows = self.file.read_row_group(block).sort_by("id").combine_chunks()
        return Anchors(rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"]))


def best_in_windows(
    blocks: Blocks, anchors: Anchors, owner: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the first k rows whose score for the anchor ``owner`` lies in each window [low, high].

    Only rows of the anchor's label count, or only those of others. Places without a row have a score below all.
    """
    scores, ids = np.full((len(owner), k), _NONE), np.full((len(owner), k), np.iinfo(np.int64).max)
    rising, falling = np.maximum(anchors.vectors, 0), np.minimum(anchors.vectors, 0)
    label = anchors.labels[owner]
    for zone in blocks.zones():
        most = products(rising, zone["high"]) + products(falling, zone["low"])
        least = products(rising, zone["low"]) + products(falling, zone["high"])
        for at in np.argsort(-most.max(axis=0), kind="stable"):
            first, last = zone["first_label"][at], zone["last_label"][at]
            fits = (label >= first) & (label <= last) if same_label else (label != first) | (label != last)
            fits &= (most[owner, at] >= np.maximum(low, scores[:, -1])) & (least[owner, at] <= high)
            open_windows = np.flatnonzero(fits)
            if not len(open_windows):
                continue
            rows = blocks.read(zone["file"][at], zone["block"][at])
            used, of = np.unique(owner[open_windows], return_inverse=True)
            own = products(anchors.vectors[used], rows.vectors)[of]
            lowest = np.maximum(low, scores[:, -1])[open_windows, None]
            counts = (own >= lowest) & (own <= high[open_windows, None]) & ((rows.labels == label[open_windows, None]) == same_label)
            counts &= rows.ids != anchors.ids[owner[open_windows], None]
            hit = counts.any(axis=1)
            changed = open_windows[hit]
            own = np.where(counts[hit], own[hit], _NONE)
            # Rows lie in order of id, so a stable sort leaves equal scores in it.
            top = np.argsort(-own, axis=1, kind="stable")[:, :k]
            own = np.take_along_axis(own, top, axis=1)
            new_ids = np.where(own == _NONE, np.iinfo(np.int64).max, rows.ids[top])
            own, new_ids = np.hstack([scores[changed], own]), np.hstack([ids[changed], new_ids])
            top = np.lexsort((new_ids, -own), axis=-1)[:, :k]
            scores[changed], ids[changed] = np.take_along_axis(own, top, axis=1), np.take_along_axis(new_ids, top, axis=1)
    return scores, ids


def _search_rows(folder: str, least_percent: int, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = Blocks(folder)
    for batch in batches:
        for begin in range(0, batch.num_rows, ANCHORS):
            part = batch.slice(begin, ANCHORS)
            anchors = Anchors(part.column("id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("vector")))
            every = np.arange(len(anchors.ids))
            limit = np.full(len(every), -_NONE)
            scores, positives = best_in_windows(blocks, anchors, every, -limit + 1, limit, True, k)
            owner, place = np.nonzero(scores > _NONE)
            high, positives = scores[owner, place], positives[owner, place]
            low = -(-least_percent * high // 100)
            found, negatives = best_in_windows(blocks, anchors, owner, low, high, False, k)
            window, rank = np.nonzero(found > _NONE)
            yield pa.RecordBatch.from_pydict(
                {
                    "anchor_id": anchors.ids[owner[window]],
                    "positive_id": positives[window],
                    "rank": (rank + 1).astype(np.int32),
                    "negative_id": negatives[window, rank],
                    "positive_score": high[window],
                    "negative_score": found[window, rank],
                }
            )


def mine_hard_negatives(
    rows: DataFrame,
    anchor: Column,
    row_id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    scale: int = SCALE,
    least_percent: int = LEAST_PERCENT,
    nearest: int = NEAREST,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every row where ``anchor`` holds.

    The positives are the anchor's ``nearest`` rows of its label. Each is given the first ``nearest`` rows of other
    labels that score at least ``least_percent`` of it and no more than it.
    """
    spark = rows.sparkSession
    labelled = rows.select(F.col(row_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), anchor.alias("anchor"))
    labelled = labelled.where("id is not null and label is not null")
    width, wanted = labelled.agg(F.max(F.size("vector")), F.count_if("anchor")).first()
    place = ["label", "curve", "id"]
    on_curve = lambda frame: frame.select("id", "label", "vector").mapInArrow(partial(_candidate_rows, max(width or 0, 1), scale), _ROWS)
    folder = run_dir(spark, "candidate-blocks")
    store, root = fs.FileSystem.from_uri(f"{folder}/rows")
    store.create_dir(root)
    ordered = on_curve(labelled).repartitionByRange(*place).sortWithinPartitions(*place)
    ordered.mapInArrow(partial(_block_rows, f"{folder}/rows"), _ZONE).write.parquet(f"{folder}/zones")
    tasks = max(-(-wanted // ANCHORS), min(spark.sparkContext.defaultParallelism, -(-wanted // FEW_ANCHORS)), 1)
    searched = on_curve(labelled.where("anchor")).repartitionByRange(tasks, *place).sortWithinPartitions(*place)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    found = materialize(searched.mapInArrow(partial(_search_rows, folder, least_percent, nearest), schema), "hard-negatives")
    remove_own_folder(spark, folder)
    return found

"""Removal of word passages that recur anywhere in the corpus, exactly.

The corpus is a De Bruijn graph over words: every run of WINDOW words is an edge, and a passage that occurs
twice is a path of edges that are each used twice. Writing each edge as a row would multiply the corpus, so
neighbouring edges are kept as one path:

1. Among the runs of ANCHOR words inside an edge, the one with the least hash is its anchor. Consecutive
   edges with the same anchor form a path (document, first edge, length). Equal edges always share their
   anchor, so only paths whose anchor occurs again can hold a recurring edge; a join drops the rest.
2. Joined on their anchor and content, paths that recur as a whole do not branch: all their edges recur, and
   the path stays one row.
3. Where different paths pass through one anchor, single edges have to be compared. One copy of each such path
   is taken back to its source coordinates, its edges are cut from the text and digested, and equal edges are
   counted.

The recurring edges of a document, joined by overlap, are the spans to remove. Digests of contents have 128
bits (64 for the anchor and 64 for the content of a whole path).

Windows are judged on the input. Null and empty texts have no words; a repeated row is a document of its own,
so its windows recur; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodlake.llm.words import Words, chunks, totals
from eodlake.session import materialize

WINDOW = 35
ANCHOR = 8

_PATHS = "doc_id long, text_key long, first int, size int, anchor long, content long"
_RESULT = "doc_id long, text_key long, n_words long, n_removed long, kept_sha256 string, kept binary"
_MARKS = "marks array<struct<first: int, size: int, compare: boolean>>"


def paths(words: Words, window: int = WINDOW, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First edge, number of edges and anchor hash of every path; an edge is named by its first word."""
    at, hashes = words.grams(anchor)
    # Every run of this many anchors candidates lies in one edge.
    width = window - anchor + 1
    rank = np.full(len(words.start) + 1, np.iinfo(np.uint64).max, np.uint64)
    rank[at] = hashes
    edges, _ = words.grams(window)
    least = np.arange(len(rank))
    done = 1
    while done < width:
        step = min(done, width - done)
        ahead = np.minimum(np.arange(len(rank)) + step, len(rank) - 1)
        other = least[ahead]
        least = np.where(rank[other] < rank[least], other, least)
        done += step
    chosen = least[edges]
    fresh = np.ones(len(edges), bool)
    fresh[1:] = (chosen[1:] != chosen[:-1]) | (edges[1:] != edges[:-1] + 1)
    first = np.flatnonzero(fresh)
    return edges[first], np.diff(np.append(first, len(edges))), rank[chosen[first]]


def _path_rows(window: int, anchor: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, words in chunks(batch.column("_text")):
            first, size, hashes = paths(words, window, anchor)
            text = np.searchsorted(words.first, first, "right") - 1
            rows = batch.select(["doc_id", "text_key"]).take(pa.array(at + text))
            data, start, end = words.joined()
            spans = zip(start[first].tolist(), end[first + size + window - 2].tolist())
            content = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b]) for a, b in spans), np.uint64, len(first))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_key"), pa.array((first - words.first[text]).astype(np.int32)),
                 pa.array(size.astype(np.int32)), pa.array(hashes.view(np.int64)), pa.array(content.view(np.int64))],
                ["doc_id", "text_key", "first", "size", "anchor", "content"],
            )


def _owners(lists: pa.ListArray) -> np.ndarray:
    """The row number of every element of the flattened lists; null is empty."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False))


def _marked(marks: pa.ListArray, words: Words, compare: bool) -> tuple[np.ndarray, np.ndarray]:
    """First words and sizes of the marked paths of a chunk's texts, in words of the chunk."""
    owner, inner = _owners(marks), marks.flatten()
    first, size, flag = (inner.field(n).to_numpy(zero_copy_only=False) for n in range(3))
    pick = flag.astype(bool) == compare
    return words.first[owner[pick]] + first[pick], size[pick].astype(np.int64)


def _spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All edges of the paths, in order."""
    before = totals(size)
    return np.repeat(first - before[:-1], size) + np.arange(before[-1])


def _result(words: Words, removed: np.ndarray, texts: bool) -> list[pa.Array]:
    """Words, removed words, digest and text of what each text keeps."""
    data, start, end = words.joined()
    gone = np.diff(totals(removed)[words.first])
    body = lambda a, b: data[start[a] : end[b - 1]] if b > a else b""
    kept = []
    for text, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        if gone[text]:
            turn = np.flatnonzero(np.diff(np.concatenate([[True], removed[a:b], [True]]).astype(np.int8))) + a
            kept.append(b" ".join(body(x, y) for x, y in zip(turn[::2].tolist(), turn[1::2].tolist())))
        else:
            kept.append(body(a, b))
    return [
        pa.array(words.counts.astype(np.int64)),
        pa.array(gone.astype(np.int64)),
        pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
        pa.array(kept if texts else [None] * len(kept), pa.binary()),
    ]


_OUT = ("n_words", "n_removed", "kept_sha256", "kept")


def _covered(edges: np.ndarray, window: int, n: int) -> np.ndarray:
    change = np.bincount(edges, minlength=n + 1)[: n + 1] - np.bincount(edges + window, minlength=n + 1)[: n + 1]
    return np.cumsum(change[:n]) > 0


def _settle_rows(window: int, texts: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results by the paths that recur whole, and the digested edges of the paths to compare.

    The text and its marks go along only where they are needed again.
    """
    for batch in batches:
        for at, words in chunks(batch.column("_text")):
            rows = batch.slice(at, len(words.bounds) - 1)
            marks = rows.column("marks")
            removed = _covered(_spread(*_marked(marks, words, False)), window, len(words.start))
            edges = np.sort(_spread(*_marked(marks, words, True)))
            data, start, end = words.joined()
            digests = [xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(start[edges].tolist(), end[edges + window - 1].tolist())]
            owner = np.searchsorted(words.first, edges, "right") - 1
            cuts = np.searchsorted(owner, np.arange(rows.num_rows + 1)).astype(np.int32)
            places = pa.array((edges - words.first[owner]).astype(np.int32))
            found = pa.StructArray.from_arrays([places, pa.array(digests, pa.binary())], ["at", "edge"])
            again = pa.array(np.arange(rows.num_rows), mask=np.diff(cuts) == 0)
            held = [rows.column(c).take(again) for c in ("_text", "marks")]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_key"), *_result(words, removed, texts), *held, pa.ListArray.from_arrays(pa.array(cuts), found)],
                ["doc_id", "text_key", *_OUT, "_text", "marks", "edges"],
            )


def _finish_rows(window: int, texts: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of the texts with compared edges, now that the recurring ones are known."""
    for batch in batches:
        for at, words in chunks(batch.column("_text")):
            rows = batch.slice(at, len(words.bounds) - 1)
            single = rows.column("recurring")
            edges = words.first[_owners(single)] + single.flatten().to_numpy()
            edges = np.concatenate([_spread(*_marked(rows.column("marks"), words, False)), edges])
            removed = _covered(edges, window, len(words.start))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_key"), *_result(words, removed, texts)], ["doc_id", "text_key", *_OUT]
            )


def _same_text(a: str, b: str) -> Column:
    return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.text_key") == F.col(f"{b}.text_key"))


def path_marks(keyed: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, text_key, marks): the paths of each text that recur whole, and those whose edges must be compared."""
    found = materialize(keyed.mapInArrow(partial(_path_rows, window, anchor), _PATHS), "word-paths")
    # The sides of the joins are written first, so that a join can split a passage that very many texts share.
    shared = materialize(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1").select("anchor"), "shared-anchors")
    meeting = materialize(found.join(shared, "anchor", "left_semi"), "meeting-paths")
    contents = materialize(
        meeting.groupBy("anchor", "content").agg(
            F.count(F.lit(1)).alias("uses"), F.min(F.struct("doc_id", "text_key", "first", "size")).alias("one")
        ),
        "path-contents",
    )
    whole = meeting.join(contents.where("uses > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    parting = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("ways")).where("ways > 1").select("anchor")
    parting = materialize(parting, "parting-anchors")
    compared = contents.join(parting, "anchor", "left_semi").select("one.*", F.lit(True).alias("compare"))
    marks = whole.select("doc_id", "text_key", "first", "size", F.lit(False).alias("compare")).unionByName(compared)
    return marks.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "size", "compare")).alias("marks"))


def remove_recurring(
    docs: DataFrame, text: str = "text", window: int = WINDOW, anchor: int = ANCHOR, texts: bool = True
) -> DataFrame:
    """Every document with its words, removed words, and the digest and (if wanted) UTF-8 text of what is kept.

    Columns: doc_id, text_key, n_words, n_removed, kept_sha256, kept.
    """
    if not 0 < anchor <= window:
        raise ValueError("the anchor must fit into the window")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("_text"))
    marks = path_marks(keyed, window, anchor)
    marked = keyed.alias("t").join(marks.alias("m"), _same_text("t", "m"), "left").select("t.*", "m.marks")
    settled = materialize(
        marked.mapInArrow(partial(_settle_rows, window, texts), f"{_RESULT}, _text string, {_MARKS}, edges array<struct<at: int, edge: binary>>"),
        "settled-texts",
    )
    edges = settled.where(F.size("edges") > 0).select("doc_id", "text_key", F.inline("edges"))
    recurring = edges.groupBy("edge").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1").select("edge")
    recurring = materialize(recurring, "recurring-edges")
    single = edges.join(recurring, "edge", "left_semi").groupBy("doc_id", "text_key").agg(F.collect_list("at").alias("recurring"))
    # Compared edges that do not recur leave the first result as it is.
    open_texts = settled.alias("t").join(single.alias("e"), _same_text("t", "e"), "left")
    columns = ["t.doc_id", "t.text_key", *[f"t.{c}" for c in _OUT]]
    done = open_texts.where("e.recurring is null").select(*columns)
    rest = open_texts.where("e.recurring is not null").select("t.doc_id", "t.text_key", "t._text", "t.marks", "e.recurring")
    return done.unionByName(rest.mapInArrow(partial(_finish_rows, window, texts), _RESULT))

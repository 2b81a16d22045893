"""Removal of documents that hold benchmark items, allowing for edits.

An item of n words may differ from the document in up to n // WORDS_PER_EDIT words (inserted, dropped or
changed; ASCII case is ignored). Split into one piece more than that, at least one piece must occur
unchanged, so exact piece hits find every candidate. Each candidate stretch is then verified with the
bit-parallel edit distance of Myers, with words as symbols.

Documents are read once, whole, without a shuffle. The benchmark goes to every task in blocks of bounded
size; a larger benchmark takes more passes. Items of fewer than WORDS_PER_EDIT words must occur exactly;
those of fewer than LEAST_WORDS, null and empty ones match nothing, null and empty documents hold nothing, repeated rows get equal
results, and empty tables give an empty result or leave all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodlake.llm.words import Words, chunks

WORDS_PER_EDIT = 6
# Shorter items say too little to tell a leak from chance; ``short_items`` lists them.
LEAST_WORDS = 5
# Pieces longer than this are looked up by their first words.
PIECE_WORDS = 6
# Text of the benchmark items sent to every task at once.
BLOCK_BYTES = 16 << 20

MATCHES = "item_id long, distance int, start_word long, end_word long"


class Items(NamedTuple):
    """Benchmark items prepared for search: word hashes per item, and piece hashes by piece length."""

    ids: list[int]
    words: list[list[int]]
    pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def prepare_items(ids: list[int], texts: list[str | None]) -> Items:
    """Hash the words and pieces of the items."""
    words: list[list[int]] = []
    for _, chunk in chunks(pa.array(texts, pa.string()), lower=True):
        words += [chunk.hash[a:b].tolist() for a, b in zip(chunk.first[:-1], chunk.first[1:])]
    found: dict[int, list[tuple[int, int, int]]] = {}
    for item, own in enumerate(words):
        if own:
            parts = len(own) // WORDS_PER_EDIT + 1
            cuts = [i * len(own) // parts for i in range(parts + 1)]
            size = min(PIECE_WORDS, len(own) // parts)
            found.setdefault(size, []).extend((item, at, at + size) for at in cuts[:-1])
    pieces = {}
    for size, rows in found.items():
        flat = np.array([own for item, a, b in rows for own in words[item][a:b]], np.uint64)
        keys = Words.gram_hash(flat.reshape(-1, size))
        order = np.argsort(keys, kind="stable")
        pieces[size] = (keys[order], np.array([r[0] for r in rows])[order], np.array([r[1] for r in rows])[order])
    return Items(list(ids), words, pieces)


def closest(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """The least edit distance of the pattern to any stretch of the text, and where that stretch ends."""
    places: dict[int, int] = {}
    for i, symbol in enumerate(pattern):
        places[symbol] = places.get(symbol, 0) | 1 << i
    size = len(pattern)
    mask, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score = mask, 0, size
    best, best_end = size, 0
    for at, symbol in enumerate(text):
        equal = places.get(symbol, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | (~(horizontal | plus) & mask)
        down = plus & horizontal
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & mask, down << 1 & mask
        plus = down | (~(vertical | up) & mask)
        minus = up & vertical
        if score < best:
            best, best_end = score, at + 1
    return best, best_end


def _candidates(words: Words, items: Items) -> dict[tuple[int, int], list[int]]:
    """Where, in words of the text, each (text, item) with a piece hit would start."""
    starts: dict[tuple[int, int], set[int]] = {}
    for size, (keys, item_of, offset) in items.pieces.items():
        at, grams = words.grams(size)
        low = np.searchsorted(keys, grams)
        hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == grams)
        if not len(hit):
            continue
        high = np.searchsorted(keys, grams[hit], "right")
        text = np.searchsorted(words.first, at[hit], "right") - 1
        for t, word, a, b in zip(text.tolist(), at[hit].tolist(), low[hit].tolist(), high.tolist()):
            for entry in range(a, b):
                starts.setdefault((t, int(item_of[entry])), set()).add(word - int(words.first[t]) - int(offset[entry]))
    return {key: sorted(found) for key, found in starts.items()}


def find_items(words: Words, items: Items) -> list[tuple[int, int, int, int, int]]:
    """(text, item, distance, start word, end word) of the closest occurrence of each item a text holds."""
    found = []
    for (text, item), starts in _candidates(words, items).items():
        pattern = items.words[item]
        size, budget = len(pattern), len(pattern) // WORDS_PER_EDIT
        own = words.hash[words.first[text] : words.first[text + 1]]
        best = (budget + 1, 0)
        at = 0
        while at < len(starts):
            # Stretches that overlap are searched as one.
            begin, end = starts[at] - budget, starts[at] + size + budget
            while at < len(starts) and starts[at] - budget <= end:
                end = starts[at] + size + budget
                at += 1
            begin = max(0, begin)
            distance, stop = closest(pattern, own[begin : max(begin, end)].tolist())
            if distance < best[0]:
                best = (distance, begin + stop)
        if best[0] <= budget:
            found.append((text, item, best[0], max(0, best[1] - size), best[1]))
    return found


def _enough_words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) >= LEAST_WORDS


def short_items(items: DataFrame) -> DataFrame:
    """The benchmark items with too few words to be searched for, null texts included."""
    return items.where(~_enough_words())


def _item_blocks(items: DataFrame) -> Iterator[Broadcast]:
    """The prepared benchmark in blocks whose text stays near BLOCK_BYTES."""
    rows = items.select(F.col("item_id").cast("long"), "text").where(_enough_words())
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(total / BLOCK_BYTES)
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        yield items.sparkSession.sparkContext.broadcast(tuple(prepare_items(part["item_id"].tolist(), part["text"].tolist())))


def _match_rows(block: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(*block.value)
        for batch in batches:
            found = []
            for at, words in chunks(batch.column("_text"), lower=True):
                found += [(at + text, items.ids[item], *rest) for text, item, *rest in find_items(words, items)]
            keep = [name for name in batch.schema.names if name != "_text"]
            rows = batch.select(keep).take(pa.array([f[0] for f in found], pa.int64()))
            columns = [pa.array([f[n] for f in found], kind) for n, kind in zip(range(1, 5), (pa.int64(), pa.int32(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                rows.columns + columns,
                keep + ["item_id", "distance", "start_word", "end_word"],
            )

    return run


def _clean_rows(block: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(*block.value)
        for batch in batches:
            clean = np.ones(batch.num_rows, bool)
            for at, words in chunks(batch.column("text"), lower=True):
                clean[[at + found[0] for found in find_items(words, items)]] = False
            yield batch.filter(pa.array(clean))

    return run


def benchmark_matches(docs: DataFrame, items: DataFrame, text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row for each document and benchmark item it holds, with the distance and place."""
    source = docs.select(*carry, F.col(text).alias("_text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "_text"]
    schema = ", ".join([*fields, MATCHES])
    found = docs.sparkSession.createDataFrame([], schema)
    for n, block in enumerate(_item_blocks(items)):
        part = source.mapInArrow(_match_rows(block), schema)
        found = found.unionByName(part) if n else part
    return found


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    for block in _item_blocks(items):
        docs = docs.mapInArrow(_clean_rows(block), docs.schema)
    return docs

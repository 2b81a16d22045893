"""SimHash near-duplicates through an inverted index on the bytes of the fingerprint.

A fingerprint has a bit set where more than half of the document's shingle hashes have it. Two
fingerprints that differ in at most MAX_DISTANCE bits differ in at most as many of their 8 bytes, so
they agree in at least MIN_MATCHES positions. The index lists each distinct fingerprint under sets of
three positions with their bytes, chosen so that any MIN_MATCHES equal positions hold one of the sets
whole: two near fingerprints always meet. There the equal bytes of a pair are tallied, and a pair with
enough of them is verified by its differing bits.

Equal fingerprints are one entry, so exact copies never meet in the index. A crowded entry is searched
outward from one fingerprint at a time against those not yet reached, which yields a spanning forest
and not all pairs. Links then join into components.

A text without words has fingerprint zero and links like any other; null counts as empty; repeated rows
get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodlake.functions.joins import broadcast_if_bounded
from eodlake.llm.components import connected_components
from eodlake.llm.rows import pack, unpack
from eodlake.llm.words import Words, chunks, totals
from eodlake.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MIN_MATCHES = 8 - MAX_DISTANCE
HASH_SEED = 42
# Entries up to this size are compared pair by pair.
SMALL_ENTRY = 16
# Entries beyond this size are dealt out by one more byte, and the number of them sent to every task at most.
CROWDED_ENTRY, CROWDED_MAX = 4096, 1_000_000


def index_positions() -> list[tuple[int, int, int]]:
    """Sets of three byte positions such that any four positions contain one of them.

    The positions fall into three classes in a ring; a set lies in one class, or has two positions in
    one class and one in the next.
    """
    chosen = []
    for triple in combinations(range(8), 3):
        held = [sum(p % 3 == c for p in triple) for c in range(3)]
        if 3 in held or any(held[c] == 2 and held[(c + 1) % 3] == 1 for c in range(3)):
            chosen.append(triple)
    return chosen


def fingerprints(words: Words, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of every text of a chunk, as uint64."""
    data, start, end = words.joined()
    counts = words.counts
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    firsts = totals(shingles)
    text = np.repeat(np.arange(len(counts)), shingles)
    at = words.first[:-1][text] + np.arange(firsts[-1]) - firsts[:-1][text]
    last = np.minimum(at + shingle, words.first[1:][text]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(data[a:b], HASH_SEED) for a, b in zip(start[at].tolist(), end[last].tolist())), np.uint64, len(at)
    )
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(shingles)
    if len(full):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, firsts[:-1][full], axis=0, dtype=np.int64)
        out[full] = np.packbits(2 * ones > shingles[full, None], axis=1).view(">u8")[:, 0].astype(np.uint64)
    return out


def _fingerprint_rows(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprints(w, shingle) for _, w in chunks(batch.column("_text"), lower=True)]
            prints = np.concatenate(found) if found else np.zeros(0, np.uint64)
            keep = [i for i, name in enumerate(batch.schema.names) if name != "_text"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in keep] + [pa.array(prints.view(np.int64))],
                [batch.schema.names[i] for i in keep] + ["fingerprint"],
            )

    return run


def fingerprint_documents(
    docs: DataFrame, text: str = "text", carry: Sequence[str] = ("doc_id",), shingle: int = SHINGLE_WORDS
) -> DataFrame:
    """The carried columns with the fingerprint as a signed 64-bit number."""
    source = docs.select(*carry, F.col(text).alias("_text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "_text"]
    return source.mapInArrow(_fingerprint_rows(shingle), ", ".join([*fields, "fingerprint long"]))


def _entry_keys(fingerprint: Column) -> Column:
    """The index entries of a fingerprint: the bytes at three positions, tagged with which positions."""
    keys = []
    for n, triple in enumerate(index_positions()):
        key = F.lit(n)
        for position in triple:
            key = F.shiftleft(key.cast("long"), 8).bitwiseOR(F.shiftrightunsigned(fingerprint, 8 * position).bitwiseAND(255))
        keys.append(key)
    return F.array(*keys)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def near(a: np.ndarray, b: np.ndarray, max_distance: int = MAX_DISTANCE) -> np.ndarray:
    """Whether each pair agrees in enough byte positions and then in enough bits."""
    differing = a ^ b
    tally = np.zeros(len(differing), np.int64)
    for position in range(8):
        tally += (differing >> np.uint64(8 * position)) & np.uint64(255) == 0
    enough = tally >= 8 - max_distance
    enough[enough] = np.bitwise_count(differing[enough]) <= max_distance
    return enough


def spread(prints: np.ndarray, max_distance: int = MAX_DISTANCE) -> list[tuple[np.ndarray, np.ndarray]]:
    """A spanning forest of the near pairs of one entry."""
    links, waiting = [], prints
    while len(waiting):
        queue, waiting = [waiting[:1]], waiting[1:]
        while queue and len(waiting):
            for fingerprint in queue.pop():
                reached = _distance(waiting, fingerprint) <= max_distance
                if reached.any():
                    new = waiting[reached]
                    links.append((np.full(len(new), fingerprint), new))
                    queue.append(new)
                    waiting = waiting[~reached]
                if not len(waiting):
                    break
    return links


def link_entries(keys: np.ndarray, prints: np.ndarray, max_distance: int = MAX_DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near fingerprints under the same key; keys are sorted."""
    cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    sizes = np.diff(cuts)
    a, b = [], []
    crowded = np.repeat(sizes > SMALL_ENTRY, sizes)
    for step in range(1, min(SMALL_ENTRY, int(sizes.max(initial=0)))):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & ~crowded[step:])
        at = at[near(prints[at], prints[at + step], max_distance)]
        a.append(prints[at])
        b.append(prints[at + step])
    for entry in np.flatnonzero(sizes > SMALL_ENTRY):
        for x, y in spread(prints[cuts[entry] : cuts[entry + 1]], max_distance):
            a.append(x)
            b.append(y)
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *a]), np.concatenate([empty, *b])


def _link_rows(max_distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(until: int) -> pa.RecordBatch:
            a, b = link_entries(keys[:until], prints[:until], max_distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
            # The last entry may go on in the next batch.
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if done:
                yield links(done)
                keys, prints = keys[done:], prints[done:]
        yield links(len(keys))

    return run


def _split_crowded(entries: DataFrame) -> DataFrame:
    """The entries with crowded ones split by the byte at each further position.

    Near fingerprints agree in at least one position more than the three of their entry, so they meet again.
    """
    crowded = materialize(entries.groupBy("key").count().where(F.col("count") > CROWDED_ENTRY).select("key"), "crowded-entries")
    if crowded.isEmpty():
        return entries
    further = F.array(*[F.array(*[F.lit(p) for p in range(8) if p not in triple]) for triple in index_positions()])
    byte = lambda p: F.call_function("shiftrightunsigned", F.col("fingerprint"), 8 * p).bitwiseAND(255)
    finer = F.transform(F.get(further, F.shiftrightunsigned("key", 24).cast("int")), lambda p: F.xxhash64("key", p, byte(p)))
    crowded = broadcast_if_bounded(crowded, CROWDED_MAX)
    split = entries.join(crowded, "key").select(F.explode(finer).alias("key"), "fingerprint")
    return entries.join(crowded, "key", "left_anti").unionByName(split)


def fingerprint_components(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(node, component) of every fingerprint that has a near one, for a table of distinct fingerprints."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the byte index finds distances up to {MAX_DISTANCE}")
    entries = _split_crowded(prints.select(F.explode(_entry_keys(F.col("fingerprint"))).alias("key"), "fingerprint"))
    entries = entries.repartition("key").sortWithinPartitions("key")
    return connected_components(entries.mapInArrow(_link_rows(max_distance), "a long, b long"))


def near_duplicates(
    docs: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """(doc_id, text_key, fingerprint, component_id): the smallest doc_id that chains of near fingerprints reach."""
    keyed = docs.select("doc_id", F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    printed = materialize(fingerprint_documents(keyed, "text", ("doc_id", "text_key"), shingle), "fingerprints")
    prints = materialize(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    linked = fingerprint_components(prints.select("fingerprint"), max_distance)
    grouped = prints.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("_print"), "least", F.coalesce("component", "fingerprint").alias("_group")
    )
    lowest = grouped.groupBy("_group").agg(F.min("least").alias("component_id"))
    named = grouped.join(lowest, "_group").select("_print", "component_id")
    return printed.join(named, F.col("fingerprint") == F.col("_print")).select(
        "doc_id", "text_key", "fingerprint", "component_id"
    )


def keep_one_each(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each component the one with the smallest id stays.

    Repeated rows (same id and text) leave one. Rows without an id are kept, once per text.
    """
    row = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), F.col("text_key").alias("_text_key")]
    kept = near_duplicates(docs).where("doc_id is null or doc_id = component_id").select(*row, "doc_id")
    # An id that comes with several texts keeps one of them.
    kept = kept.groupBy("_id", F.when(F.col("doc_id").isNull(), F.col("_text_key")).alias("_own")).agg(
        F.min("_text_key").alias("_text_key")
    )
    keyed = docs.select(pack(docs), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), F.xxhash64("text").alias("_text_key"))
    found = keyed.join(kept.drop("_own"), ["_id", "_text_key"], "left_semi")
    return found.dropDuplicates(["_id", "_text_key"]).select(*unpack(docs))

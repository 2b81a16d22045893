"""Line-first cleaning of web text.

Each line is judged on its own: navigation (menus joined by bars), symbol litter, shouting,
stuttered words, boilerplate phrases, and short fragments without closing punctuation fail. Failed lines are removed,
and a document is rejected when it is too short, repeats itself, or loses too many of its words.

Every document is judged by itself in one pass over the table: no shuffle, and memory follows the
longest text. Null and empty texts have no words, so they are rejected; repeated rows get equal
verdicts; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.llm.rows import pack
from eodlake.llm.words import Words, chunks, mix, totals

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MIN_KEPT_SHARE = 0.5

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
_LITTER = re.compile(r"[#*$%&|<>{}\\~^=]")
_BOILERPLATE = re.compile(
    r"all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|uses cookies|accept cookies"
    r"|enable javascript|lorem ipsum|click here|subscribe to our|skip to (?:main )?content|powered by|sign in to",
    re.IGNORECASE,
)
_CLOSED = tuple(".!?…:;\"'”’»)]。！？")

VERDICT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_lines long, n_failed_lines long, clean_text string"
)


def line_fails(line: str) -> bool:
    """Whether one line with at least one word is navigation, litter, shouting, stutter, boilerplate or a fragment."""
    tokens = line.split()
    words = len(tokens)
    if 4 * len(_LITTER.findall(line)) > words:
        return True
    if words >= 4 and line.upper() == line and line.lower() != line:
        return True
    if words <= 12 and _BOILERPLATE.search(line):
        return True
    if words >= 6 and 3 * sum(a == b for a, b in zip(tokens, tokens[1:])) > words:
        return True
    return words < 3 and not line.rstrip().endswith(_CLOSED)


def clean_lines(text: str) -> tuple[str, int, int, int]:
    """The text without its failed lines, the words left, the lines with words, and how many failed."""
    kept, words, lines, failed = [], 0, 0, 0
    for line in text.split("\n"):
        if not line.strip(" \t\v\f\r"):
            kept.append(line)
            continue
        lines += 1
        if line_fails(line):
            failed += 1
        else:
            kept.append(line)
            words += len(line.encode().split())
    return ("\n".join(kept) if failed else text), words, lines, failed


def _covered(at: np.ndarray, width: int, size: int) -> np.ndarray:
    """Whether each of size positions lies in one of the windows starting at ``at``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + width, -1)
    return np.cumsum(change[:-1]) > 0


def _recurring(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it occurs again anywhere, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    before[order[1:][same]] = True
    return again, before


def strong_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte spans for which no unequal spans with equal hashes are known."""
    whole, digest = data.tobytes(), xxhash.xxh3_64_intdigest
    return np.fromiter((digest(whole[a:b]) for a, b in zip(start.tolist(), end.tolist())), np.uint64, len(start))


def line_measures(words: Words) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text."""
    data, bounds = words.data, words.bounds
    by_text = lambda flags: np.diff(totals(flags)[bounds])
    own = mix(np.arange(len(bounds), dtype=np.uint64) + np.uint64(1))

    cuts = np.union1d(np.flatnonzero(data == 10), bounds)
    line_start = np.union1d(np.flatnonzero(data == 10) + 1, bounds[:-1])
    line_start = line_start[line_start < len(data)]
    line_end = cuts[np.searchsorted(cuts, line_start)]
    # A text that begins right after another's last byte must not end at its own start.
    stuck = (line_end == line_start) & (data[line_start] != 10)
    line_end[stuck] = cuts[np.minimum(np.searchsorted(cuts, line_start[stuck], "right"), len(cuts) - 1)]
    inked = np.diff(np.stack([totals(words.ink)[line_start], totals(words.ink)[line_end]]), axis=0)[0] > 0
    line_start, line_end = line_start[inked], line_end[inked]
    line_text = np.searchsorted(bounds, line_start, "right") - 1
    keys = words.span_hash(line_start, line_end) ^ own[line_text]
    again, _ = _recurring(keys)
    # Unequal lines can be written to share that hash, so those that seem to recur are hashed anew.
    keys[again] = strong_hash(data, line_start[again], line_end[again]) ^ own[line_text[again]]
    before = np.zeros(len(keys), bool)
    before[again] = _recurring(keys[again])[1]

    at, grams = words.grams(REPEAT_WINDOW)
    text = own[words.text_of[at]]
    again, _ = _recurring(grams ^ text)
    at, text = at[again], text[again]
    used = np.flatnonzero(_covered(at, REPEAT_WINDOW, len(words.start)))
    exact = np.zeros(len(words.start), np.uint64)
    exact[used] = strong_hash(data, words.start[used], words.end[used])
    again, _ = _recurring(words.gram_hash(exact[at[:, None] + np.arange(REPEAT_WINDOW)]) ^ text)
    repeated = _covered(at[again], REPEAT_WINDOW, len(words.start))
    return {
        "n_words": words.counts,
        "word_chars": by_text(words.ink & ((data & 0xC0) != 0x80)),
        "n_symbols": by_text(_SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_text[before], minlength=len(bounds) - 1),
        "n_repeat_words": np.diff(totals(repeated)[words.first]),
    }


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, words in chunks(batch.column("_text")):
            rows = batch.slice(at, len(words.bounds) - 1)
            found = line_measures(words)
            failed = (found["n_words"] < MIN_WORDS) | (
                100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"]
            )
            cleaned = [clean_lines(x or "") for x in rows.column("_text").to_pylist()]
            left = np.array([x[1] for x in cleaned], np.int64)
            columns = [pa.array(v.astype(np.int64)) for v in found.values()]
            columns += [pa.array(failed), pa.array(~failed & (left >= MIN_KEPT_SHARE * found["n_words"]))]
            columns += [pa.array([x[2] for x in cleaned], pa.int64()), pa.array([x[3] for x in cleaned], pa.int64())]
            columns += [pa.array([x[0] for x in cleaned], pa.string())]
            keep = [i for i, name in enumerate(rows.schema.names) if name != "_text"]
            names = [rows.schema.names[i] for i in keep] + list(found) + [
                "base_failed", "kept", "n_lines", "n_failed_lines", "clean_text"
            ]
            yield pa.RecordBatch.from_arrays([rows.column(i) for i in keep] + columns, names)


def judge_documents(docs: DataFrame, text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The carried columns of every document with its measures, verdict and cleaned text."""
    source = docs.select(*carry, F.col(text).alias("_text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "_text"]
    return source.mapInArrow(_judge, ", ".join(fields + [VERDICT]))


def keep_clean(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failed lines, in the columns of ``docs``."""
    # The row travels as one column, so its names cannot clash with the measures.
    whole = docs.select(pack(docs), "text")
    kept = judge_documents(whole, carry=("_row",)).where("kept")
    changed = {"text": F.col("clean_text"), "n_chars": F.char_length("clean_text")}
    return kept.select(
        *[(changed[f.name].cast(f.dataType) if f.name in changed else F.col("_row")[f.name]).alias(f.name) for f in docs.schema]
    )

"""Scoring documents with a small gated recurrent language model.

The output softmax is factored by class: P(word | before) = P(class | before) * P(word | class, before). The most
frequent words and the end of a text are classes of their own; all other words are grouped by how they end. The
network reads an embedding of each word and predicts both the class and the word within it from everything before.
The LEARNED_WORDS most frequent words have a slot each in these tables. The rare words of a class share its last
slot, whose probability is dealt out by the word counts of all training texts, with half a count for words never seen.

* Counts cover every training text. The most frequent words go to every task; the others, whose number grows with
  the corpus, are joined by word.
* The network is trained on every training text. The texts are split into one part per round; in a round, every
  task trains a replica on its own texts of the part by truncated backpropagation, and the replicas are averaged.
* Texts are scored whole: they are laid end to end in parallel lanes that are worked through in windows, and the
  state is carried from window to window and cleared where a text begins.

Null and empty texts consist of the end only; repeated rows get equal scores; without training texts every text
scores as unseen words; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.llm.words import Words, chunks, totals
from eodlake.session import materialize

# Classes of one word each, and of the words with some endings.
OWN_CLASSES, ENDING_CLASSES = 48, 160
CLASSES = OWN_CLASSES + ENDING_CLASSES
# Endings told apart; a class takes those of about equally many words.
ENDINGS = 256
HIDDEN = 32
HEAD_WORDS = 1 << 18
LEARNED_WORDS = 1 << 15
ROUNDS = 2
LANES = 256
TRAIN_WINDOW, WINDOW = 32, 64
# Lanes in a training step: few at first, then one more for every so many tokens learned from.
FIRST_LANES, TOKENS_A_LANE = 8, 1 << 11
RATE = 0.01
WORD_RATE = 0.1
CHUNK = 1 << 21
# Word probabilities held at once, and weights in a row of a trained replica.
CELLS = 1 << 19
# Tokens whose classes are predicted at once.
PIECE = 1 << 10
# Groups that are worth adding up together.
MANY_GROUPS = 64
# The least probability of a class or of a word in it.
LEAST = np.float32(1e-30)
BLOCK = 1 << 14

# The hash that stands for the end of a text.
END = np.uint64(0x656E64)
_ONES = np.ones(LEARNED_WORDS + CLASSES, np.float32)
_CLOSING = np.isin(np.arange(256), np.frombuffer(b".,;:!?", np.uint8))
# Three gates: how much of the state stays, how much of it the new one reads, and the new one.
_SHAPES = {
    "class": (3, CLASSES, HIDDEN),
    "enter": (3, HIDDEN, HIDDEN),
    "state": (3, HIDDEN, HIDDEN),
    "out": (HIDDEN + 1, CLASSES),
}


class Vocabulary(NamedTuple):
    """The most frequent words with their counts and slots, sorted by hash, and the slots of each class.

    ``first[c]:first[c + 1]`` are the slots of class c, the last one for its rare words; ``rare_log`` is how often
    those occur. ``class_of`` is the class of each ending.
    """

    words: np.ndarray
    counts: np.ndarray
    slots: np.ndarray
    first: np.ndarray
    rare_log: np.ndarray
    class_of: np.ndarray

    @property
    def classes(self) -> np.ndarray:
        """The class of every slot."""
        return np.repeat(np.arange(CLASSES), np.diff(self.first))


def endings(words: Words) -> np.ndarray:
    """The ending of each word: a hash of its last letters and whether punctuation follows them."""
    last = words.end - 1
    closed = _CLOSING[words.data[last]] & (last > words.start)
    last = last - closed
    pair = words.data[last].astype(np.uint32) * np.uint32(257) + words.data[np.maximum(last - 1, words.start)]
    spread = (pair * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return np.where(closed, spread % (ENDINGS // 4), ENDINGS // 4 + spread % (3 * ENDINGS // 4)).astype(np.int64)


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, words in chunks(batch.column("text"), lower=True, size=CHUNK):
            found, first, counts = np.unique(words.hash, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict(
                {
                    "word": np.append(found, END).view(np.int64),
                    "ending": np.append(endings(words)[first], 0),
                    "n": np.append(counts, len(words.bounds) - 1),
                }
            )


# Network


def start_weights(class_share: np.ndarray, slot_counts: np.ndarray) -> dict[str, np.ndarray]:
    """Small random weights, and output biases at the frequencies of the classes and of the words in them."""
    source = np.random.default_rng(7)
    weights = {k: (source.standard_normal(s) * 0.1).astype(np.float32) for k, s in _SHAPES.items()}
    weights["out"] *= 0.1
    # The last row and the last column are biases.
    weights["out"][-1] = np.log(class_share)
    weights["embed"] = np.zeros((len(slot_counts), HIDDEN), np.float32)
    weights["within"] = np.zeros((len(slot_counts), HIDDEN + 1), np.float32)
    weights["within"][:, -1] = np.log(slot_counts)
    return weights


def word_inputs(weights: dict, classes: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """What the gates read of each word: (gates, words, HIDDEN)."""
    return weights["class"][:, classes[slots]] + weights["embed"][slots] @ weights["enter"]


class Steps(NamedTuple):
    """What the way back through a window needs of each step: (steps, lanes, HIDDEN), the gates two of these."""

    old: np.ndarray
    gates: np.ndarray
    inner: np.ndarray
    new: np.ndarray


def forward(weights: dict, given: np.ndarray, fresh: np.ndarray, state: np.ndarray, keep: Steps | None = None) -> np.ndarray:
    """States after each step of a window (steps, lanes); ``fresh`` clears the state. ``keep`` is filled if given."""
    states = np.empty(given.shape[1:], np.float32)
    live, begins = (~fresh).astype(np.float32)[..., None], fresh.any(axis=1)
    for t in range(len(states)):
        if begins[t]:
            state = state * live[t]
        mixed = state @ weights["state"]
        gates = np.add(mixed[:2], given[:2, t], out=keep and keep.gates[:, t])
        # The logistic function.
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        new = np.multiply(gates[1], mixed[2], out=keep and keep.new[t])
        new += given[2, t]
        np.tanh(new, out=new)
        if keep:
            keep.old[t], keep.inner[t] = state, mixed[2]
        state = np.subtract(state, new, out=states[t])
        state *= gates[0]
        state += new
    return states


def _softmax(inputs: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numerators and their sums."""
    ones = _ONES[: table.shape[1]]
    chances = inputs @ table
    np.exp(chances, out=chances)
    total = chances @ ones
    if not 1e-20 < total.min() <= total.max() < 1e30:
        chances = inputs @ table
        chances = np.exp(chances - chances.max(axis=1, keepdims=True))
        total = chances @ ones
    return chances, total


def _with_bias(states: np.ndarray) -> np.ndarray:
    flat = np.ones((states.size // HIDDEN, HIDDEN + 1), np.float32)
    flat[:, :-1] = states.reshape(-1, HIDDEN)
    return flat


def _by_class(first: np.ndarray, slots: np.ndarray) -> Iterator[tuple[slice, int, int]]:
    """For ascending slots: where those of each class that has several slots lie, in pieces of bounded size, and its slots."""
    cuts = np.searchsorted(slots, first)
    for c in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(first) > 1)).tolist():
        a, b = int(first[c]), int(first[c + 1])
        size = max(1, CELLS // (b - a))
        for at in range(int(cuts[c]), int(cuts[c + 1]), size):
            yield slice(at, min(at + size, int(cuts[c + 1]))), a, b


def log_probability(weights: dict, first: np.ndarray, classes: np.ndarray, states: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-probability of each target slot: that of its class and that of the slot within the class."""
    order = np.argsort(target)
    slots, inputs = target[order], _with_bias(states.take(order, axis=0))
    own_class, chance, within = classes[slots], np.empty(len(slots), np.float32), np.ones(len(slots), np.float32)
    for at in range(0, len(slots), PIECE):
        chances, total = _softmax(inputs[at : at + PIECE], weights["out"])
        chance[at : at + PIECE] = chances[np.arange(len(total)), own_class[at : at + PIECE]] / total
    for own, a, b in _by_class(first, slots):
        chances, total = _softmax(inputs[own], weights["within"][a:b].T)
        within[own] = chances[np.arange(len(total)), slots[own] - a] / total
    found = np.empty(len(slots), np.float32)
    found[order] = np.log(np.maximum(chance, LEAST)) + np.log(np.maximum(within, LEAST))
    return found


def _learn_rows(table: np.ndarray, squares: np.ndarray, rows: slice | np.ndarray, gradient: np.ndarray) -> None:
    """A step for some rows of a word table, shorter the more a row has moved."""
    moved = squares[rows] + np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
    squares[rows] = moved
    gradient *= (WORD_RATE / np.sqrt(moved))[:, None]
    table[rows] -= gradient


def _learn_within(weights: dict, squares: dict, first: np.ndarray, inputs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Learn the words within their classes; returns the gradient of the summed loss by the states."""
    table, found = weights["within"], np.zeros((len(target), HIDDEN), np.float32)
    several = np.repeat(np.diff(first) > 1, np.diff(first))
    order = np.argsort(target)
    order = order[several[target[order]]]
    slots, inputs = target[order], inputs.take(order, axis=0)
    # The error is the chance of each word, less one for the word that came. The latter part takes no product.
    starts = np.flatnonzero(np.diff(slots, prepend=-1))
    gradient = np.zeros_like(table)
    gradient[slots[starts]] = -group_sums(inputs, starts)
    above = -table.take(slots, axis=0)
    for own, a, b in _by_class(first, slots):
        rows, read = table[a:b], inputs[own]
        chances, total = _softmax(read, rows.T)
        # Dividing the narrow factors of the products is less work than dividing the chances.
        share = (1 / total)[:, None]
        above[own] += (chances @ rows) * share
        gradient[a:b] += chances.T @ (read * share)
    _learn_rows(table, squares["within"], slice(None), gradient)
    found[order] = above[:, :-1]
    return found


def group_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the rows from each start to the next: row by row while many groups have more, then group by group."""
    sizes = np.diff(starts, append=len(values))
    found, taken = values.take(starts, axis=0), 1
    longer = np.flatnonzero(sizes > 1)
    while len(longer) > MANY_GROUPS:
        found[longer] += values.take(starts[longer] + taken, axis=0)
        taken += 1
        longer = longer[sizes[longer] > taken]
    ones = np.ones(sizes.max(initial=0), np.float32)
    for group, a, b in zip(longer.tolist(), (starts + taken)[longer].tolist(), (starts + sizes)[longer].tolist()):
        found[group] += ones[: b - a] @ values[a:b]
    return found


def gradients(
    weights: dict, squares: dict, first: np.ndarray, classes: np.ndarray, before: np.ndarray, target: np.ndarray, fresh: np.ndarray, valid: np.ndarray, state: np.ndarray
) -> tuple[dict, np.ndarray]:
    """Gradients of the mean loss of one window, truncated at its start, and the state after it; word tables learn at once."""
    order = np.argsort(before, axis=None)
    read = before.ravel()[order]
    starts = np.flatnonzero(np.diff(read, prepend=-1))
    rows, place = read[starts], np.empty(before.size, np.int64)
    place[order] = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(read)))
    kept = Steps(*(np.empty((*size, *before.shape, HIDDEN), np.float32) for size in ((), (2,), (), ())))
    states = forward(weights, word_inputs(weights, classes, rows).take(place.reshape(before.shape), axis=1), fresh, state, kept)
    flat, wanted, there = _with_bias(states), target.ravel(), valid.ravel()
    seen = np.float32(max(1, there.sum()))
    found = {"out": np.zeros_like(weights["out"])}
    above = np.empty((len(flat), HIDDEN), np.float32)
    for at in range(0, len(flat), PIECE):
        own = slice(at, at + PIECE)
        error, total = _softmax(flat[own], weights["out"])
        error[np.arange(len(total)), classes[wanted[own]]] -= total
        share = (there[own] / (seen * total))[:, None]
        found["out"] += (error.T @ (flat[own] * share)).T
        np.multiply(error @ weights["out"][:-1].T, share, out=above[own])
    above[there] += _learn_within(weights, squares, first, flat[there], wanted[there]) / seen
    above = above.reshape(states.shape)
    # How the parts of a step change with the state after it.
    stay, read_old = kept.gates
    by_new = (1 - stay) * (1 - kept.new * kept.new)
    by_stay = (kept.old - kept.new) * stay * (1 - stay)
    by_read = kept.inner * read_old * (1 - read_old)
    # Gradients by what the new state, the two gates and the new state's view of the old one are made from, side by side.
    moves = np.empty((*before.shape, 4, HIDDEN), np.float32)
    wide = moves.reshape(*before.shape, 4 * HIDDEN)
    back, down, ends = np.zeros_like(state), weights["state"].transpose(0, 2, 1).reshape(3 * HIDDEN, HIDDEN), fresh.any(axis=1)
    for t in range(len(before) - 1, -1, -1):
        back += above[t]
        d_new, d_stay, d_read, d_inner = moves[t].swapaxes(0, 1)
        np.multiply(back, by_stay[t], out=d_stay)
        np.multiply(back, by_new[t], out=d_new)
        np.multiply(d_new, by_read[t], out=d_read)
        np.multiply(d_new, read_old[t], out=d_inner)
        back *= stay[t]
        back += wide[t, :, HIDDEN:] @ down
        if ends[t]:
            back *= ~fresh[t][:, None]
    wide = wide.reshape(-1, 4 * HIDDEN)
    by_gate = lambda x: x.reshape(-1, 3, HIDDEN).swapaxes(0, 1)
    found["state"] = by_gate(kept.old.reshape(-1, HIDDEN).T @ wide[:, HIDDEN:])
    # Summed by word first. Slots are numbered class by class, so the words of a class lie together.
    given = group_sums(wide[:, : 3 * HIDDEN].take(order, axis=0), starts)
    given = np.roll(given, -HIDDEN, axis=1)
    kinds, begins = np.unique(classes[rows], return_index=True)
    found["class"] = np.zeros_like(weights["class"])
    found["class"][:, kinds] = by_gate(group_sums(given, begins))
    found["enter"] = by_gate(weights["embed"][rows].T @ given)
    _learn_rows(weights["embed"], squares["embed"], rows, (given @ weights["enter"].transpose(0, 2, 1).reshape(3 * HIDDEN, HIDDEN)) * seen)
    return found, states[-1]


# Lanes


class Lanes(NamedTuple):
    """Sequences laid end to end in lanes, the longest lane first.

    ``tokens`` are token positions lane by lane, ``fresh`` tells where a sequence begins, and ``start`` and ``length``
    say where each lane lies.
    """

    tokens: np.ndarray
    fresh: np.ndarray
    start: np.ndarray
    length: np.ndarray


def lanes(sizes: np.ndarray, most: int) -> Lanes:
    """Deal sequences to at most ``most`` lanes, each to the shortest so far."""
    first = totals(sizes)
    filled = [(0, lane) for lane in range(min(most, len(sizes)))]
    lane_of = np.empty(len(sizes), np.int64)
    by_size = np.argsort(-sizes, kind="stable")
    for text in by_size.tolist():
        length, lane = filled[0]
        lane_of[text] = lane
        heapq.heapreplace(filled, (length + int(sizes[text]), lane))
    length = np.zeros(len(filled), np.int64)
    for size, lane in filled:
        length[lane] = size
    rank = np.argsort(-length, kind="stable")
    place = np.empty(len(rank), np.int64)
    place[rank] = np.arange(len(rank))
    order = by_size[np.argsort(place[lane_of[by_size]], kind="stable")]
    begins = totals(sizes[order])
    fresh = np.zeros(begins[-1], bool)
    fresh[begins[:-1]] = True
    moved = np.repeat(first[order] - begins[:-1], sizes[order])
    return Lanes(np.arange(len(fresh)) + moved, fresh, totals(length[rank])[:-1], length[rank])


class Tokens(NamedTuple):
    """The words of several texts with an end after each text."""

    words: np.ndarray
    slots: np.ndarray
    sizes: np.ndarray


def tokens(texts: pa.Array, vocabulary: Vocabulary) -> tuple[Tokens, np.ndarray]:
    """The tokens of a batch, and their counts (-1 if the vocabulary lacks the word)."""
    words, slots, sizes = [], [], []
    rarest = vocabulary.first[vocabulary.class_of + 1] - 1
    for _, chunk in chunks(texts, lower=True, size=CHUNK):
        ends = chunk.first[1:]
        words.append(np.insert(chunk.hash, ends, END))
        slots.append(np.insert(rarest[endings(chunk)], ends, 0))
        sizes.append(chunk.counts + 1)
    flat = Tokens(*(np.concatenate([np.zeros(0, kind), *x]) for x, kind in ((words, np.uint64), (slots, np.int64), (sizes, np.int64))))
    if not len(vocabulary.words):
        return flat, np.full(len(flat.words), -1)
    at = np.minimum(np.searchsorted(vocabulary.words, flat.words), len(vocabulary.words) - 1)
    known = vocabulary.words[at] == flat.words
    return flat._replace(slots=np.where(known, vocabulary.slots[at], flat.slots)), np.where(known, vocabulary.counts[at], -1)


def _windows(flat: Tokens, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(positions, slot before, slot, fresh, valid) of each window (steps, lanes) over the lanes that have tokens left."""
    laid = lanes(flat.sizes, LANES)
    slots = flat.slots[laid.tokens]
    before = np.roll(slots, 1)
    before[laid.fresh] = 0
    for begin in range(0, int(laid.length.max(initial=0)), length):
        active = int((laid.length > begin).sum())
        step = np.arange(begin, min(begin + length, int(laid.length[0])))[:, None]
        valid = step < laid.length[:active]
        at = np.where(valid, laid.start[:active] + step, 0)
        yield laid.tokens[at], before[at], slots[at], laid.fresh[at], valid


def _train_rows(vocabulary, start, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train a replica on the task's texts; yields its weights in blocks, and the number of tokens it saw."""
    words = Vocabulary(*vocabulary.value)
    classes = words.classes
    weights = {k: v.copy() for k, v in start.value.items()}
    mean = {k: np.zeros_like(weights[k]) for k in _SHAPES}
    square = {k: np.zeros_like(weights[k]) for k in _SHAPES}
    moved = {k: np.ones(len(weights[k]), np.float32) for k in ("embed", "within")}
    step = seen = 0
    for batch in batches:
        flat, _ = tokens(batch.column("text"), words)
        state = np.zeros((LANES, HIDDEN), np.float32)
        for _, *window in _windows(flat, TRAIN_WINDOW):
            width = window[0].shape[1]
            together = FIRST_LANES + seen // TOKENS_A_LANE
            for a in range(0, width, together):
                own = slice(a, min(a + together, width))
                before, target, fresh, valid = (x[:, own] for x in window)
                found, state[own] = gradients(weights, moved, words.first, classes, before, target, fresh, valid, state[own])
                step, seen = step + 1, seen + int(valid.sum())
                for k, g in found.items():
                    g = np.clip(g, -0.5, 0.5)
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    weights[k] -= RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    if seen:
        flat_weights = np.concatenate([v.ravel() for v in weights.values()])
        blocks = [flat_weights[a : a + BLOCK].tobytes() for a in range(0, len(flat_weights), BLOCK)]
        yield pa.RecordBatch.from_pydict({"block": np.arange(len(blocks)), "weights": blocks, "seen": np.full(len(blocks), float(seen))})


def _mean_rows(group: pd.DataFrame) -> pd.DataFrame:
    """The mean of one block over the replicas, by the tokens they saw."""
    total = sum(np.frombuffer(w, np.float32) * seen for w, seen in zip(group["weights"], group["seen"]))
    return pd.DataFrame({"block": group["block"].iloc[:1], "weights": [(total / group["seen"].sum()).astype(np.float32).tobytes()]})


def _score_rows(vocabulary, weights, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, net = Vocabulary(*vocabulary.value), weights.value
    classes = words.classes
    given = word_inputs(net, classes, np.arange(len(classes)))
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        flat, counts = tokens(batch.column("_text"), words)
        found = np.empty(len(flat.words), np.float32)
        state = np.zeros((LANES, HIDDEN), np.float32)
        for place, before, target, fresh, valid in _windows(flat, WINDOW):
            states = forward(net, given.take(before, axis=1), fresh, state[: place.shape[1]])
            state = states[-1]
            found[place[valid]] = log_probability(net, words.first, classes, states[valid], target[valid])
        text = np.repeat(np.arange(len(flat.sizes)), flat.sizes)
        total = lambda x: np.bincount(text, x, minlength=len(flat.sizes))
        kind = classes[flat.slots]
        own = (kind < OWN_CLASSES) | (flat.slots < words.first[kind + 1] - 1)
        settled = (counts >= 0) | (flat.words == END)
        count_log = np.where(settled, np.log10(np.maximum(counts, 0) + 0.5), 0.0)
        rare = np.flatnonzero(~settled)
        cuts = np.searchsorted(text[rare], np.arange(len(flat.sizes) + 1)).astype(np.int32)
        columns = {
            "row": pa.array(row + np.arange(batch.num_rows)),
            "n_tokens": pa.array(flat.sizes),
            "head_known": pa.array(total(counts > 0).astype(np.int64)),
            "head_log": pa.array(total(count_log)),
            "class_log": pa.array(total(found.astype(np.float64)) / np.log(10) + total(np.where(own, 0.0, count_log - words.rare_log[kind]))),
            "rare": pa.ListArray.from_arrays(pa.array(cuts), pa.array(flat.words[rare].view(np.int64))),
        }
        row += batch.num_rows
        keep = [i for i, name in enumerate(batch.schema.names) if name != "_text"]
        yield pa.RecordBatch.from_arrays([batch.column(i) for i in keep] + list(columns.values()), [batch.schema.names[i] for i in keep] + list(columns))


def _vocabulary(counted: DataFrame, head_words: int) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """The head of the vocabulary, the share of each class in the training tokens, and how often each slot occurs."""
    # Words by steps of their count, eight to a doubling; the head takes whole steps from the top.
    step = F.floor(F.log2(F.col("n")) * 8)
    cut, held = np.inf, 0
    for row in sorted(counted.groupBy(step.alias("step")).count().collect(), key=lambda r: -r["step"]):
        held += row["count"]
        if held > head_words:
            break
        cut = row["step"]
    head = counted.where((step >= F.lit(float(cut))) | (F.col("word") == int(END))).toPandas()
    head = head.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    is_end = head["word"].to_numpy(np.int64) == int(END)
    ending, counts = head["ending"].to_numpy(np.int64), head["n"].to_numpy(np.int64)
    frequent, learned = np.split(np.flatnonzero(~is_end)[:LEARNED_WORDS], [OWN_CLASSES - 1])
    # The other classes take whole endings, about equally many learned words each.
    parts = np.bincount(ending[learned], minlength=ENDINGS) + 1e-6
    class_of = OWN_CLASSES + ((np.cumsum(parts) - parts / 2) * ENDING_CLASSES / parts.sum()).astype(np.int64)
    classes = class_of[ending]
    classes[frequent], classes[is_end] = np.arange(1, len(frequent) + 1), 0
    tokens_in, words_in = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in counted.where(F.col("word") != int(END)).groupBy("ending").agg(F.sum("n").alias("n"), F.count("word").alias("words")).collect():
        tokens_in[class_of[row["ending"]]] += row["n"]
        words_in[class_of[row["ending"]]] += row["words"]
    # Words with classes of their own leave the class of their ending.
    np.subtract.at(tokens_in, class_of[ending[frequent]], counts[frequent])
    np.subtract.at(words_in, class_of[ending[frequent]], 1)
    tokens_in[classes[frequent]] = counts[frequent]
    tokens_in[0] = counts[is_end].sum()
    share = (tokens_in + 0.5) / (tokens_in + 0.5).sum()
    # The next words get slots in their classes, before the one for the rare words.
    learned = learned[np.argsort(classes[learned], kind="stable")]
    np.subtract.at(tokens_in, classes[learned], counts[learned])
    np.subtract.at(words_in, classes[learned], 1)
    first = totals(np.bincount(classes[learned], minlength=CLASSES) + 1)
    slots = first[classes + 1] - 1
    # Each class before has one slot more than it has words here.
    slots[learned] = np.arange(len(learned)) + classes[learned]
    rare = tokens_in + 0.5 * (words_in + 1)
    slot_counts = np.zeros(first[-1])
    slot_counts[first[1:] - 1] = rare
    slot_counts[slots[learned]] = counts[learned] + 0.5
    hashes = head["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], counts[order], slots[order], first, np.log10(rare), class_of), share, slot_counts


def _add_rare_words(scored: DataFrame, counted: DataFrame, train_tokens: int, train_words: int, carry: tuple[str, ...]) -> DataFrame:
    """Add what the words outside the head of the vocabulary contribute."""
    rare = scored.select("row", F.explode("rare").alias("word")).join(counted.select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.5))).alias("rare_log"), F.count("n").alias("rare_known")
    )
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    every = float(np.log10(train_tokens + 0.5 * (train_words + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        *carry,
        "n_tokens",
        (F.col("head_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("head_log") + rare_log - F.col("n_tokens") * every).alias("base_score"),
        (F.col("class_log") + rare_log).alias("score"),
    )


def score_documents(
    docs: DataFrame,
    training: DataFrame,
    text: str = "text",
    carry: tuple[str, ...] = ("doc_id",),
    head_words: int = HEAD_WORDS,
) -> DataFrame:
    """The carried columns with n_tokens, n_known, train_tokens, base_score and score.

    ``base_score`` is the log10 probability by word counts alone, ``score`` that of the model; both learn from
    all texts of ``training``.
    """
    spark = docs.sparkSession
    training = training.select("text")
    counted = training.mapInArrow(_count_rows, "word long, ending long, n long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))
    counted = materialize(counted, "word-counts")
    size = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("word").alias("v")).first()
    vocabulary, class_share, slot_counts = _vocabulary(counted, head_words)
    known = spark.sparkContext.broadcast(tuple(vocabulary))
    weights = start_weights(class_share, slot_counts)
    for turn in range(ROUNDS):
        replicas = training.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).mapInArrow(
            partial(_train_rows, known, spark.sparkContext.broadcast(weights)), "block long, weights binary, seen double"
        )
        mean = replicas.groupBy("block").applyInPandas(_mean_rows, "block long, weights binary").collect()
        if mean:
            flat = np.frombuffer(b"".join(r["weights"] for r in sorted(mean, key=lambda r: r["block"])), np.float32)
            parts = np.split(flat, np.cumsum([v.size for v in weights.values()])[:-1])
            weights = {k: part.reshape(v.shape) for (k, v), part in zip(weights.items(), parts)}

    source = docs.select(*carry, F.col(text).alias("_text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "_text"]
    schema = ", ".join([*fields, "row long, n_tokens long, head_known long, head_log double, class_log double, rare array<long>"])
    scored = materialize(source.mapInArrow(partial(_score_rows, known, spark.sparkContext.broadcast(weights)), schema), "scored-texts")
    return _add_rare_words(scored, counted, size["n"], size["v"], carry)

"""Quality rules: per-document rule statistics and an isolation forest over their rates.

The forest isolates documents by random splits of the rates; few splits mean an unusual
document.  It is grown, and its threshold set, on a bounded sample of labelled rows;
every document is then measured over its whole text and scored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm import words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct")
STATISTICS_TYPE = "struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">"


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOL = _flags(SYMBOLS)


def _distinct(keys: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Number of different keys in each text."""
    _, first = np.unique(keys ^ words.mix(text.astype(np.uint64)), return_index=True)
    return np.bincount(text[first], minlength=n_texts)


def measure(texts: words.Texts) -> np.ndarray:
    """The :data:`COUNTS` of each text, one column per count."""
    data, offsets = texts
    n = len(offsets) - 1
    found = words.find_words(texts, words.BLANK_SEPARATED)
    hashes = words.hash_spans(data, found.starts, found.ends)

    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([offsets[1:], breaks]))
    line_text = np.repeat(np.arange(n), np.diff(np.searchsorted(breaks, offsets)) + 1)
    worded = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends, line_text = starts[worded], ends[worded], line_text[worded]
    n_lines = np.bincount(line_text, minlength=n)
    distinct_lines = _distinct(words.hash_spans(data, starts, ends), line_text, n)

    at, windows = words.hash_windows(hashes, found.text, REPEAT_WINDOW)
    windows = windows ^ words.mix(found.text[at].astype(np.uint64))
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(order), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    repeated = np.zeros(len(hashes), bool)
    for j in range(REPEAT_WINDOW):
        repeated[at[twice] + j] = True

    return np.column_stack(
        [
            found.per_text,
            texts.sums(words.BLANK_SEPARATED[data] & ((data & 0xC0) != 0x80)),
            texts.sums(_SYMBOL[data]),
            n_lines - distinct_lines,
            np.bincount(found.text[repeated], minlength=n),
            _distinct(hashes, found.text, n),
        ]
    ).astype(np.int64)


def rates(counts: np.ndarray) -> np.ndarray:
    """Length-free rates of the counts, the forest's dimensions."""
    c = dict(zip(COUNTS, counts.astype(float).T, strict=True))
    n_words = np.maximum(c["n_words"], 1)
    return np.column_stack(
        [
            c["n_symbols"] / n_words,
            c["n_repeat_words"] / n_words,
            c["word_chars"] / n_words,
            # Heaps' law: the vocabulary of clean text grows more slowly than its length.
            c["n_distinct"] / n_words**0.85,
        ]
    )


class Forest(NamedTuple):
    """Trees as flat arrays: at node i go to ``left[i]`` (or the node after it) by
    comparing dimension ``axis[i]`` with ``cut[i]``; leaves point to themselves."""

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    depth: np.ndarray
    roots: np.ndarray
    height: int
    threshold: float


def _expected_depth(n: int) -> float:
    """Mean depth of an unsuccessful search among n points, for leaves not split further."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grow(points: np.ndarray, around: np.ndarray, trees: int, sample: int, height: int, seed: int) -> Forest:
    """Isolation trees, each on a random ``sample`` of the points.

    Cuts are drawn over the range that the points and a like sample of ``around`` span, so a
    rate that is constant among the points still isolates what departs from it.
    """
    rng = np.random.default_rng(seed)
    axis, cut, left, depth, roots = [], [], [], [], []

    def add() -> int:
        axis.append(0), cut.append(np.inf), left.append(len(left)), depth.append(0.0)
        return len(left) - 1

    for _ in range(trees):
        chosen = points[rng.choice(len(points), min(sample, len(points)), replace=False)]
        near = around[rng.choice(len(around), min(sample, len(around)), replace=False)]
        roots.append(add())
        todo = [(roots[-1], chosen, near, 0)]
        while todo:
            node, rows, near, level = todo.pop()
            depth[node] = level + _expected_depth(len(rows))
            if level == height or len(rows) < 2:
                continue
            spanned = np.concatenate([rows, near])
            low, high = spanned.min(0), spanned.max(0)
            usable = np.flatnonzero(high > low)
            if not len(usable):
                continue
            axis[node] = int(rng.choice(usable))
            cut[node] = float(rng.uniform(low[axis[node]], high[axis[node]]))
            left[node] = add()
            add()
            below, near_below = rows[:, axis[node]] < cut[node], near[:, axis[node]] < cut[node]
            todo.append((left[node], rows[below], near[near_below], level + 1))
            todo.append((left[node] + 1, rows[~below], near[~near_below], level + 1))
    return Forest(*map(np.array, (axis, cut, left, depth, roots)), height, 0.0)


def path_length(forest: Forest, points: np.ndarray) -> np.ndarray:
    """Mean number of splits that isolate each point; short paths are anomalies."""
    total = np.zeros(len(points))
    rows = np.arange(len(points))
    for root in forest.roots:
        node = np.full(len(points), root)
        for _ in range(forest.height):
            leaf = forest.left[node] == node
            right = points[rows, forest.axis[node]] >= forest.cut[node]
            node = np.where(leaf, node, forest.left[node] + right)
        total += forest.depth[node]
    return total / len(forest.roots)


def calibrate(forest: Forest, points: np.ndarray, good: np.ndarray, max_good_loss: float) -> Forest:
    """Set the threshold that separates the labelled rows best while rejecting at most
    ``max_good_loss`` of the good ones.  Without good or without bad rows nothing is rejected."""
    if not good.any() or good.all():
        return forest._replace(threshold=0.0)
    lengths = path_length(forest, points)
    best, threshold = 0.0, 0.0
    for limit in np.unique(lengths):
        lost, caught = np.mean(lengths[good] < limit), np.mean(lengths[~good] < limit)
        if lost <= max_good_loss and caught - lost > best:
            best, threshold = caught - lost, float(limit)
    return forest._replace(threshold=threshold)


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Too short, or too many words inside repeated passages."""
    n_words, n_repeat = counts[:, COUNTS.index("n_words")], counts[:, COUNTS.index("n_repeat_words")]
    return (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)


def _measure_column(column: pa.Array) -> np.ndarray:
    return np.concatenate([np.empty((0, len(COUNTS)), np.int64), *map(measure, words.pieces(column))])


def fit_forest(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    trees: int = 100,
    sample: int = 256,
    height: int = 10,
    max_good_loss: float = 0.003,
    seed: int = 7,
) -> Forest:
    """Grow and calibrate the forest on at most ``max_rows`` labelled documents.

    The sample is the labelled rows whose id hashes lowest, so reruns agree.  Trees grow on
    the good rows only.  With no usable labels the forest rejects nothing.
    """
    chosen = (
        labels.select("doc_id", "quality")
        .dropna()
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "quality")
        .limit(max_rows)
    )

    @F.arrow_udf(STATISTICS_TYPE)
    def statistics(text: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(list(map(pa.array, _measure_column(text).T)), list(COUNTS))

    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most max_rows pairs of numbers
        .select("doc_id", "quality", statistics("text").alias("s"))
        .groupBy("doc_id", "quality")
        .agg(F.min("s").alias("s"))  # an id can stand on any number of rows
        .select("doc_id", "quality", "s.*")
        .toPandas()
        .sort_values(["doc_id", "quality", *COUNTS])
    )
    counts, good = rows[list(COUNTS)].to_numpy(np.int64), rows["quality"].to_numpy() == 1
    usable = ~base_failed(counts)
    points, good = rates(counts[usable]), good[usable]
    if not good.any():
        return grow(np.zeros((1, 1)), np.zeros((1, 1)), 1, 1, 1, seed)
    return calibrate(grow(points[good], points, trees, sample, height, seed), points, good, max_good_loss)


def verdict(text: Column, forest: Forest) -> Column:
    """Statistics, ``path_length``, ``base_failed`` and ``kept`` of a text column, as a struct.

    Null counts as empty text and fails.  A document is kept when it passes the fixed rules
    and its path is not shorter than the forest's threshold.
    """
    fields = [*COUNTS, "path_length", "base_failed", "kept"]

    @F.arrow_udf(STATISTICS_TYPE[:-1] + ",path_length:double,base_failed:boolean,kept:boolean>")
    def judge(column: pa.Array) -> pa.Array:
        counts = _measure_column(column)
        lengths, failed = path_length(forest, rates(counts)), base_failed(counts)
        values = [*counts.T, lengths, failed, ~failed & (lengths >= forest.threshold)]
        return pa.StructArray.from_arrays(list(map(pa.array, values)), fields)

    return judge(text)


def judge_documents(documents: DataFrame, forest: Forest) -> DataFrame:
    """One row per document with its statistics and verdict."""
    return documents.select("doc_id", verdict(F.col("text"), forest).alias("v")).select("doc_id", "v.*")


def keep_good(documents: DataFrame, forest: Forest) -> DataFrame:
    """The documents that pass, all columns unchanged."""
    return documents.filter(verdict(F.col("text"), forest)["kept"])

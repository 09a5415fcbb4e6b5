"""Benchmark decontamination: find benchmark passages in training documents.

Every run of ``length`` consecutive benchmark words is a window (a shorter item is one
window).  The windows' hashes are broadcast in blocks of bounded size, every document's
own windows are looked up in them, and each hit is confirmed on the benchmark's words.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm import words
from churnwise.sources.tables import ensure_checkpoint_dir

WINDOW_WORDS = 10
#: Windows that are broadcast at once, some 100 MB.
BLOCK_WINDOWS = 2_000_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_ASCII_LOWER = {code: code + 32 for code in range(0x41, 0x5B)}


def benchmark_pieces(benchmark: DataFrame, length: int = WINDOW_WORDS, most_windows: int = 10_000) -> DataFrame:
    """Distinct (words, n_windows, item_id): each item's lower-cased words, joined by blanks, in
    pieces of at most ``most_windows`` windows that overlap by what a window needs.  Items without
    words have no piece; a null id counts as an empty one."""

    @F.arrow_udf("array<struct<words:string,n_windows:int>>")
    def pieces(column: pa.Array) -> pa.Array:
        out = []
        for text in column.to_pylist():
            found = WORD.findall((text or "").translate(_ASCII_LOWER))
            n = max(len(found) - length, 0) + 1 if found else 0
            starts = range(0, n, most_windows)
            out.append([(" ".join(found[i : i + most_windows + length - 1]), min(most_windows, n - i)) for i in starts])
        return pa.array(out, pa.list_(pa.struct([("words", pa.string()), ("n_windows", pa.int32())])))

    item = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    return benchmark.select(F.inline(pieces("text")), item).distinct()


class WindowTable(NamedTuple):
    """Windows of ``length`` words.  Window i has the hash ``hashes[i]`` (ascending), the words
    between the bytes ``starts[i]`` and ``ends[i]`` and the pieces ``pieces[first[i]:first[i + 1]]``;
    ``maybe`` rejects most other hashes at once, by their upper bits."""

    length: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    pieces: np.ndarray
    maybe: np.ndarray

    def shift(self) -> np.uint64:
        return np.uint64(65 - len(self.maybe).bit_length())


class WindowIndex:
    """Benchmark windows by hash.  Their words are kept once, as the pieces they stand in, so a
    window takes some 50 bytes."""

    def __init__(self, words_of_pieces: pa.Array, items: list[str], length: int = WINDOW_WORDS):
        self.items = items
        parts: dict[int, list[tuple[np.ndarray, ...]]] = {}
        data, size, piece = [], 0, 0
        for texts in words.pieces(words_of_pieces):
            found = words.find_words(texts, words.ALPHANUMERIC)
            hashes = words.hash_spans(texts.data, found.starts, found.ends)
            lengths = np.minimum(found.per_text, length)
            for n in np.unique(lengths[lengths > 0]).tolist():
                at, windows = words.hash_windows(hashes, found.text, n)
                own = lengths[found.text[at]] == n
                at, windows = at[own], windows[own]
                places = found.starts[at] + size, found.ends[at + n - 1] + size, found.text[at] + piece
                parts.setdefault(n, []).append((windows, *places))
            data.append(texts.data)
            size, piece = size + len(texts.data), piece + len(found.per_text)
        self.data = b"".join(part.tobytes() for part in data)
        self.tables = [self._table(n, *map(np.concatenate, zip(*found, strict=True))) for n, found in sorted(parts.items())]

    def _table(self, length: int, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray) -> WindowTable:
        order = np.argsort(hashes, kind="stable")
        hashes, starts, ends, pieces = hashes[order], starts[order], ends[order], pieces[order]
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        again = np.flatnonzero(~new)
        for i, j in zip(again, np.flatnonzero(new)[np.cumsum(new)[again] - 1], strict=True):
            # Other words with the same hash: each window of this hash then stands for itself.
            if not new[i] and self.data[starts[i] : ends[i]] != self.data[starts[j] : ends[j]]:
                new[hashes == hashes[i]] = True
        first = np.flatnonzero(new)
        bits = min(len(first).bit_length() + 6, 25)
        maybe = np.zeros(1 << bits, bool)
        maybe[hashes >> np.uint64(64 - bits)] = True
        return WindowTable(length, hashes[first], starts[first], ends[first], np.append(first, len(new)), pieces, maybe)

    def lookup(self, table: WindowTable, found: words.Words, data: np.ndarray, at: np.ndarray, hashes: np.ndarray):
        """First word, and number in ``table``, of each window whose words are the same."""
        maybe = np.flatnonzero(table.maybe[hashes >> table.shift()])
        place = np.searchsorted(table.hashes, hashes[maybe])
        known = place < len(table.hashes)
        maybe, place = maybe[known], place[known]
        same = table.hashes[place] == hashes[maybe]
        for i, entry in zip(maybe[same].tolist(), place[same].tolist(), strict=True):
            span = range(at[i], at[i] + table.length)
            text = b" ".join(data[found.starts[j] : found.ends[j]].tobytes() for j in span)
            while entry < len(table.hashes) and table.hashes[entry] == hashes[i]:
                if self.data[table.starts[entry] : table.ends[entry]] == text:
                    yield int(at[i]), entry
                entry += 1

    def items_of(self, windows: set[tuple[int, int]]) -> list[str]:
        """Sorted ids of the items that hold any of the windows (number of the table, in the table)."""
        found = set()
        for number, entry in windows:
            table = self.tables[number]
            found.update(self.items[piece] for piece in table.pieces[table.first[entry] : table.first[entry + 1]])
        return sorted(found)


def scan(column: pa.Array, index: WindowIndex) -> pa.Array:
    """Per text: number of words, positions of hit words, ids of the items found."""
    n_words, hits, items = [], [], []
    for texts in words.pieces(column, lower=True):
        found = words.find_words(texts, words.ALPHANUMERIC)
        hashes = words.hash_spans(texts.data, found.starts, found.ends)
        hit = np.zeros(len(hashes), bool)
        of_text: dict[int, set[tuple[int, int]]] = {}
        for number, table in enumerate(index.tables):
            at, windows = words.hash_windows(hashes, found.text, table.length)
            for word, entry in index.lookup(table, found, texts.data, at, windows):
                hit[word : word + table.length] = True
                of_text.setdefault(int(found.text[word]), set()).add((number, entry))
        first = np.concatenate([[0], np.cumsum(found.per_text)])
        n_words += found.per_text.tolist()
        hits += [np.flatnonzero(hit[first[i] : first[i + 1]]) if i in of_text else () for i in range(len(found.per_text))]
        items += [index.items_of(of_text.get(i, set())) for i in range(len(found.per_text))]
    arrays = [pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]
    return pa.StructArray.from_arrays(arrays, ["n_words", "hits", "items"])


def _scan_with(index: Broadcast) -> Column:
    @F.arrow_udf("struct<n_words:bigint,hits:array<int>,items:array<string>>")
    def look(column: pa.Array) -> pa.Array:
        return scan(column, index.value)

    return look("document.text")


def find_benchmark_words(
    documents: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """Each document (struct ``document``, all its columns) with ``found``: its number of words,
    the positions of words inside benchmark windows and the ids of the items they come from,
    both in ascending order.

    About ``block_windows`` windows are broadcast at once; a larger benchmark takes as many
    passes over the documents as it has blocks.  A null text counts as one without words; texts
    of any length are searched whole.
    """
    spark = documents.sparkSession
    pieces = benchmark_pieces(benchmark, length, min(block_windows, 10_000))
    blocks = max(1, -(-(pieces.agg(F.sum("n_windows")).first()[0] or 0) // block_windows))
    out = documents.select(F.struct("*").alias("document"))
    for block in range(blocks):
        part = pieces.filter(F.pmod(F.xxhash64("words", "item_id"), F.lit(blocks)) == block).toArrow()
        index = WindowIndex(part["words"].combine_chunks(), part["item_id"].to_pylist(), length)
        now = _scan_with(spark.sparkContext.broadcast(index))
        if block == 0:
            out = out.withColumn("found", now)
            continue
        ensure_checkpoint_dir(spark)
        merged = [
            F.col("found.n_words").alias("n_words"),
            F.array_sort(F.array_union("found.hits", "now.hits")).alias("hits"),
            F.array_sort(F.array_union("found.items", "now.items")).alias("items"),
        ]
        out = out.checkpoint().withColumn("now", now).select("document", F.struct(*merged).alias("found"))
    return out


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, all columns unchanged."""
    return find_benchmark_words(documents, benchmark).filter(F.size("found.hits") == 0).select("document.*")


def cut_passages(
    documents: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """All documents, their benchmark words and what stands between these cut from ``text``."""

    @F.arrow_udf("string")
    def cut(column: pa.Array, hits: pa.Array) -> pa.Array:
        out = []
        for text, positions in zip(column.to_pylist(), hits.to_pylist(), strict=True):
            if positions:
                spans, gone = [m.span() for m in WORD.finditer(text.translate(_ASCII_LOWER))], set(positions)
                kept, at = [], 0
                for i in positions:
                    if i - 1 not in gone:
                        kept.append(text[at : spans[i][0]])
                    at = spans[i][1]
                text = "".join([*kept, text[at:]])
            out.append(text)
        return pa.array(out, pa.string())

    found = find_benchmark_words(documents, benchmark, length, block_windows).withColumn("clean", cut("document.text", "found.hits"))
    return found.select(*[F.col("clean").alias(c) if c == "text" else F.col("document")[c].alias(c) for c in documents.columns])

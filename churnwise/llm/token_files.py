"""Token files: texts as one stream of token ids, cut into sequences of equal length.

Each file is an Arrow file (IPC format, not compressed) whose record batches hold the columns
``ids`` and ``mask``, both fixed-size lists: sequence i of a file is found without reading those
before it, and a memory-mapped file gives ids as an array without a copy.  The mask is false on
the filling after a file's last token.  Documents follow each other without gaps, each closed by
an end id, in ascending order of ``doc_id`` within and across files; a file's schema metadata
gives its documents' ids and lengths.
"""

from __future__ import annotations

import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnwise.llm.storage import stored
from churnwise.sources.tables import new_run_folder

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
#: Size of the texts that go to one file.
FILE_BYTES = 64 << 20
#: Words whose ids a task remembers at most.
CACHED_WORDS = 1_000_000
#: Characters at which Python splits words but tokenizers do not.
_NO_BLANKS = re.compile("[\x1c-\x1f]")
_PUNCTUATION = ".,;:!?"
_INDEX = "doc_id long, path string, start long, n_tokens long"


class _Letters(dict):
    """For ``str.translate``: how the tokenizer's steps before its model write each letter."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        letter = self.tokenizer.normalizer.normalize_str(chr(code))
        if not letter.isalpha():
            raise ValueError(f"{chr(code)!r} becomes more than letters")
        self[code] = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letter))
        return self[code]


class WordEncoder:
    """Ids of whole texts, by a tokenizer that joins neither what white space separates nor letters
    with the punctuation after them.

    Texts repeat their words, so ids are remembered per word.  New words of letters alone go
    straight to the tokenizer's model, all others through the whole tokenizer.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.letters = _Letters(self.tokenizer)
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {"": b""}
        for text in ("Word, été.", "don't STOP;"):
            if self.encode(text) != self._whole(text):
                raise ValueError(f"{path} joins words or punctuation")

    def _bytes(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()

    def _whole(self, text: str) -> bytes:
        return self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        letters = word.rstrip(_PUNCTUATION)
        if letters.isalpha() and is_normalized("NFC", letters):
            try:
                piece, rest = letters.translate(self.letters), word[len(letters) :]
            except ValueError:
                return self._whole(word)
            if (ids := self.pieces.get(piece)) is None:
                ids = self.pieces[piece] = self._bytes([t.id for t in self.tokenizer.model.tokenize(piece)])
            if rest not in self.pieces:
                self.pieces[rest] = self._whole(rest)
            return ids + self.pieces[rest]
        return self._whole(word)

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as an array of ``dtype``."""
        if _NO_BLANKS.search(text):
            return self._whole(text)
        for known in (self.words, self.pieces):
            if len(known) > CACHED_WORDS:
                known.clear()
                known[""] = b""
        words = text.split()
        for word in set(words).difference(self.words):
            self.words[word] = self._word(word)
        return b"".join(map(self.words.__getitem__, words))


@lru_cache(1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder that all tasks of a Python worker share, with the words it remembers."""
    return WordEncoder(path)


class _Writer:
    """One file; ids wait here until they fill a batch."""

    def __init__(self, path: str, dtype: np.dtype, length: int):
        self.path, self.length = path, length
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])
        store, name = FileSystem.from_uri(path)
        store.create_dir(name.rpartition("/")[0])
        self.file = store.open_output_stream(name)
        self.out = pa.ipc.new_file(self.file, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_tokens = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_tokens += len(ids)
        batch = self.length * SEQUENCES_PER_BATCH
        if self.n_waiting >= batch:
            every = np.concatenate(self.waiting)
            whole = len(every) // batch * batch
            for at in range(0, whole, batch):
                self._write(every[at : at + batch], batch)
            self.waiting, self.n_waiting = [every[whole:]], len(every) - whole

    def _write(self, ids: np.ndarray, size: int) -> None:
        mask = np.arange(size) < len(ids)
        arrays = [pa.array(np.pad(ids, (0, size - len(ids)))), pa.array(mask)]
        self.out.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(a, self.length) for a in arrays], schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            rest = np.concatenate(self.waiting)
            self._write(rest, -(-len(rest) // self.length) * self.length)
        self.out.close()
        self.file.close()


def write_token_files(documents: DataFrame, tokenizer: str, end: int, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Write the texts of ``documents`` (doc_id, text) to files in a new folder; return their index.

    The index has a row per document: doc_id, path of its file, start in it and number of tokens.
    Null texts are empty: only their end id is written.  Texts of any length are encoded whole.
    Rows with equal doc_id stand together in the order of their texts, a null doc_id first, and an
    empty table gives no files; further columns are not read.  A task that is repeated writes a
    file of its own, and only files in the index count.

    ``tokenizer`` is the file of a tokenizer that :class:`WordEncoder` can use; every executor must
    see it.
    """
    folder = new_run_folder(documents.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = None, None
        for batch in batches:
            if writer is None:
                encoder = word_encoder(tokenizer)
                last = np.array([end], encoder.dtype).tobytes()
                writer = _Writer(f"{folder}/{uuid.uuid4().hex}.arrow", encoder.dtype, length)
            sizes = []
            start = writer.n_tokens
            for text in batch.column("text"):
                ids = np.frombuffer(encoder.encode(text.as_py() or "") + last, encoder.dtype)
                writer.add(ids)
                sizes.append(len(ids))
            ends = start + np.cumsum(sizes, dtype=np.int64)
            columns = [batch.column("doc_id"), pa.array([writer.path] * len(sizes), pa.string()), pa.array(ends - sizes), pa.array(sizes, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "path", "start", "n_tokens"])
        if writer:
            writer.close()

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = rows.repartitionByRange(max(1, -(-size // FILE_BYTES)), "doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, _INDEX), "token-index")


def _slice(file: pa.ipc.RecordBatchFileReader, start: int, size: int) -> np.ndarray:
    """Ids ``start`` to ``start + size`` of a file, from the batches that hold them."""
    per_batch = SEQUENCES_PER_BATCH * file.schema.field("ids").type.list_size
    batches = range(start // per_batch, -(-(start + size) // per_batch))
    ids = np.concatenate([file.get_batch(i).column("ids").flatten().to_numpy() for i in batches])
    return ids[start - batches[0] * per_batch :][:size]


def read_token_files(index: DataFrame) -> DataFrame:
    """Every document of ``index`` as its file has it: doc_id, start (tokens of all documents
    before it), n_tokens and ids (unsigned 32-bit integers, little-endian, as binary)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = file = None
        for batch in batches:
            found = []
            for row in batch.select(["path", "start", "n_tokens"]).to_pylist():
                if row["path"] != path:
                    path = row["path"]
                    store, name = FileSystem.from_uri(path)
                    file = pa.ipc.open_file(store.open_input_file(name))
                found.append(_slice(file, row["start"], row["n_tokens"]).astype("<u4").tobytes())
            columns = [batch.column(c) for c in ("doc_id", "path", "start")]
            yield pa.record_batch([*columns, pa.array([len(f) // 4 for f in found], pa.int64()), pa.array(found, pa.binary())], ["doc_id", "path", "start", "n_tokens", "ids"])

    files = index.groupBy("path").agg(F.min(F.coalesce("doc_id", F.lit(-(1 << 63)))).alias("first"), F.sum("n_tokens").alias("size"))
    # One row per file, each of which holds many documents.
    before = F.sum("size").over(Window.orderBy("first")) - F.col("size")
    offsets = stored(files.select("path", before.alias("before")), "token-offsets")
    documents = index.repartition("path").sortWithinPartitions("path", "start").mapInArrow(read, f"{_INDEX}, ids binary")
    return documents.join(offsets, "path").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")

"""Prefix tree, turn repair and token files on small made-up rows, against plain Python."""

from __future__ import annotations

import os
import random
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnwise.llm import prefix_tree, token_files, turn_repair

TURNS = "conv_id long, turn long, role string, text string, depth int"


def _plain_tree(sequences: dict[int, tuple]) -> set[tuple]:
    nodes = {s[:d] for s in sequences.values() for d in range(len(s) + 1)}
    members = {n: sorted(c for c, s in sequences.items() if s[: len(n)] == n) for n in nodes}
    below = {n: [m for m in nodes if m[: len(n)] == n] for n in nodes}
    childless = {n for n in nodes if below[n] == [n]}
    saved = lambda n: (len(members[n]) - 1) * len(n[-1][1].split()) if n else 0
    return {
        (
            members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), sum(len(m) == len(n) + 1 for m in below[n]),
            sum(m in childless for m in below[n]), sum(map(saved, below[n])), tuple(c for c, s in sequences.items() if s == n),
        )
        for n in nodes
    }


@pytest.mark.parametrize("size", [0, 1, 60])
def test_prefix_tree_equals_plain_python(spark, size):
    rng = random.Random(size)
    turn = lambda: (rng.choice(["user", ""]), rng.choice(["", "a b", "c"]))
    sequences = {i: tuple(turn() for _ in range(rng.randrange(5))) for i in range(size)}
    sequences |= {1000 + i: sequences[i] for i in range(0, size, 3)}
    rows = [(c, t or None, role or None, text or None, 0) for c, s in sequences.items() for t, (role, text) in enumerate(s)]
    ids = spark.createDataFrame([(c,) for c in sequences], "conv_id long")
    found = prefix_tree.prefix_tree(spark.createDataFrame(rows, TURNS), ids).collect()
    assert {(*r[:-1], tuple(r.ends)) for r in found} == (_plain_tree(sequences) if size else set()) and len(found) == len(set(map(str, found)))


def _shortest_path(letters: str) -> tuple[int, str]:
    """Cheapest and least edits by a search over (turns used, last role)."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, state = heappop(heap)
        if i == len(letters) and state in ("", "a"):
            return cost, audit
        if (i, state) in seen:
            continue
        seen.add((i, state))
        wanted = "a" if state == "u" else "u"
        heappush(heap, (cost + 3, audit + "I", i, wanted))
        if i < len(letters):
            letter = letters[i]
            heappush(heap, (cost + 4, audit + "D", i + 1, state))
            if letter != "x":
                cost += 3 * letter.isupper()
                if state == "" and letter in "sS":
                    heappush(heap, (cost, audit + "K", i + 1, "s"))
                same = letter.lower() == wanted
                heappush(heap, (cost if same else cost + 3, audit + ("K" if same else "R"), i + 1, wanted))


def test_cheapest_edits_equal_a_search():
    rng = random.Random(3)
    for _ in range(3000):
        letters = "".join(rng.choice("suaouaSUAOx") for _ in range(rng.randrange(9)))
        assert turn_repair.cheapest_edits(letters) == _shortest_path(letters)


def test_repaired_conversations_follow_the_pattern(spark):
    rows = [
        (1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hi!", 0), (1, 1, "user", "Hi!", 0), (1, 4, "user", "So?", 0),
        (2, None, None, " \n", 0), (3, 5, "tool", "no stop ", 0), (3, None, "user", "Why?", 0), (4, 1, "assistant", "A" * 200_000 + ".", 0),
    ]
    turns = spark.createDataFrame(rows, TURNS)
    marked = turn_repair.mark_turns(turns)
    audits = turn_repair.audit_turns(marked, spark.createDataFrame([(i,) for i in range(1, 6)], "conv_id long"))
    found = {r.conv_id: tuple(r)[1:-1] for r in audits.collect()}
    assert found == {
        1: (2, 0, 1, 0, 2, 7, "KKDR"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 0, 0, 1, 1, 6, "KR"), 4: (0, 0, 0, 0, 0, 3, "IK"), 5: (0, 0, 0, 0, 0, 0, ""),
    }
    repaired = turn_repair.repaired_turns(marked, audits).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.role, r.text[:9]) for r in repaired] == [
        (1, "system", "Be kind."), (1, "user", "Hi!"), (1, "assistant", "So?"), (3, "user", "Why?"), (3, "assistant", "no stop "),
        (4, "user", ""), (4, "assistant", "A" * 9),
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files_give_back_every_text(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 20_000)
    rng = random.Random(8)
    texts = [None, "", "İstanbul ΑΣ Σ\tdon't 1234 <|endoftext|>x é ́", "z\x1cy \x85a\x1f", "word, " * 40_000]
    texts += ["".join(rng.choice("abÉß ,.!'\n　漢5") for _ in range(rng.randrange(400))) for _ in range(200)]
    rows = [(5 * i - 50, text, "mine", 1) for i, text in enumerate(texts)] + [(20, texts[14], "mine", 1)]
    rng.shuffle(rows)
    documents = spark.createDataFrame(rows, "doc_id long, text string, path string, start int").repartition(4)
    index = token_files.write_token_files(documents, tokenizer, end=2, length=64)
    found = sorted(token_files.read_token_files(index).collect(), key=lambda r: r.start)
    plain, start = Tokenizer.from_file(tokenizer), 0
    for r, (doc_id, text, *_) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens) == (doc_id, start, len(ids)) and np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)

    files = [row.path for row in index.select("path").distinct().collect()]
    assert len(files) > 1
    masked = 0
    for path in files:
        table = pa.ipc.open_file(pa.memory_map(path.removeprefix("file:"))).read_all()
        assert table.schema.field("ids").type == pa.list_(pa.uint16(), 64)
        masked += sum(sum(mask) for mask in table["mask"].to_pylist())
    assert masked == start


def test_no_documents_give_no_token_files(spark, tokenizer):
    index = token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), tokenizer, end=2)
    assert token_files.read_token_files(index).withColumn("n", F.length("ids")).count() == 0

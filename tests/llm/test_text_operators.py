"""Operators on small made-up documents, against plain Python versions of their rules."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnwise.llm import contamination, line_dedup, mixing, near_duplicates, personal_data, quality

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, source string, kept_column string"


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, a null text, an empty text, a very long one, a null id, a repeated row."""
    rng = random.Random(1)
    base = _text(rng, 120)
    near = base.split(" ")
    near[60] = "changed"
    texts = [base, base, " ".join(near), None, "", "one", _text(rng, 30_000), _text(rng, 40) + "\n" + base]
    rows = [(i, text, "a" if i % 2 else None, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, _text(rng, 50), "b", None)], SCHEMA)


def test_near_duplicates_link_copies_and_near_copies(documents):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents).collect()}
    assert {found[i].class_id for i in (0, 1, 2)} == {0}
    assert found[1].text_id == 0 and found[2].text_id == 2
    assert found[0].n_links == found[2].n_links == 1 + 0 and found[3].class_id == 3
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 3, 4, 5, 6, 7]


def test_empty_tables_give_empty_results(documents):
    nothing = documents.limit(0)
    assert near_duplicates.near_duplicates(nothing).count() == 0
    assert line_dedup.drop_repeated_lines(nothing).count() == 0
    assert mixing.plan_mix(nothing).count() == 0
    assert contamination.find_benchmark_words(nothing, nothing.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_prefix_is_shortened_to_the_measured_recall():
    length = near_duplicates.prefix_length
    # Without similar texts chance decides; measured pairs then shorten the prefix or let it grow.
    assert length({}) == 4
    assert length({6: 1_000_000}) == 6
    assert length({6: 900_000, 5: 99_500, 3: 500}) == 5
    assert length({6: 900_000, 3: 90_000, 2: 10_000}) == 2


def test_neighbours_in_sorted_order_measure_shared_prefixes():
    """Made-up signatures; the pair of interest spans two batches."""
    one = np.arange(96, dtype=np.uint16).reshape(16, 6)
    near = one.copy()
    near[1:, 5] += 1000  # five of six values stay: a similarity of 0.83, prefixes of five
    far = near + np.uint16(5000)
    batches = [pa.RecordBatch.from_pydict({"signature": [x.tobytes() for x in part]}) for part in ([one, one], [near, far], [])]
    found = [row for batch in near_duplicates.shared_prefixes(iter(batches)) for row in batch.to_pylist()]
    assert found == [{"length": 5, "pairs": 1}]


def test_near_duplicates_equal_comparing_all_pairs(spark):
    """Made-up texts in groups, each text changed in some words, so that similarities spread around the threshold."""
    rng = random.Random(6)
    texts = []
    for _ in range(60):
        base = _text(rng, rng.choice([3, 30, 150, 300])).split(" ")
        for _ in range(8):
            text = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, 5])):
                text[rng.randrange(len(text))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(text))
    sets = [frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for w in (t.split(" ") for t in texts)]
    different = list(dict.fromkeys(sets))
    links = dict.fromkeys(different, 0)
    for i, a in enumerate(different):
        for b in different[:i]:
            if len(a & b) >= 0.8 * len(a | b):
                links[a] += 1
                links[b] += 1
    found = near_duplicates.near_duplicates(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA))
    counted = {r.doc_id: r.n_links for r in found.collect()}
    expected = {i: links[shingles] for i, shingles in enumerate(sets)}
    assert sum(expected.values()) > 500 and all(counted[i] <= n for i, n in expected.items())
    assert sum(counted.values()) >= 0.995 * sum(expected.values())


def _near(a: list[str], b: list[str]) -> bool:
    a, b = (a, b) if len(a) >= len(b) else (b, a)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_line_dedup_equals_comparing_all_lines(spark):
    rng = random.Random(2)
    lines = []
    for _ in range(150):
        line = [rng.choice("abc") for _ in range(rng.choice([1, 3, 5, 9, 10, 11, 12, 17, 18]))]
        if lines and rng.random() < 0.6:
            line = list(rng.choice(lines))
            at = rng.randrange(len(line))
            line[at : at + rng.choice([0, 1])] = rng.choice([[], ["z"]])
        lines.append(line or ["a"])
    rows = [(i, "\n".join(" ".join(line) for line in lines[3 * i : 3 * i + 3]), None, None) for i in range(50)]
    seen, expected = [], {}
    for i, text, *_ in rows:
        kept = []
        for line in (line.split(" ") for line in text.split("\n")):
            short = lambda other, line=line: min(len(line), len(other)) < line_dedup.MIN_WORDS
            if not any(line == other or not short(other) and _near(line, other) for other in seen):
                kept.append(" ".join(line))
                seen.append(line)
        expected[i] = "\n".join(kept)
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert {r.document.doc_id: r.text for r in found.collect()} == expected


def test_lines_stay_unless_a_line_that_stays_is_near(spark):
    words = "a b c d e f g h i j".split()
    chain = [" ".join(words), " ".join([*words[:9], "x"]), " ".join([*words[:8], "y", "x"])]
    lines = ["The meeting begins at 9", "The meeting begins at 10", *chain]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame([(i, line, None, None) for i, line in enumerate(lines)], SCHEMA))
    assert {r.document.doc_id for r in found.collect() if r.n_dropped} == {3}


def test_long_chains_of_near_lines_are_settled_in_few_rounds(spark, monkeypatch):
    """Made-up lines; each has one word other than the line before it."""
    monkeypatch.setattr(line_dedup, "ORDERED_ROUNDS", 1)
    rounds, stored = [], line_dedup.stored
    monkeypatch.setattr(line_dedup, "stored", lambda df, purpose: rounds.append(purpose) or stored(df, purpose))
    line, lines = [f"w{i}" for i in range(12)], []
    for i in range(80):
        line = [*line[: i % 12], f"new{i}", *line[i % 12 + 1 :]]
        lines.append(line)
    found = line_dedup.drop_repeated_lines(spark.createDataFrame([(i, " ".join(x), None, None) for i, x in enumerate(lines)], SCHEMA))
    gone = {r.document.doc_id for r in found.collect() if r.n_dropped}
    stay = [x for i, x in enumerate(lines) if i not in gone]
    assert lines[0] in stay and not any(_near(a, b) for a, b in zip(stay, stay[1:]))
    assert all(any(_near(lines[i], x) for x in stay) for i in gone)
    assert rounds.count("judged-lines") < 12


def _split_words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def _benchmark_words(text: str, items: dict[str, str]) -> tuple[set[int], set[str]]:
    """Plain search for every window of every item."""
    words, hits, found = _split_words(text), set(), set()
    for item, own in ((item, _split_words(own)) for item, own in items.items()):
        n = min(len(own), contamination.WINDOW_WORDS)
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hits.update(range(i, i + n))
                found.add(item)
    return hits, found


@pytest.mark.parametrize("equal_hashes", [False, True])
def test_benchmark_search_equals_plain_search(monkeypatch, equal_hashes):
    """Made-up texts of few words, so that windows recur; also where all windows share one hash."""
    if equal_hashes:
        plain = contamination.words.hash_windows
        monkeypatch.setattr(contamination.words, "hash_windows", lambda *a: (plain(*a)[0], plain(*a)[1] * np.uint64(0)))
    rng = random.Random(8)
    some = lambda n: "".join(rng.choice(["a", "B", "É", "ß1"]) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    long = [some(14) for _ in range(5)]
    items = {str(i): text for i, text in enumerate([*long, long[0], some(7), some(3) + "rare", "", "--"])}
    pieces = [" ".join(_split_words(text)) for text in items.values()]
    index = contamination.WindowIndex(pa.array(pieces), list(items))
    texts = [some(rng.randrange(40)) + rng.choice([*items.values()]) + some(5) for _ in range(60)] + ["", None, long[1][:9]]
    for text, row in zip(texts, contamination.scan(pa.array(texts), index).to_pylist(), strict=True):
        hits, found = _benchmark_words(text or "", items)
        assert (set(row["hits"]), row["items"]) == (hits, sorted(found))


def test_benchmark_words_are_found_in_one_or_more_blocks(spark, documents):
    rng = random.Random(3)
    passage = _text(rng, 14)
    rows = [(100, f"Start, {passage.upper()}! end", "a", None), (101, passage[:20], "a", None), (102, None, "a", None)]
    texts = documents.unionByName(spark.createDataFrame(rows, SCHEMA))
    benchmark = spark.createDataFrame([(7, passage), (8, "never there"), (9, None), (None, "")], "item_id long, text string")
    for block in (200_000, 2):
        found = contamination.find_benchmark_words(texts, benchmark, block_windows=block).collect()
        hits = {r.document.doc_id: (sorted(r.found.hits), r.found["items"]) for r in found if r.found.hits}
        assert hits == {100: (list(range(1, 15)), ["7"])}
    assert contamination.drop_contaminated(texts, benchmark).count() == texts.count() - 1
    for block in (200_000, 2):
        cut = {r.doc_id: r.text for r in contamination.cut_passages(texts, benchmark, block_windows=block).collect()}
        assert cut[100] == "Start, ! end" and cut[102] is None


def test_mix_meets_targets_with_whole_documents(documents):
    # Rows that stand twice, and columns named like those of the mix.
    documents = documents.union(documents.limit(7)).withColumn("mix_shard", F.lit("mine")).withColumn("size", F.lit(-1))
    plan = mixing.plan_mix(documents, words_per_shard=3000).collect()
    by_source = {}
    for r in plan:
        assert r.taken == r.size * len(r.draws) <= 2 * r.size
        source = by_source.setdefault(r.source, [r.target, 0, 0])
        source[1] += r.taken * r.copies
        source[2] = max(source[2], r.size * r.copies)
    assert all(abs(target - taken) <= largest / 2 + 1 for target, taken, largest in by_source.values())
    mixed = mixing.mix_documents(documents, words_per_shard=3000)
    assert mixed.select("mix_shard").distinct().count() > 1 and set(mixed.columns) == {*documents.columns, "mix_pass"}
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(taken for _, taken, _ in by_source.values())
    assert mixed.select("text").exceptAll(documents.union(documents).select("text")).isEmpty()
    again = mixing.mix_documents(mixed, words_per_shard=3000)
    assert again.columns == mixed.columns and again.count() > 0


def test_splitting_tree_deals_every_block_once():
    quotas = np.array([1000, 10, 0, 37])
    dealt = mixing.split_quotas(quotas, 7, np.random.default_rng(1))
    assert (dealt.sum(0) == quotas).all() and np.ptp(dealt.sum(1)) <= 2


def test_quality_counts_equal_plain_rules():
    texts = ["a b c d e x a b c d e", "l one\nl one\n\n \nl two", None, "", "é# <b>|" * 50]
    found = quality._measure_column(pa.array(texts))
    for text, counts in zip(texts, found, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if line.strip()]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        assert counts.tolist()[:5] == [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)]


def test_quality_sample_takes_a_repeated_id_once(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng, 150 + 5 * i), "a", None) for i in range(40)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(40)], "doc_id long, quality int")
    once, often = (quality.fit_forest(spark.createDataFrame(r, SCHEMA), labels) for r in (rows, rows + rows[1:2] * 200))
    assert all(np.array_equal(x, y) for x, y in zip(once, often, strict=True))


def test_quality_forest_separates_held_out_rows(spark, data_root):
    folder = f"{data_root}/sf0.1"
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    forest = quality.fit_forest(documents, labels.where("doc_id % 2 = 0"))
    judged = quality.judge_documents(documents, forest).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.1


def test_personal_data_equals_patterns_on_random_text():
    """Made-up fragments of addresses and numbers in random order."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    valid = {
        "email": lambda m: True,
        "ip": lambda m: all(int(part) <= 255 for part in m.split(".")),
        "phone": lambda m: 9 <= sum(c.isdigit() for c in m) <= 15,
    }
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choice(["1", "92", ".", " ", "-", "+", "@", "a", "b.c", "(", "10.0.0", "é"]) for _ in range(25))
        expected = {(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid[k](m[0])}
        assert {s for s in personal_data.find_spans(text) if s[0] in patterns} == expected
    assert ("card", 5, 24) in personal_data.find_spans("card 4111 1111 1111 1111")


def test_accounts_are_found_in_the_forms_people_write():
    """Made-up account numbers; the IBANs are the usual public examples."""
    found = lambda text: [text[start:end] for kind, start, end in personal_data.find_spans(text) if kind == "account"]
    assert found("IBAN: DE89 3704 0044 0532 0130 00 BIC X") == ["DE89 3704 0044 0532 0130 00"]
    assert found("IBAN DE89370400440532013000, please") == ["DE89370400440532013000"]
    assert found("iban GB82 WEST 1234 5698 7654 32") == ["GB82 WEST 1234 5698 7654 32"]
    assert found("My account number 12345678 and Account: ab12cd34") == ["12345678", "ab12cd34"]
    assert found("IBAN DE88 3704 0044 0532 0130 00. On account of 123456789 people, 98765432 accounts in 2021") == []

"""Near-duplicate documents: an n-gram Jaccard join over a MinHash LSH forest.

Documents with the same set of word shingles form one text.  Every text gets a signature in
each tree of the forest, a row of MinHash values written so that signatures sort like the paths
of a prefix trie.  Texts that share a prefix in some tree are candidates.

How long that prefix may be is measured: all texts are sorted by their signature in the first
tree, which brings similar ones together, and the other trees show how many of these neighbours
would have been found by each prefix length.  The prefix is shortened until the target recall is
reached.  Candidate sets are then compared exactly, in blocks, so that neither a task nor an
intermediate table holds all pairs of a large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm import words
from churnwise.llm.components import connected_components
from churnwise.llm.storage import stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 16
LONGEST_PREFIX = 6
TARGET_RECALL = 0.999
#: Recall is measured on neighbours whose similarity exceeds the threshold by less than this:
#: they are the hardest to find.
HARDEST = 0.05
#: Pairs right at the threshold, with the recall that chance gives them, that count beside the
#: measured ones.  They decide where few texts are similar.
ASSUMED_PAIRS = 1000
#: Texts, and shingles, that one side of a block comparison holds on average at most.
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 1_000_000


def shared_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each signature of a sorted run with the next one: how many of the hardest pairs
    share a prefix of which ``length`` at most, in any tree but the one they are sorted by."""
    last = np.empty((0, TREES, LONGEST_PREFIX), np.uint16)
    for batch in batches:
        signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16)
        run = np.concatenate([last, signatures.reshape(-1, TREES, LONGEST_PREFIX)])
        last = run[-1:]
        equal = (run[1:] == run[:-1])[:, 1:]
        similarity = equal.mean((1, 2))
        hardest = equal[(similarity >= THRESHOLD) & (similarity < THRESHOLD + HARDEST)]
        lengths, pairs = np.unique(np.logical_and.accumulate(hardest, 2).sum(2).max(1), return_counts=True)
        yield pa.RecordBatch.from_pydict({"length": lengths.astype(np.int64), "pairs": pairs.astype(np.int64)})


def prefix_length(shared: dict[int, int], recall: float = TARGET_RECALL) -> int:
    """Shorten the matched prefix until the share of pairs found reaches ``recall``.

    ``shared`` counts measured pairs by the longest prefix they have in common in some tree.
    """
    length = LONGEST_PREFIX
    while length > 1:
        assumed = ASSUMED_PAIRS * (1 - (1 - THRESHOLD**length) ** (TREES - 1))
        found = sum(pairs for longest, pairs in shared.items() if longest >= length)
        if found + assumed >= recall * (sum(shared.values()) + ASSUMED_PAIRS):
            break
        length -= 1
    return length


def measure_prefix_length(sketches: DataFrame) -> int:
    """The prefix length that the signatures of all texts call for.

    Ranges of the sorted order are dealt to tasks; the row number keeps copies from sharing one range.
    """
    lead = F.substring("signature", 1, 2 * LONGEST_PREFIX)
    order = [lead.alias("lead"), F.col("key.a").alias("tie"), F.monotonically_increasing_id().alias("row")]
    rows = sketches.filter("key is not null").select(*order, "signature")
    neighbours = rows.repartitionByRange("lead", "tie", "row").sortWithinPartitions("lead", "tie", "row").select("signature")
    found = neighbours.mapInArrow(shared_prefixes, "length long, pairs long").groupBy("length").agg(F.sum("pairs"))
    return prefix_length(dict(found.collect()))  # a row per length


def shingle_sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per piece of the column: each text's number of distinct shingles, and these as sorted
    hashes text by text.  One to four words make a single shingle; no word makes none."""
    for texts in words.pieces(column, lower=True):
        found = words.find_words(texts, words.ALPHANUMERIC)
        hashes = words.hash_spans(texts.data, found.starts, found.ends)
        at, shingles = words.hash_windows(hashes, found.text, SHINGLE_WORDS)
        owner = found.text[at]
        for length in range(1, SHINGLE_WORDS):
            if (found.per_text == length).any():
                at, short = words.hash_windows(hashes, found.text, length)
                whole = found.per_text[found.text[at]] == length
                owner = np.concatenate([owner, found.text[at][whole]])
                shingles = np.concatenate([shingles, short[whole]])
        order = np.lexsort((shingles, owner))
        owner, shingles = owner[order], shingles[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
        yield np.bincount(owner[new], minlength=len(found.per_text)), shingles[new]


def _signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each text's MinHash values, tree by tree, as 16-bit numbers whose bytes sort like them."""
    factors = words.mix(np.arange(1, TREES * LONGEST_PREFIX + 1, dtype=np.uint64)) | np.uint64(1)
    values = np.empty((len(starts), len(factors)), ">u2")
    for i, factor in enumerate(factors):
        low = np.minimum.reduceat((shingles ^ (factor >> np.uint64(7))) * factor, starts)
        values[:, i] = words.mix(low) >> np.uint64(48)
    return values


def sketch(column: pa.Array) -> pa.Array:
    """Per text: a 128-bit key of its shingle set, the set's size and its signature in all trees.
    A text without words has a null sketch."""
    sizes, keys, signatures = [], [], []
    for size, shingles in shingle_sets(column):
        sizes.append(size)
        if len(shingles):
            starts = (np.cumsum(size) - size)[size > 0]
            keys.append(np.column_stack([np.add.reduceat(words.mix(shingles ^ np.uint64(salt)), starts) for salt in (1, 2)]))
            signatures.append(_signatures(shingles, starts))
    size = np.concatenate(sizes) if sizes else np.empty(0, np.int64)
    key, signature = np.zeros((len(size), 2), np.int64), np.zeros((len(size), TREES * LONGEST_PREFIX), ">u2")
    if keys:
        key[size > 0] = np.concatenate(keys).view(np.int64)
        signature[size > 0] = np.concatenate(signatures)
    width = pa.binary(2 * TREES * LONGEST_PREFIX)
    signature = pa.FixedSizeBinaryArray.from_buffers(width, len(size), [None, pa.py_buffer(signature.tobytes())])
    key = pa.StructArray.from_arrays([pa.array(key[:, 0]), pa.array(key[:, 1])], ["a", "b"])
    columns = [key, pa.array(size, pa.int64()), signature.cast(pa.binary())]
    return pa.StructArray.from_arrays(columns, ["key", "size", "signature"], mask=pa.array(size == 0))


def compare_block(group: pa.Table) -> pa.Table:
    """Links of one block pair of a bucket: per text its number of links and one text it hangs
    together with.

    A pair counts only in the first tree whose bucket holds both, so links add up over buckets.
    """
    keys = np.column_stack([group["key"].combine_chunks().field(name).to_numpy() for name in ("a", "b")])
    # Rows that repeat an id and text bring the same text more than once.
    group = group.take(np.sort(np.unique(keys, axis=0, return_index=True)[1])).combine_chunks()
    first, second, tree = (group[name][0].as_py() for name in ("first", "second", "tree"))
    block = group["block"].to_numpy()
    shingles = group["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    known, numbers = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
    earlier = group["trees"].combine_chunks().flatten().to_numpy().reshape(len(block), TREES)[:, :tree]
    links, root = np.zeros(len(block), np.int64), np.arange(len(block))
    marked = np.zeros(len(known), bool)
    for i in np.flatnonzero(block == first):
        others = block == second
        if first == second:
            others = others & (np.arange(len(block)) > i)
        others = np.flatnonzero(others & (sizes >= THRESHOLD * sizes[i]) & (sizes[i] >= THRESHOLD * sizes))
        others = others[~(earlier[others] == earlier[i]).any(1)]
        if not len(others):
            continue
        own = numbers[starts[i] : starts[i] + sizes[i]]
        marked[own] = True
        if 4 * len(others) < len(block):
            shared = np.array([np.count_nonzero(marked[numbers[starts[j] : starts[j] + sizes[j]]]) for j in others])
        else:
            shared = np.add.reduceat(marked[numbers], starts, dtype=np.int64)[others]
        marked[own] = False
        linked = others[shared >= THRESHOLD * (sizes[i] + sizes[others] - shared) - 1e-9]
        if len(linked):
            links[i] += len(linked)
            links[linked] += 1
            joined = np.unique(root[np.append(linked, i)])
            root[np.isin(root, joined)] = joined[0]
    keys = group["key"].combine_chunks()
    return pa.table({"key": keys, "links": links, "root": keys.take(pa.array(root))}).filter(pa.array(links > 0))


def _similar_texts(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """Links and hangs-together edges of ``texts`` (key, size, trees, text)."""
    entries = texts.select("key", "size", F.posexplode("trees").alias("tree", "bucket"))
    member = [F.bit_xor(F.xxhash64("key", F.lit(salt))).alias(f"members_{salt}") for salt in (1, 2)]
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES))
    buckets = (
        entries.groupBy("tree", "bucket")
        .agg(F.count("*").alias("n"), blocks.cast("int").alias("blocks"), *member)
        .filter("n > 1")
        # Buckets with the same texts need one comparison, in the first of their trees.
        .groupBy("n", "members_1", "members_2")
        .agg(F.min(F.struct("tree", "bucket", "blocks")).alias("b"))
        .select("b.*")
    )
    own = F.pmod(F.xxhash64("key", F.lit(3)), "blocks").cast("int")
    places = (
        entries.join(buckets, ["tree", "bucket"])
        .groupBy("key")
        .agg(F.collect_list(F.struct("tree", "bucket", "blocks", own.alias("block"))).alias("places"))
    )

    @F.arrow_udf("array<bigint>")
    def shingles(column: pa.Array) -> pa.Array:
        parts = list(shingle_sets(column))
        offsets = np.concatenate([[0], *(size for size, _ in parts)]).cumsum().astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([s for _, s in parts]).view(np.int64))

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").alias("r")
    wanted = texts.join(places, "key").select("key", "trees", "places", F.col("text.doc_id"), F.col("text.text_hash")).alias("w")
    same = F.col("r.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("r.text_hash") == F.col("w.text_hash"))
    return (
        rows.join(wanted, same)
        .select("key", "trees", "places", shingles("text").alias("shingles"))
        .select("key", "trees", "shingles", F.inline("places"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
        .groupBy("tree", "bucket", "first", "second")
        .applyInArrow(compare_block, "key struct<a:bigint,b:bigint>, links bigint, root struct<a:bigint,b:bigint>")
    )


def _classes(documents: DataFrame) -> DataFrame:
    """Per document its ``place`` (doc_id and text hash, nulls last), the first place with the
    same shingles (``text``), the first place of its class (``class``) and ``n_links``."""

    @F.arrow_udf("struct<key:struct<a:bigint,b:bigint>,size:bigint,signature:binary>")
    def sketched(column: pa.Array) -> pa.Array:
        return sketch(column)

    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.xxhash64("text").alias("text_hash"))
    rows = stored(documents.select(place.alias("place"), sketched("text").alias("s")).select("place", "s.*"), "sketches")
    length = measure_prefix_length(rows)
    prefixes = [F.substring("signature", 1 + 2 * LONGEST_PREFIX * tree, 2 * length) for tree in range(TREES)]
    texts = (
        rows.filter("key is not null")
        .withColumn("trees", F.array(*[F.xxhash64(prefix) for prefix in prefixes]))
        .groupBy("key")
        .agg(F.min("place").alias("text"), F.max("size").alias("size"), F.min("trees").alias("trees"))
    )
    similar = stored(_similar_texts(documents, texts), "links")
    links = similar.groupBy("key").agg(F.sum("links").alias("n_links"))
    roots = connected_components(similar.select(F.col("key").alias("a"), F.col("root").alias("b")))
    linked = roots.withColumnRenamed("node", "key").join(links, "key").join(texts.select("key", "text"), "key")
    first = linked.groupBy("root").agg(F.min("text").alias("class"))
    linked = linked.join(first, "root").select("key", "n_links", "class")
    named = texts.select("key", "text").join(linked, "key", "left")
    return rows.join(named, "key", "left").select(
        "place",
        F.coalesce("text", "place").alias("text"),
        F.coalesce("class", "text", "place").alias("class"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: ``class_id``, the smallest doc_id among all documents linked to it
    directly or through others; ``text_id``, the smallest doc_id with the same shingles;
    ``n_links``, the number of other texts that are similar.

    A document without words is alone in its class.  Null ids are allowed and sort last.
    """
    return _classes(documents).select(
        "place.doc_id", F.col("class.doc_id").alias("class_id"), F.col("text.doc_id").alias("text_id"), "n_links"
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest id, all columns unchanged; of rows
    that repeat an id and text one stays."""
    first = _classes(documents).filter(F.col("place") == F.col("class")).select("place.*").distinct().alias("f")
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64("text").alias("text_hash")).alias("r")
    same = F.col("document.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("r.text_hash") == F.col("f.text_hash"))
    copies = Window.partitionBy("f.doc_id", "f.text_hash").orderBy("f.text_hash")
    return rows.join(first, same).withColumn("copy", F.row_number().over(copies)).filter("copy = 1").select("document.*")

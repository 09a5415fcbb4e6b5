"""Mixing sources to target weights.

Sources share a multiple of the corpus by weight, none above a limit of repeats.  Each
source is cut into blocks of whole documents in random order; the mix draws as many passes
over the blocks as its target asks for, the last pass ending with the document that comes nearest
to it; documents are taken whole.  The number
of blocks that each output shard gets from each source comes from a splitting tree: shards
are halved again and again, and the sources' quotas with them by the multivariate
hypergeometric law.  The shards then take disjoint stretches of each source's permuted
blocks and order their documents at random.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.storage import stored
from churnwise.sources.tables import new_run_folder

WEIGHTS = (3, 1, 2)
CORPUS_SHARE = 1.5
MAX_REPEATS = 2
#: Words of the mix that one output shard gets, about 300 MB of text.
WORDS_PER_SHARD = 50_000_000
#: Blocks, over all sources, for each output shard.
BLOCKS_PER_SHARD = 128
#: The driver deals so many quotas at most, one for each shard and class of sources.  Each source is
#: a class of its own while there are fewer.
MAX_QUOTAS = 1 << 22
MAX_CLASSES = 4096
#: Quotas written at once to the table through which they reach the tasks.
_QUOTAS_PER_WRITE = 100_000
_QUOTA = "class:int,from:bigint,to:bigint,shard:int"


def word_count(text: Column) -> Column:
    """Number of words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, classes: int = MAX_CLASSES) -> DataFrame:
    """Target words of each source (columns ``source``, ``source_size``).

    Weights repeat over the sources in code point order, null last.  A source whose share
    exceeds its limit is held there and the others share the excess: the common level is the
    highest that results from holding the k sources that reach their limit first.  The
    windows run over one row per source.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(everything.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), F.pmod(rank, F.lit(len(WEIGHTS))))
    limit = MAX_REPEATS * F.col("source_size")
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), "rank")
    held = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything)
    return (
        sizes.withColumns({"rank": rank, "weight": weight, "limit": limit})
        .withColumn("level", (CORPUS_SHARE * total - held) / sharing)
        .withColumn("target", F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target", F.pmod("rank", F.lit(classes)).alias("class"))
    )


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal each class's blocks to the shards, exactly: one row per shard."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    part = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(part, left, rng), split_quotas(quotas - part, shards - left, rng)])


def _shard_of_draws(draws: DataFrame, shards: int, seed: int) -> DataFrame:
    """Shard of every block draw (source, class, block, pass)."""
    counts = {row["class"]: row["count"] for row in draws.groupBy("class").count().collect()}  # MAX_CLASSES rows at most
    classes = sorted(counts)
    dealt = split_quotas(np.array([counts[c] for c in classes], np.int64), shards, np.random.default_rng(seed))
    ends = np.cumsum(dealt, 0)
    stretches = [
        {"class": c, "from": int(ends[s, i] - dealt[s, i]), "to": int(ends[s, i]) - 1, "shard": s}
        for i, c in enumerate(classes)
        for s in range(shards)
        if dealt[s, i]
    ]
    # Written in parts, so that no plan holds all quotas; the first part is there even if it is empty.
    spark, path = draws.sparkSession, new_run_folder(draws.sparkSession, "quotas")
    for at in range(0, max(1, len(stretches)), _QUOTAS_PER_WRITE):
        part = F.from_json(F.lit(json.dumps(stretches[at : at + _QUOTAS_PER_WRITE])), f"array<struct<{_QUOTA}>>")
        spark.range(1).select(F.inline(part)).write.mode("append").parquet(path)
    table = spark.read.schema(_QUOTA.replace(":", " ")).parquet(path)
    slots = table.select("class", F.explode(F.sequence("from", "to")).alias("turn"), "shard")
    permuted = Window.partitionBy("class").orderBy(F.xxhash64("source", "block", "pass", F.lit(seed)), "source", "block", "pass")
    turn = (F.row_number().over(permuted) - 1).cast("long")
    return draws.withColumn("turn", turn).join(slots, ["class", "turn"]).select("source", "block", "pass", "shard")


def plan_mix(documents: DataFrame, words_per_shard: int = WORDS_PER_SHARD, seed: int = 11) -> DataFrame:
    """One row per document: doc_id, text_hash, source, size, source_size, target, the words
    taken in all (``taken``) and ``draws``: pass, shard and words of each time it is taken.

    Words taken from a source differ from its target by half a document at most.  Rows that are
    equal in doc_id, source and text are taken together, and the plan has one row for them with
    their number, ``copies``.  Null texts have no words and are not taken.  An empty table gives an
    empty plan.
    """
    sized = stored(
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", word_count(F.col("text")).alias("size"))
        .groupBy("doc_id", "text_hash", "source", "size")
        .agg(F.count("*").alias("copies"), (F.col("size") * F.count("*")).alias("words")),
        "sizes",
    )
    words = sized.agg(F.sum("words")).first()[0] or 0
    shards = max(1, math.ceil(CORPUS_SHARE * words / words_per_shard))
    by_source = sized.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = source_targets(by_source, min(MAX_CLASSES, max(1, MAX_QUOTAS // shards)))
    total = F.sum("source_size").over(Window.partitionBy())
    n_blocks = F.greatest(F.ceil(F.col("source_size") * shards * BLOCKS_PER_SHARD / total), F.lit(1))
    sources = stored(sources.withColumn("n_blocks", n_blocks), "sources").withColumnRenamed("source", "name")
    order = F.xxhash64("doc_id", "text_hash", F.lit(seed))
    rows = sized.join(sources, sized["source"].eqNullSafe(sources["name"])).drop("name").withColumn("order", order)
    rows = rows.withColumn("block", F.pmod("order", "n_blocks"))

    passes = F.when(F.col("source_size") > 0, F.floor(F.floor("target") / F.col("source_size"))).otherwise(0)
    blocks = rows.groupBy("source", "block").agg(
        F.sum("words").alias("block_size"), *[F.first(c).alias(c) for c in ("source_size", "target", "class")]
    )
    before = F.sum("block_size").over(Window.partitionBy("source").orderBy("block")) - F.col("block_size")
    blocks = blocks.withColumn("passes", passes.cast("int")).withColumn(
        "rest", F.floor("target") - F.col("passes") * F.col("source_size") - before
    )
    draws = blocks.filter("block_size > 0").select(
        "source", "class", "block", F.explode(F.sequence(F.lit(0), F.col("passes"))).alias("pass"), "passes", "rest"
    )
    draws = stored(draws.filter("pass < passes or rest > 0").select("source", "class", "block", "pass"), "draws")
    placed = _shard_of_draws(draws, shards, seed).groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("places"))
    blocks = blocks.select("source", "block", "passes", "rest").alias("b").join(
        placed.alias("p"), F.col("b.source").eqNullSafe(F.col("p.source")) & (F.col("b.block") == F.col("p.block")), "left"
    ).select("b.*", "places")

    in_block = Window.partitionBy("source", "block").orderBy("order", "doc_id", "text_hash", "size")
    start = F.sum("words").over(in_block.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")
    # The last pass takes a document if it comes nearer to the target with it than without.
    extra = F.coalesce((F.col("size") > 0) & (2 * (F.col("rest") - F.col("start")) >= F.col("words")), F.lit(False))
    taken = F.filter(F.coalesce("places", F.array()), lambda d: (F.col("size") > 0) & ((d["pass"] < F.col("passes")) | extra))
    same = F.col("r.source").eqNullSafe(F.col("b.source")) & (F.col("r.block") == F.col("b.block"))
    return (
        rows.withColumn("start", start)
        .alias("r")
        .join(blocks.alias("b"), same)
        .select(
            "doc_id", "text_hash", "r.source", "size", "copies", "source_size", "target", (F.size(taken) * F.col("size")).alias("taken"), taken.alias("draws")
        )
    )


def mix_documents(documents: DataFrame, words_per_shard: int = WORDS_PER_SHARD, seed: int = 11) -> DataFrame:
    """The mixed corpus: all columns of ``documents``, once for each time a document is taken,
    with ``mix_shard`` and ``mix_pass``, which replace columns of these names.  A shard's rows stand
    together in random order."""
    plan = plan_mix(documents, words_per_shard, seed).filter(F.size("draws") > 0).select("doc_id", "text_hash", "source", "draws").alias("p")
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64("text").alias("text_hash")).alias("r")
    same = (
        F.col("document.doc_id").eqNullSafe(F.col("p.doc_id"))
        & (F.col("r.text_hash") == F.col("p.text_hash"))
        & F.col("document.source").eqNullSafe(F.col("p.source"))
    )
    drawn = rows.join(plan, same).select("document", F.explode("draws").alias("draw"))
    order = F.xxhash64("document.doc_id", "draw.pass", F.lit(seed + 1))
    placed = drawn.repartition("draw.shard").sortWithinPartitions("draw.shard", order, "draw.pass")
    new = {"mix_shard": F.col("draw.shard"), "mix_pass": F.col("draw.pass")}
    kept = [F.col("document")[c].alias(c) for c in documents.columns if c not in new]
    return placed.select(*kept, *[column.alias(name) for name, column in new.items()])

"""Line deduplication across documents, tolerating one changed word in ten or more.

A line is dropped if an earlier line that stays is equal to it, or if both have at least
:data:`MIN_WORDS` words and are at most one word apart (changed, added or left out).  In
shorter lines one word, such as a number, can be all that a line tells.  Near-equal lines are found by their
deletion neighbourhood: each line emits a hashed key for every way to leave out one word,
and equal keys are joined.  Words are what single blanks separate.

Lines one word apart agree in their first or in their last half, so only lines that share
such an end with another line emit their variants; that loses no pair.

In a chain of lines, each near the next only, whether a line stays hangs on all lines before it.
A chain is followed over :data:`ORDERED_ROUNDS` rounds, two lines each.  What is left of a longer
one is settled in a random order, in rounds that grow with the logarithm of its length: there too
a line goes only if a near line stays, but that line may come later.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import stored

MIN_WORDS = 10
#: Rounds in which the earliest of near lines stays, before chance decides.
ORDERED_ROUNDS = 8
_MASK = (1 << 62) - 1


def _end_keys(line: Column, n_words: Column) -> list[Column]:
    """Hashes of the line's first and last w words, with w the power of two that fits twice
    beside one more word.  A line of just 2w + 1 words has its ends of w / 2 words as well, to
    meet lines that are one word shorter."""
    half = F.floor((n_words - 1) / 2)
    words = F.expr("1L") * F.pow(F.lit(2), F.length(F.bin(half)) - 1).cast("int")
    edge = (n_words == 2 * words + 1) & (n_words > MIN_WORDS)
    keys = []
    for size, usable in ((words, n_words >= MIN_WORDS), (words / 2, edge)):
        for side in (1, -1):
            count = (side * size).cast("int")
            keys.append(F.when(usable, F.xxhash64(count, F.call_function("substring_index", line, F.lit(" "), count))))
    return keys


def _place() -> Column:
    """Where a line stands, in the order that tells the earliest."""
    return F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash", "line_no")


def _occurrences(documents: DataFrame) -> DataFrame:
    """One row per non-blank line: 96-bit line key, place (by doc_id, nulls last) and text."""
    lines = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.filter(F.btrim("line", F.lit(" \t\r\v\f")) != "").select(
        F.xxhash64("line").alias("a"), F.hash("line").alias("b"), _place().alias("place"), "line"
    )


def _variants(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keys of ``lines`` (place, line, sides): for a changed word, and for a word left out.

    A line that shares only its start with others differs from them after its first quarter,
    one that shares only its end before its last quarter; other words are not left out.

    ``changed`` keys tell the word's position and all other words, so lines with equal keys
    are all one word apart.  ``shorter`` keys are free of order; they join a line without one
    word (``full`` false) to the whole of a shorter line (``full`` true).
    """
    words = F.split("line", " ")
    mask = F.lit(_MASK)
    total = lambda hashes: F.aggregate(hashes, F.lit(0).cast("long"), lambda sum_, h: (sum_ + h).bitwiseAND(mask))
    half = F.lit(_MASK >> 1)
    quarter = F.greatest(F.floor((F.size("h") - 2) / 4), F.lit(0)).cast("int")
    first = F.when(F.array_contains("sides", 1), 0).otherwise(quarter)
    last = F.size("h") - F.when(F.array_contains("sides", 0), 0).otherwise(quarter)
    left_out = F.slice("h", first + 1, last - first)
    placed = lines.select("place", "sides", F.transform(words, lambda w, i: F.xxhash64(w, i).bitwiseAND(half)).alias("h"))
    changed = placed.select("place", F.size("h").alias("n"), total(F.col("h")).alias("sum"), first.alias("first"), left_out.alias("h")).select(
        "place", "n", "sum", "first", F.posexplode("h").alias("i", "x")
    ).select("place", F.xxhash64("n", F.col("i") + F.col("first"), (F.col("sum") - F.col("x")).bitwiseAND(mask)).alias("variant"))
    loose = lines.select("place", "sides", F.transform(words, lambda w: F.xxhash64(w).bitwiseAND(half)).alias("h"))
    loose = loose.select("place", F.size("h").alias("n"), left_out.alias("h"), total(F.col("h")).alias("sum"))
    whole = F.array(F.struct(F.lit(True).alias("full"), F.xxhash64("n", "sum").alias("variant")))
    less = lambda x: F.xxhash64(F.col("n") - 1, (F.col("sum") - x).bitwiseAND(mask))
    without = F.transform(F.array_distinct("h"), lambda x: F.struct(F.lit(False).alias("full"), less(x).alias("variant")))
    return changed, loose.select("place", F.inline(F.concat(whole, without)))


def one_word_apart(left: Column, right: Column) -> Column:
    """Whether two arrays of words differ by at most one word changed, added or left out."""
    longer = F.when(F.size(left) >= F.size(right), left).otherwise(right)
    shorter = F.when(F.size(left) >= F.size(right), right).otherwise(left)
    gap = F.size(longer) - F.size(shorter)
    at = F.coalesce(
        F.array_position(F.zip_with(longer, shorter, lambda x, y: ~x.eqNullSafe(y)), True), F.size(longer).cast("long")
    )
    at = F.when(at == 0, F.size(longer)).otherwise(at).cast("int")
    rest = lambda words, skip: F.slice(words, at + skip, F.greatest(F.size(words) - at - skip + 1, F.lit(0)))
    return (gap <= 1) & (rest(longer, F.lit(1)) == rest(shorter, F.lit(1) - gap))


def _later_than_kept(members: DataFrame) -> DataFrame:
    """Places of the lines to drop, given groups (group, place) of lines that are all near each
    other: those that share a group with an earlier line that stays.

    In each round the lines that come first in all their groups stay, and the rest of these
    groups goes; what is left is judged again without them.  After :data:`ORDERED_ROUNDS` rounds
    a new random order in each round tells which line comes first.
    """
    dropped = members.select("place").limit(0)
    for number in count():
        if members.isEmpty():
            return dropped
        chance = F.min_by("place", F.xxhash64("place", F.lit(number)))
        first = members.groupBy("group").agg((F.min("place") if number < ORDERED_ROUNDS else chance).alias("first"))
        leads = F.col("place") == F.col("first")
        judged = stored(members.join(first, "group").withColumn("leads", leads), "judged-lines")
        kept = judged.groupBy("place").agg(F.bool_and("leads").alias("stays")).filter("stays").select(F.col("place").alias("first"))
        gone = stored(judged.filter("not leads").join(kept, "first", "left_semi").select("place").distinct(), "dropped-lines")
        dropped = dropped.union(gone)
        settled = kept.select(F.col("first").alias("place")).union(gone)
        members = stored(members.join(settled, "place", "left_anti"), "open-lines")


def _near_lines(documents: DataFrame, distinct: DataFrame) -> DataFrame:
    """Keys (a) of the distinct lines that have an earlier line one word apart that stays."""
    ends = distinct.select("doc_id", "text_hash", "line_no", F.inline("ends"))
    shared = ends.groupBy("end").count().filter("count > 1").select("end")
    wanted = ends.join(shared, "end", "left_semi").groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("line_no", "side")).alias("wanted"))
    # Line numbers, each with the ends (0: start, 1: end) it shares.
    sides = lambda i: F.transform(F.filter("wanted", lambda w: w["line_no"] == i), lambda w: w["side"])
    numbers = F.array_distinct(F.transform("wanted", lambda w: w["line_no"]))
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").alias("t")
    same = F.col("t.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("t.text_hash") == F.col("w.text_hash"))
    line = F.get("lines", F.col("line_no"))
    lines = stored(
        texts.join(wanted.alias("w"), same)
        .select("t.doc_id", "t.text_hash", F.split("text", "\n").alias("lines"), F.explode(numbers).alias("line_no"), "wanted")
        .select(sides(F.col("line_no")).alias("sides"), F.xxhash64(line).alias("a"), _place().alias("place"), line.alias("line")),
        "lines",
    )
    changed, shorter = _variants(lines)
    first = changed.groupBy("variant").agg(F.min("place").alias("early"), F.count("*").alias("n")).filter("n > 1")
    pairs = changed.join(first, "variant").filter("early < place").select("place", "early", "variant")
    full, part = shorter.filter("full").alias("f"), shorter.filter("not full").alias("p")
    added = full.join(part, "variant").select(
        F.greatest("f.place", "p.place").alias("place"), F.least("f.place", "p.place").alias("early")
    ).distinct()
    # Lines that differ in the same word are one group; a word left out makes a group of two.
    added = added.withColumn("variant", F.xxhash64("place", "early"))
    words = lines.dropDuplicates(["a"]).select("a", "place", F.split("line", " ").alias("words"))
    near = stored(
        pairs.union(added)
        .distinct()
        .join(words.select("place", F.col("words").alias("own")), "place")
        .join(words.select(F.col("place").alias("early"), F.col("words").alias("others")), "early")
        .filter(one_word_apart(F.col("own"), F.col("others")))
        .select("place", "early", F.struct("early", "variant").alias("group")),
        "near-lines",
    )
    members = near.select("group", "place").union(near.select("group", "early").distinct())
    return words.join(_later_than_kept(members), "place", "left_semi").select("a")


def dropped_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash, dropped): numbers of the lines that repeat an earlier line.

    Rows with equal id and text are one document.  Blank lines are never dropped.
    """
    occurrences = _occurrences(documents)
    n_words = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    keyed = occurrences.select("a", "b", "place", *[k.alias(f"end_{i}") for i, k in enumerate(_end_keys(F.col("line"), n_words))])
    names = [f"end_{i}" for i in range(4)]
    ends = F.array(*[F.struct(F.col(name).alias("end"), F.lit(i % 2).alias("side")) for i, name in enumerate(names)])
    ends = F.filter(ends, lambda e: e["end"].isNotNull())
    distinct = stored(
        keyed.groupBy("a", "b")
        .agg(F.min("place").alias("place"), F.count("*").alias("n"), *[F.max(name).alias(name) for name in names])
        .select("a", "b", "place.doc_id", "place.text_hash", "place.line_no", "n", ends.alias("ends")),
        "distinct-lines",
    )
    near = _near_lines(documents, distinct).withColumn("near", F.lit(True))
    repeated = distinct.join(near, "a", "left").filter("near or n > 1").select("a", "b", "near", _place().alias("first"))
    return (
        occurrences.select("a", "b", "place")
        .join(repeated, ["a", "b"])
        .filter("near or place <> first")
        .groupBy("place.doc_id", "place.text_hash")
        .agg(F.collect_set("place.line_no").alias("dropped"))
    )


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """All documents (struct ``document``) with ``text`` as it is without repeated lines, the
    number of lines before (``n_lines``) and of those dropped (``n_dropped``)."""
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64("text").alias("text_hash")).alias("r")
    same = F.col("document.doc_id").eqNullSafe(F.col("d.doc_id")) & (F.col("r.text_hash") == F.col("d.text_hash"))
    lines = F.split("document.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    text = F.when(F.col("dropped").isNull(), F.col("document.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    )
    return rows.join(dropped_lines(documents).alias("d"), same, "left").select(
        "document",
        text.alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"),
    )

"""One name for every spelling of an acquisition channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def channel_name_map(clean: DataFrame) -> DataFrame:
    """(referral_type, channel, n_rows) for every channel value of the clean ledger.

    Values name one channel when they are equal without tracking parameters (all from the first
    ``?`` on), letter case, blanks and punctuation.  The channel is called by its commonest value,
    ties going to the smallest text.  A value of which nothing is left is a channel of its own.
    """
    counts = clean.where(F.col("referral_type").isNotNull()).groupBy("referral_type").agg(F.count("*").alias("n_rows"))
    folded = F.regexp_replace(F.lower(F.substring_index("referral_type", "?", 1)), r"[^\p{L}\p{Nd}]", "")
    # A folded value holds no blank, so a value of its own never meets one.
    spellings = counts.withColumn("_key", F.when(folded != "", folded).otherwise(F.concat(F.lit(" "), "referral_type")))
    names = spellings.groupBy("_key").agg(F.min_by("referral_type", F.struct(-F.col("n_rows"), "referral_type")).alias("channel"))
    return spellings.join(names, "_key").select("referral_type", "channel", "n_rows")

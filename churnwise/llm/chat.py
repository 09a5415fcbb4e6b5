"""Chat formatting: conversations of typed content parts become one training string each.

A turn is written as ``<|role|>``, a line feed, its content and ``<|end|>``.  Text keeps its
characters, but each of ``<``, ``[``, ``|`` and the backslash gets a backslash after it, so no
text can spell a control string of this or a similar template.  A part of any other type (image,
audio, document or one not known here) becomes a placeholder with its type, followed by the text
it carries, if any; the n-th placeholder stands for the n-th attachment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_TYPE = "struct<type:string,text:string,ref:string,tokens:bigint>"
#: Type of an attachment that names none.
UNTYPED = "file"
_END = "<|end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[|\\])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[|\\])\\", "$1")


def text_parts(text: Column) -> Column:
    """Content of a turn that holds only text; null is empty."""
    part = F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("tokens"))
    return F.array(part).cast(f"array<{PART_TYPE}>")


def _is_attachment(part: Column) -> Column:
    """All but text; a part without type is one if it refers to something."""
    return F.coalesce(part["type"] != "text", part["ref"].isNotNull())


def _visit(part: Column) -> Column:
    """A part's place in the string: a placeholder for an attachment, then its escaped text."""
    placeholder = F.concat(F.lit("<|"), escape(F.coalesce(part["type"], F.lit(UNTYPED))), F.lit("|>"))
    return F.concat(F.when(_is_attachment(part), placeholder).otherwise(""), escape(F.coalesce(part["text"], F.lit(""))))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, parts).

    ``formatted`` is the string; ``loss_spans`` (code points, end exclusive) cover the content
    of ``learned_role``; ``attachments`` lists type, reference and expanded tokens in
    placeholder order, ``attachment_tokens`` their sum.  Turns go by number; ties go by role,
    then content, and repeated rows stay.  A null role is an empty one, null parts are no
    content, and rows without conv_id form one conversation.
    """
    role = F.coalesce("role", F.lit(""))
    parts = F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>"))
    rows = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.concat(F.lit("<|"), escape(role), F.lit("|>\n")).alias("head"),
        F.array_join(F.transform(parts, _visit), "").alias("content"),
        F.transform(
            F.filter(parts, _is_attachment),
            lambda p: F.struct(F.coalesce(p["type"], F.lit(UNTYPED)).alias("type"), p["ref"], F.coalesce(p["tokens"], F.lit(0)).alias("tokens")),
        ).alias("files"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content", "files")
    size = F.length("head") + F.length("content") + len(_END)
    start = F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - size + F.length("head")
    rows = rows.withColumns({"place": F.row_number().over(order), "start": start})
    turn = F.struct("place", "start", F.length("content").alias("size"), "role", F.concat("head", "content", F.lit(_END)).alias("string"), "files")
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    learned = F.filter("turns", lambda t: t["role"] == learned_role)
    files = F.flatten(F.transform("turns", lambda t: t["files"]))
    return grouped.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["string"]), "").alias("formatted"),
        F.transform(learned, lambda t: F.struct(t["start"].alias("start"), (t["start"] + t["size"]).alias("end"))).alias("loss_spans"),
        files.alias("attachments"),
        F.aggregate(files, F.lit(0).cast("long"), lambda n, f: n + f["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation; placeholders are read as they stand."""
    turns = F.split(formatted, r"<\|end\|>\n")
    head = lambda t: F.position(F.lit("|>\n"), t)
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda t: F.struct(
            unescape(F.substring(t, F.lit(3), head(t) - 3)).alias("role"), unescape(F.substring(t, head(t) + 3, F.length(t))).alias("text")
        ),
    )


def read_learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order."""
    pieces = F.transform(loss_spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return F.array_join(pieces, "")

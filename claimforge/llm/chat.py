"""Chat formatting: conversations of typed content parts as one training text each.

A message's content is a list of parts: text, image, audio or document.  Text
goes into the training text as it is; every other part becomes a placeholder
token at its position, and its reference and expanded token count (how many
positions its encoder fills) go into a list of attachments in the same order.

Control strings inside texts are escaped by one more backslash between ``<``
and ``|``, which reading back removes again, so any text survives a round trip
and can never open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}

#: Type of one content part. ``kind`` is text, image, audio or document.
PART = "struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

IMAGE_PATCH = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 512


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A content list with one text part."""
    fields = [F.lit("text").alias("kind"), text.alias("text")]
    return F.array(F.struct(*fields, *[F.lit(None).alias(x) for x in ("uri", "width", "height", "seconds", "pages")]).cast(PART))


def _visit(part: Column) -> Column:
    """What stands in the training text for a part; an unknown kind is read as text."""
    out = escape(F.coalesce(part["text"], F.lit("")))
    for kind, placeholder in PLACEHOLDERS.items():
        out = F.when(part["kind"] == kind, F.lit(placeholder)).otherwise(out)
    return out


def _tokens(part: Column) -> Column:
    """Positions that an attachment fills once its placeholder is expanded; at least one."""
    patches = F.ceil(part["width"] / IMAGE_PATCH) * F.ceil(part["height"] / IMAGE_PATCH)
    size = (
        F.when(part["kind"] == "image", patches)
        .when(part["kind"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND))
        .otherwise(part["pages"] * DOCUMENT_TOKENS_PER_PAGE)
    )
    return F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long")


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per ``conv_id`` from messages (``conv_id``, ``turn``, ``role``, ``parts``).

    Returns ``formatted``; ``loss_spans``, the (start, length) of each
    assistant text in code points of ``formatted``, counted from 0; and
    ``attachments`` (kind, uri, tokens) in the order of their placeholders.

    Messages are ordered by turn, a NULL turn first; equal turns by role, then
    content, so repeated rows give repeated turns.  A NULL role, text or
    content list counts as empty.  Other columns are ignored.
    """
    parts = F.coalesce(F.col("parts"), F.expr(f"cast(array() AS array<{PART}>)"))
    role = F.coalesce(F.col("role"), F.lit(""))
    attached = F.filter(parts, lambda p: p["kind"].isin(*PLACEHOLDERS))
    turns = messages.select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.concat(F.lit(START), escape(role), F.lit(MIDDLE)).alias("head"),
        F.array_join(F.transform(parts, _visit), "").alias("body"),
        F.transform(attached, lambda p: F.struct(p["kind"].alias("kind"), p["uri"].alias("uri"), _tokens(p).alias("tokens"))).alias("files"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    length = F.length("head") + F.length("body") + len(END)
    placed = turns.withColumn("place", F.row_number().over(order)).withColumn(
        "begin", F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, 0)) - length + F.length("head")
    )
    whole = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "head", "body", "begin", "files"))).alias("turns")
    )
    assistant = F.filter("turns", lambda t: t["role"] == "assistant")
    return whole.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.transform(assistant, lambda t: F.struct(t["begin"].alias("start"), F.length(t["body"]).cast("long").alias("length"))).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["files"])).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as (role, text), with escapes undone."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda piece: piece != "")
    return F.transform(
        pieces,
        lambda piece: F.struct(
            unescape(F.substring_index(piece, MIDDLE, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(piece, MIDDLE, -1), END, 1)).alias("text"),
        ),
    )


def loss_text(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, with escapes undone, one after the other."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Checks of a formatted corpus, read back from it: one row per conversation of (conv_id, turn, role, text).

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_sha256`` covers the text under the loss mask.
    """
    formatted = format_conversations(conversations.withColumn("parts", text_part(F.col("text"))))
    read = formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

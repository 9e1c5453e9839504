"""Chat formatting: rebuild conversations from an event log and render them as training text with a loss mask.

Log rows are ``(conversation, seq, message, kind, role, text)``. ``message``
numbers the messages of a conversation, ``seq`` orders its events, and
``kind`` is one of

- ``delta``: append ``text`` to the message,
- ``edit``: replace everything so far by ``text``,
- ``regenerate``: discard everything so far; the new answer follows as deltas.

The rendered text marks every turn. Assistant turns stand between ``<s>`` and
``</s>``; any other turn stands between ``[INST]`` and ``[/INST]``, with its
role on the first line. A mark inside a text gets one more backslash after its
bracket (``</s>`` becomes ``<\\/s>``), however many are there, so removing one
backslash restores the text exactly and other text never changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARK = r"([<\[]\\*)(/?(?:s>|INST\]))"
ESCAPED_MARK = r"([<\[]\\*)\\(/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, MARK, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED_MARK, "$1$2")


def fold_messages(log: DataFrame) -> DataFrame:
    """Final messages ``(conversation, message, role, text)`` of an event log.

    Text before a message's last edit or regeneration is dropped; the rest is
    joined by ``seq``. An event that the log repeats counts once. A NULL text
    adds nothing, a NULL kind counts as a delta, and the role is the first that
    the message's events give ('' if none does). Different events that tie on
    ``seq`` are taken in the order of kind and text.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit("delta")).alias("kind"),
                     F.coalesce("text", F.lit("")).alias("text"))
    messages = log.groupBy("conversation", "message").agg(
        F.sort_array(F.collect_set(event)).alias("events"), F.min(F.when(
            F.col("role").isNotNull(), F.struct("seq", "role")))["role"].alias("role"))
    # The last event that replaces all before it, counted from 1; the first event if none does.
    start = F.coalesce(F.array_max(F.transform("events", lambda e, i: F.when(e["kind"] != "delta", i + 1))), F.lit(1))
    parts = F.transform(F.slice("events", start, F.size("events")), lambda e: F.when(
        e["kind"].isin("delta", "edit"), e["text"]).otherwise(""))
    return messages.select("conversation", "message", F.coalesce("role", F.lit("")).alias("role"),
                           F.array_join(parts, "").alias("text"))


def format_conversations(log: DataFrame) -> DataFrame:
    """One row ``(conversation, n_turns, formatted, loss_spans)`` per conversation of the event log.

    ``loss_spans`` holds ``(start, length)`` in code points, 0-based, of every
    assistant text in ``formatted``: the characters a model is trained on. The
    log is shuffled once, by conversation; folding and rendering reuse that.
    A conversation is one training example and so one output row: its turns
    are gathered by design. An empty log gives no rows, and columns beyond the
    log's own are ignored.
    """
    columns = ["conversation", "seq", "message", "kind", "role", "text"]
    messages = fold_messages(log.select(*columns).repartition("conversation"))
    learnt = F.col("role") == "assistant"
    body = escape(F.col("text"))
    turns = messages.select(
        "conversation", "message", learnt.alias("learnt"),
        F.when(learnt, F.concat(F.lit("<s>"), body, F.lit("</s>"))).otherwise(
            F.concat(F.lit("[INST]"), escape(F.col("role")), F.lit("\n"), body, F.lit("[/INST]"))).alias("turn"))
    before = Window.partitionBy("conversation").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + len("<s>")
    span = F.struct(at.cast("long").alias("start"),
                    (F.length("turn") - len("<s></s>")).cast("long").alias("length"))
    placed = turns.select("conversation", "message", "turn", F.when(F.col("learnt"), span).alias("span"))
    rendered = placed.groupBy("conversation").agg(
        F.sort_array(F.collect_list(F.struct("message", "turn", "span"))).alias("turns"))
    return rendered.select(
        "conversation", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss_spans"))


def parse_turns(formatted: Column) -> Column:
    """The ``(role, text)`` turns of a rendered conversation, in order; the inverse of the rendering."""
    pieces = F.filter(F.split(formatted, r"</s>|\[/INST\]"), lambda p: p != "")
    instruction = F.length(F.lit("[INST]"))

    def read(piece):
        rest = F.substring(piece, instruction + 1, F.length(piece))
        line = F.locate("\n", rest)
        return F.when(piece.startswith("<s>"), F.struct(
            F.lit("assistant").alias("role"), unescape(F.substring(piece, F.lit(4), F.length(piece))).alias("text"))
        ).otherwise(F.struct(unescape(F.substring(rest, F.lit(1), line - 1)).alias("role"),
                             unescape(F.substring(rest, line + 1, F.length(rest))).alias("text")))

    return F.transform(pieces, read)


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without separators."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def training_digest(log: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the learnt text as read back from the rendered text."""
    read = format_conversations(log).select(
        F.col("conversation").alias("conv_id"), "formatted",
        parse_turns(F.col("formatted")).alias("turns"), masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    listing = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listing, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))

"""Chat training text from event logs, with built-in Spark functions only.

A chat log is a sequence of events: a message opens, streamed deltas extend it,
an edit replaces its text, a regeneration starts it afresh. Folding the events
of each message in order gives the final conversation, which is rendered with
turn markers and a mask over the assistants' texts.

The markers start with ``<|``. Where a text itself holds ``<``, any number of
backslashes and ``|``, one more backslash is put in, so no text can pose as a marker and
taking the backslash out again restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|newline|>"


def escape(text: Column) -> Column:
    """The text with its control strings defused."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The original of an escaped text."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of event logs: ``conv_id``, ``position``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``seq`` (order in the log), ``message`` (id within
    the conversation), ``kind`` (``message``, ``delta``, ``edit`` or
    ``regenerate``), ``role`` and ``text``. All kinds but ``delta`` set the text
    anew, to nothing where ``text`` is NULL. A message takes its latest
    non-NULL role (else an empty one) and its place from its first event.
    Events with equal ``seq`` are ordered by kind and text.
    """
    part = F.struct("seq", (F.col("kind") == "delta").alias("adds"), "text")
    messages = events.groupBy("conv_id", "message").agg(
        F.min("seq").alias("position"), F.max_by("role", F.when(F.col("role").isNotNull(),
                                                                F.struct("seq", "role"))).alias("role"),
        F.max(F.when(F.col("kind") != "delta", F.col("seq"))).alias("reset"),
        F.sort_array(F.collect_list(part)).alias("parts"))
    # Of several events that set the text at the same point, the last one holds.
    base = F.element_at(F.filter("parts", lambda p: ~p["adds"]), -1)["text"]
    added = F.filter("parts", lambda p: p["adds"] & (
        F.col("reset").isNull() | (p["seq"] >= F.col("reset"))))
    text = F.concat(F.when(F.col("reset").isNull(), "").otherwise(F.coalesce(base, F.lit(""))),
                    F.array_join(F.transform(added, lambda p: p["text"]), ""))
    return messages.select("conv_id", "message", "position",
                           F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def render_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_mask``.

    ``loss_mask`` lists the ``start`` and ``length`` (in characters) of every
    assistant text inside ``formatted``, in order.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(BREAK))
    turns = messages.select(
        "conv_id", "position", "message", (F.col("role") == "assistant").alias("learned"),
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
        escape(F.col("text")).alias("body"))
    turns = turns.withColumn("size", F.char_length("head") + F.char_length("body") + len(END))
    before = Window.partitionBy("conv_id").orderBy("position", "message").rowsBetween(
        Window.unboundedPreceding, -1)
    turns = turns.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0))
                             + F.char_length("head"))
    turn = F.struct("position", "message", "learned", "start",
                    F.char_length("body").cast("long").alias("length"),
                    F.concat("head", "body", F.lit(END)).alias("piece"))
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["learned"]),
                        lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return listed.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        spans.alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation as an array of ``role`` and ``text``."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.replace(F.substring_index(p, "\n", 1), F.lit(BREAK), F.lit("\n")))
        .alias("role"),
        unescape(F.substring(p, F.char_length(F.substring_index(p, "\n", 1)) + 2,
                             F.char_length(p) - F.char_length(F.substring_index(p, "\n", 1))
                             - 1 - len(END))).alias("text")))


def read_masked(formatted: Column, loss_mask: Column) -> Column:
    """The original text under a loss mask, end to end."""
    return F.array_join(F.transform(loss_mask, lambda s: unescape(F.substring(
        formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), "")


def format_chats(events: DataFrame) -> DataFrame:
    """Folds event logs and renders every conversation; see the functions above.

    An empty log gives no rows. A NULL ``conv_id`` is a conversation of its own.
    """
    return render_chats(fold_events(events))


def chat_digests(chats: DataFrame) -> DataFrame:
    """What rendered conversations hold when read back: counts, lengths and checksums."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                        read_masked(F.col("formatted"), F.col("loss_mask")).alias("loss"),
                        F.char_length("formatted").cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")

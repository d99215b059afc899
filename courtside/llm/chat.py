"""Rebuilds chats from event logs and renders them as training text.

A log holds a row per event: the start of a message, streamed pieces of it
(deltas), edits that replace its text, regenerations that start it afresh,
and deletions. Events are folded into final messages in order, first within
each message and then per conversation, so that one long conversation is
spread over many tasks until only its final messages are left.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from courtside.llm.rows import free_name

#: Kinds of events. A delta adds text, an edit or a regeneration replaces what was there.
DELTA, EDIT, REGENERATE, DELETE = "delta", "edit", "regenerate", "delete"


@dataclass(frozen=True)
class Template:
    """How a message is written: opening, role, line break, text, ending.

    `control` lists what no text may hold as such. A caret after its first
    character makes it harmless, and one caret more is added where carets
    stand there already, so that taking one away gives the text back.
    """

    opening: str = "<|im_start|>"
    ending: str = "<|im_end|>\n"
    control: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>",
                                "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def _pattern(self, first: str) -> str:
        return "|".join(re.escape(c[1:]) for c in self.control if c[0] == first)

    def escape(self, text: Column) -> Column:
        for first in sorted({c[0] for c in self.control}):
            text = F.regexp_replace(text, rf"{re.escape(first)}(?=\^*(?:{self._pattern(first)}))", rf"\{first}^")
        return text

    def unescape(self, text: Column) -> Column:
        for first in sorted({c[0] for c in self.control}, reverse=True):
            text = F.regexp_replace(text, rf"{re.escape(first)}\^(?=\^*(?:{self._pattern(first)}))", rf"\{first}")
        return text


CHAT = Template()


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of a log.

    Columns: conv_id, message (its place in the conversation), seq (order of
    events), kind, role and text. The text is that of the last edit or
    regeneration and all later deltas; the role is the last one told. Deleted
    messages are gone. Null texts are empty, null roles stay null, null kinds
    are deltas; events that share a seq are taken in order of kind and text.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit(DELTA)).alias("kind"),
                     F.coalesce("text", F.lit("")).alias("text"), "role")
    folded = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("log"))
    resets = F.transform("log", lambda e, i: F.when(e["kind"].isin(EDIT, REGENERATE), i).otherwise(0))
    live = F.slice("log", F.array_max(resets) + 1, F.size("log"))
    told = F.filter("log", lambda e: e["role"].isNotNull())
    return (folded.where(F.element_at("log", -1)["kind"] != DELETE)
            .select("conv_id", "message", F.try_element_at(told, F.lit(-1))["role"].alias("role"),
                    F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text")))


def render(messages: DataFrame, template: Template = CHAT, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted and loss_spans.

    loss_spans holds start and end (exclusive), in characters of `formatted`,
    of each text whose role is `learn_from`: what a model is to learn. Null
    roles are written as empty ones, and line breaks in roles as spaces.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\r\n", "  ")
    head = F.concat(F.lit(template.opening), template.escape(role), F.lit("\n"))
    body = template.escape(F.coalesce("text", F.lit("")))
    turn = F.struct("message", head.alias("head"), body.alias("body"), (role == learn_from).alias("learn"))
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = turns.withColumn("formatted", F.array_join(F.transform(
        "turns", lambda t: F.concat(t["head"], t["body"], F.lit(template.ending))), ""))
    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))

    def step(done: Column, t: Column) -> Column:
        start = done["at"] + F.char_length(t["head"])
        end = start + F.char_length(t["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(template.ending)).alias("at"),
                        F.when(t["learn"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return written.select("conv_id", "formatted", F.aggregate("turns", empty, step)["spans"].alias("loss_spans"))


def read_back(formatted: DataFrame, template: Template = CHAT) -> DataFrame:
    """`formatted` with its turns (role, text) and learned, the texts under the loss spans, unescaped."""
    parts = F.split("formatted", re.escape(template.ending))
    whole = F.slice(parts, 1, F.size(parts) - 1)
    at = len(template.opening) + 1

    def turn(t: Column) -> Column:
        line = F.instr(t, "\n")
        return F.struct(template.unescape(F.substring(t, F.lit(at), line - at)).alias("role"),
                        template.unescape(F.substring(t, line + 1, F.char_length(t))).alias("text"))

    learned = F.transform("loss_spans", lambda s: template.unescape(
        F.substring("formatted", s["start"] + 1, s["end"] - s["start"])))
    return (formatted.withColumn(free_name(formatted, "turns"), F.transform(whole, turn))
            .withColumn(free_name(formatted, "learned"), learned))


def digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, read back from its formatted text."""
    read = read_back(formatted)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))

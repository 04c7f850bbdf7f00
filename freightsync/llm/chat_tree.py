"""Format conversations as token sequences that share equal beginnings.

Conversations that begin with the same turns form a prefix tree.  Sorted by their
turns they come depth-first, so one pass per partition builds the trees with no more
memory than the current branch and sequence: a turn shared with the conversation
before is not written again.  Each turn carries its position, counted along its own
branch, and the intervals of the sequence that it may attend to, its ancestors.
Sequences are closed at a length, so a beginning that very many conversations share is
written once per sequence.

A turn is written as

    <turn ROLE>
    TEXT</turn>

with the role percent-encoded.  In texts a backslash goes before every backslash and
before `<turn` and `</turn`, so any text comes back as it was.  Only the texts of the
assistant carry loss.

Null roles and texts are empty.  Rows with equal turn numbers are ordered by role and
text, rows without a conversation id form one conversation, and repeated rows are
turns of their own.  A single conversation must fit into a task's memory.

A sequence closes after MOST_CONVERSATIONS conversations, and the next one writes the
turns that they share again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightsync.llm.tokens import PATTERN, load_ranks, vocabulary_path
from freightsync.scratch import saved

END = "</turn>\n"
TURN = re.compile(r"<turn ([^>]*)>\n((?:[^\\<]+|\\[\\<]|<(?!/?turn))*+)</turn>\n")
LEARNED_ROLE = "assistant"
MOST_CONVERSATIONS = 1000

SPAN = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
TURN_TYPE = pa.struct(
    [("start", pa.int32()), ("stop", pa.int32()), ("position", pa.int32()), ("loss", SPAN), ("attends", pa.list_(SPAN))]
)
SEQUENCE = (
    "ids binary, turns array<struct<start:int,stop:int,position:int,loss:struct<start:int,stop:int>,"
    "attends:array<struct<start:int,stop:int>>>>, conversations array<struct<conv_id:{id},turns:array<int>>>"
)


def escape(text: str) -> str:
    return re.sub(r"\\|<(?=/?turn)", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\([\\<])", r"\1", text)


class Tree:
    """The sequence being written, and the branch of the last conversation in it."""

    def __init__(self, bpe: tiktoken.Encoding, capacity: int):
        self.bpe, self.capacity = bpe, capacity
        self.end = bpe.encode_ordinary(END)
        self.clear()

    def clear(self) -> None:
        self.ids: list[int] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.branch: list[tuple[tuple[str, str], int]] = []

    def _encode(self, turns: list[tuple[str, str]]) -> list[tuple[list[int], list[int]]]:
        return [
            (self.bpe.encode_ordinary(f"<turn {quote(role)}>\n"), self.bpe.encode_ordinary(escape(text)))
            for role, text in turns
        ]

    def add(self, conv_id: object, turns: list[tuple[str, str]]) -> dict | None:
        """Add a conversation; returns the sequence before it if that one was full."""
        shared = 0
        while shared < min(len(turns), len(self.branch)) and self.branch[shared][0] == turns[shared]:
            shared += 1
        new, done = self._encode(turns[shared:]), None
        size = sum(len(head) + len(text) + len(self.end) for head, text in new)
        if self.conversations and (
            len(self.ids) + size > self.capacity or len(self.conversations) >= MOST_CONVERSATIONS
        ):
            done = self.take()
            new, shared = self._encode(turns[:shared]) + new, 0
        del self.branch[shared:]
        for turn, (head, text) in zip(turns[shared:], new, strict=True):
            before = [self.turns[k] for _, k in self.branch]
            attends: list[dict] = []
            for t in before:
                if attends and attends[-1]["stop"] == t["start"]:
                    attends[-1]["stop"] = t["stop"]
                else:
                    attends.append({"start": t["start"], "stop": t["stop"]})
            start, first = len(self.ids), len(self.ids) + len(head)
            self.ids += head + text + self.end
            loss = {"start": first, "stop": first + len(text)} if turn[0] == LEARNED_ROLE else None
            position = before[-1]["position"] + before[-1]["stop"] - before[-1]["start"] if before else 0
            self.branch.append((turn, len(self.turns)))
            self.turns.append(
                {"start": start, "stop": len(self.ids), "position": position, "loss": loss, "attends": attends}
            )
        self.conversations.append({"conv_id": conv_id, "turns": [k for _, k in self.branch]})
        return done

    def take(self) -> dict:
        out = {"ids": np.array(self.ids, "<u4").tobytes(), "turns": self.turns, "conversations": self.conversations}
        self.clear()
        return out


def _bpe(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def chat_sequences(turns: DataFrame, vocabulary: str | None = None, capacity: int = 8192) -> DataFrame:
    """Sequences of (conv_id, turn, role, text): ids, their turns, and each conversation's turns.

    A sequence has at most `capacity` tokens unless it is a single conversation.
    """
    spark = turns.sparkSession
    ranks = spark.sparkContext.broadcast(load_ranks(vocabulary or vocabulary_path()))
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text"))))
    whole = saved(
        turns.groupBy("conv_id")
        .agg(rows.alias("turns"))
        .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    )
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Tree(_bpe(ranks.value), capacity)
        kind = None

        def batch_of(sequence: dict) -> pa.RecordBatch:
            member = pa.struct([("conv_id", kind), ("turns", pa.list_(pa.int32()))])
            kinds = {"ids": pa.binary(), "turns": pa.list_(TURN_TYPE), "conversations": pa.list_(member)}
            return pa.RecordBatch.from_pydict({k: pa.array([sequence[k]], t) for k, t in kinds.items()})

        for batch in batches:
            kind = batch["conv_id"].type
            for conv_id, told in zip(batch["conv_id"].to_pylist(), batch["turns"].to_pylist(), strict=True):
                if done := tree.add(conv_id, [(t["role"], t["text"]) for t in told]):
                    yield batch_of(done)
        if tree.conversations:
            yield batch_of(tree.take())

    order = ["path", "conv_id"]
    ordered = whole.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.select("conv_id", "turns").mapInArrow(build, SEQUENCE.format(id=id_type))


def read_conversations(sequences: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Take the conversations out of their sequences again.

    Returns conv_id, turns (role and text), learned (the texts under the loss mask)
    and formatted (the conversation as the model reads it).
    """
    ranks = sequences.sparkSession.sparkContext.broadcast(load_ranks(vocabulary or vocabulary_path()))
    id_type = sequences.schema["conversations"].dataType.elementType["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks.value)
        for batch in batches:
            kind = batch.schema.field("conversations").type.value_type.field("conv_id").type
            for sequence in batch.to_pylist():
                ids = np.frombuffer(sequence["ids"], "<u4").tolist()
                text = lambda span, ids=ids: bpe.decode(ids[span["start"] : span["stop"]])
                told = [text(t) for t in sequence["turns"]]
                learned = [t["loss"] and unescape(text(t["loss"])) for t in sequence["turns"]]
                out = {"conv_id": [], "turns": [], "learned": [], "formatted": []}
                for member in sequence["conversations"]:
                    formatted = "".join(told[k] for k in member["turns"])
                    out["conv_id"].append(member["conv_id"])
                    out["turns"].append(
                        [{"role": unquote(r), "text": unescape(t)} for r, t in TURN.findall(formatted)]
                    )
                    out["learned"].append([learned[k] for k in member["turns"] if learned[k] is not None])
                    out["formatted"].append(formatted)
                turn = pa.struct([("role", pa.string()), ("text", pa.string())])
                kinds = {"conv_id": kind, "turns": pa.list_(turn), "learned": pa.list_(pa.string()), "formatted": pa.string()}
                yield pa.RecordBatch.from_pydict({k: pa.array(out[k], t) for k, t in kinds.items()})

    return sequences.mapInArrow(
        read, f"conv_id {id_type}, turns array<struct<role:string,text:string>>, learned array<string>, formatted string"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and sum up what came back."""
    back = read_conversations(saved(chat_sequences(turns)))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

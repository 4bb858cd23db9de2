"""Chat formatting for training: conversations that begin alike share their first turns.

Every turn is written as ``<|im_start|>role``, a line end, its text,
``<|im_end|>`` and a line end. Conversations sorted by their turns walk a
prefix tree depth first, so each one adds only the turns it does not share
with the one before. The turns are packed into training sequences of bounded
length; within a sequence a shared turn stands once. Each token has its
position in its own conversation, and each turn the intervals of earlier
tokens (its ancestors in the tree) that it may attend to.
"""

from __future__ import annotations

import re
from itertools import chain

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.byte_pairs import PATTERN

START, END = "<|im_start|>", "<|im_end|>"
# Turns are ranged by as many of their first hashes; the rest only sorts them within a task.
RANGED_TURNS = 16
PIECE = 64
# Spark reads up to 4,096 rows of one Parquet file at once, and a sequence may hold 32,768 tokens.
SEQUENCES_PER_FILE = 64
SEQUENCE = """tokens array<int>, positions array<int>,
    turns array<struct<start: int, text_start: int, text_end: int, end: int, parent: int, trained: boolean, attends: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: {kind}, last_turn: int>>"""


def escape(text: str) -> str:
    """The text with a backslash put into every ``<|``, so that it holds no control string; ``unescape`` takes it out again."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """The tokenizer of the rank file, with the two control strings as the ids behind its last one."""
    free = max(ranks.values()) + 1
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={START: free, END: free + 1})


class _Sequence:
    """One training sequence while it is filled."""

    def __init__(self):
        self.tokens, self.positions, self.turns, self.conversations = [], [], [], []
        self.path = []  # (role, text) and number of each turn of the conversation added last

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many first turns the conversation shares with the one added last."""
        count = 0
        while count < min(len(turns), len(self.path)) and turns[count] == self.path[count][0]:
            count += 1
        return count

    def add(self, conv_id, turns, encoded, shared: int) -> None:
        del self.path[shared:]
        for turn, (head, text, tail) in zip(turns[shared:], encoded, strict=True):
            start, parent = len(self.tokens), self.path[-1][1] if self.path else -1
            position, attends = 0, []
            if parent >= 0:
                above = self.turns[parent]
                position = self.positions[above["end"] - 1] + 1
                attends = [*above["attends"], {"start": above["start"], "end": above["end"]}]
                if len(attends) > 1 and attends[-2]["end"] == attends[-1]["start"]:
                    attends[-2:] = [{"start": attends[-2]["start"], "end": attends[-1]["end"]}]
            self.tokens += chain(head, text, tail)
            self.positions += range(position, position + len(self.tokens) - start)
            cuts = {"start": start, "text_start": start + len(head), "text_end": len(self.tokens) - len(tail), "end": len(self.tokens)}
            self.path.append((turn, len(self.turns)))
            self.turns.append({**cuts, "parent": parent, "trained": turn[0] == "assistant", "attends": attends})
        self.conversations.append({"conv_id": conv_id, "last_turn": self.path[-1][1]})

    def row(self) -> dict:
        return {"tokens": self.tokens, "positions": self.positions, "turns": self.turns, "conversations": self.conversations}


def packed_conversations(conversations: DataFrame, ranks: dict[bytes, int], max_tokens: int = 32_768) -> DataFrame:
    """Training sequences of all ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``), one per row.

    ``tokens`` and ``positions`` run in parallel. A turn's own tokens lie at
    ``start`` to ``end``, its text at ``text_start`` to ``text_end``; the text
    of a ``trained`` turn (the assistant's) counts for the loss.
    ``conversations`` names the last turn of each conversation, and ``parent``
    leads from there to its first (-1 above it).

    A sequence ends before it would pass ``max_tokens``; a longer conversation
    has one of its own. A group that shares its beginning may so fill many
    sequences, and any number of tasks. Turns are in order of ``turn``, those
    without one last, equal ones by role and text; a repeated row is a turn of
    its own. A null text or role is empty. Rows without ``conv_id`` belong to
    no conversation and are left out.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    schema = SEQUENCE.format(kind=kind)
    empty = conversations.sparkSession.createDataFrame([], schema)
    arrow = pa.schema([pa.field(f.name, t) for f, t in zip(empty.schema, empty.toArrow().schema.types, strict=True)])
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = F.array_sort(F.collect_list(F.struct(F.col("turn").isNull().alias("last"), F.coalesce("turn", F.lit(0)).alias("turn"), *text)))
    whole = conversations.where("conv_id is not null").groupBy("conv_id").agg(turns.alias("turns"))
    whole = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    whole = whole.repartitionByRange(F.slice("path", 1, RANGED_TURNS), "conv_id").sortWithinPartitions("path", "conv_id")

    def run(batches):
        own = _encoding(ranks)
        start, end = (own.encode_single_token(x) for x in (START, END))
        line = own.encode_ordinary("\n")

        def encoded(role, text):
            # A line end inside a role would end it.
            role = escape(role).replace("\\", "\\\\").replace("\n", "\\n")
            return [start, *own.encode_ordinary(role + "\n")], own.encode_ordinary(escape(text)), [end, *line]

        held = _Sequence()
        for batch in batches:
            for conv_id, column in zip(batch.column("conv_id"), batch.column("turns"), strict=True):
                turns = [(t["role"], t["text"]) for t in column.as_py()]
                shared = held.shared(turns)
                new = [encoded(*t) for t in turns[shared:]]
                if held.conversations and (len(held.tokens) + sum(len(x) for t in new for x in t) > max_tokens or len(held.conversations) >= max_tokens):
                    yield pa.RecordBatch.from_pylist([held.row()], arrow)
                    held, new, shared = _Sequence(), [encoded(*t) for t in turns[:shared]] + new, 0
                held.add(conv_id.as_py(), turns, new, shared)
        if held.conversations:
            yield pa.RecordBatch.from_pylist([held.row()], arrow)

    return whole.select("conv_id", "turns").mapInArrow(run, schema)


def write_sequences(sequences: DataFrame, folder: str) -> None:
    """Write training sequences as Parquet files of few rows each, so that reading them takes little memory."""
    sequences.write.option("maxRecordsPerFile", SEQUENCES_PER_FILE).parquet(folder)


def read_conversations(sequences: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Each conversation read back from its training sequence.

    Returns ``conv_id``, ``turns`` (role and text), ``loss_text`` (all text
    under the loss mask) and ``formatted`` (the whole text with its control
    strings), which is what a model sees of the conversation.
    """
    kind = sequences.schema["conversations"].dataType.elementType["conv_id"].dataType.simpleString()

    def run(batches):
        own = _encoding(ranks)
        for batch in batches:
            for sequence in zip(*(batch.column(c) for c in ("tokens", "turns", "conversations")), strict=True):
                tokens, turns, conversations = (x.as_py() for x in sequence)
                known = []
                for t in turns:
                    formatted, text = (own.decode(tokens[a:b]) for a, b in ((t["start"], t["end"]), (t["text_start"], t["text_end"])))
                    role = formatted[len(START) : formatted.index("\n")]
                    role = unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))
                    known.append((formatted, {"role": role, "text": unescape(text)}))
                # A sequence may name many copies of one conversation, so they are written in pieces.
                for start in range(0, len(conversations), PIECE):
                    part, paths = conversations[start : start + PIECE], []
                    for k in (c["last_turn"] for c in part):
                        path = []
                        while k >= 0:
                            path.append(k)
                            k = turns[k]["parent"]
                        paths.append(path[::-1])
                    yield pa.record_batch({
                        "conv_id": pa.array([c["conv_id"] for c in part], batch.schema.field("conversations").type.value_type.field("conv_id").type),
                        "turns": pa.array([[known[k][1] for k in path] for path in paths]),
                        "loss_text": pa.array(["".join(known[k][1]["text"] for k in path if turns[k]["trained"]) for path in paths]),
                        "formatted": pa.array(["".join(known[k][0] for k in path) for path in paths]),
                    })

    return sequences.mapInArrow(run, f"conv_id {kind}, turns array<struct<role: string, text: string>>, loss_text string, formatted string")


def conversation_digests(read: DataFrame) -> DataFrame:
    """Sizes and digests of conversations that were read back."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

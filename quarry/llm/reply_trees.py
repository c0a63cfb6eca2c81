"""Conversations from trees of replies: one per branch, as marked-up text with a mask of what to learn.

A message may have several replies, so a tree holds one conversation per message without a reply, read from
the first message down. Branches are followed by joining the table of ancestors with itself: each join doubles
how far up every message sees, so a thread of n messages takes about log2(n) of them, and long threads are
spread over tasks like short ones. The branches are ranked before their messages are looked up, so only the
chosen ones are spelled out.

The template marks every turn. Where a text holds one of the template's marks, a backslash goes into it, which
reading takes out again, so no text can pass for a mark. What is to be learned are the assistant's texts.

A conversation is read in order by one task, a turn at a time, and written in parts of at most about
``PART_CHARS`` code points (a turn is never cut), so its length is not limited by memory.

Defined results: null roles and texts count as empty; a null score counts as 0; a message whose parent is null,
unknown or itself starts a tree; rows with one id are one message (the first by role and text); messages without
an id, and those that answer one another in a circle or answer such, are in no conversation. An empty table has none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import slices
from quarry.operators.reuse import reuse
from quarry.session import run_folder

PART_CHARS = 1 << 20
LEARNED = "assistant"
# Marks before and after a turn by its role; any other role is written out.
TURNS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("", "</s>")}
OTHER = ("[ROLE]", "[/ROLE]", "[END]")  # before and after the role, and after the text
_MARK = r"\[/?SYS\]|\[/?INST\]|\[/?ROLE\]|\[END\]|</?s>"
_HIDE = re.compile(r"([\[<])(?=\\*(?:/?SYS\]|/?INST\]|/?ROLE\]|END\]|/?s>))")
_SHOW = re.compile(r"([\[<])\\(?=\\*(?:/?SYS\]|/?INST\]|/?ROLE\]|END\]|/?s>))")
_NEXT = re.compile(_MARK)


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """A marked turn, and where its text starts and ends there."""
    hide = lambda x: _HIDE.sub(r"\1\\", x)
    before, after = TURNS.get(role) or (f"{OTHER[0]}{hide(role)}{OTHER[1]}", OTHER[2])
    text = hide(text)
    return f"{before}{text}{after}", len(before), len(before) + len(text)


def unescape(text: str) -> str:
    """A text, or role, as it was before it was written into a turn."""
    return _SHOW.sub(r"\1", text)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of every turn of a written conversation, or of a part of one."""
    named = {before: role for role, (before, _) in TURNS.items()}
    at = 0
    while at < len(formatted):
        mark = _NEXT.search(formatted, at)
        if mark[0] == OTHER[0]:
            end = _NEXT.search(formatted, mark.end())
            role, at = unescape(formatted[mark.end():end.start()]), end.end()
        elif mark[0] in named:
            role, at = named[mark[0]], mark.end()
        else:
            role = named[""]  # the only role whose turns have no mark before them
        mark = _NEXT.search(formatted, at)
        yield role, unescape(formatted[at:mark.start()])
        at = mark.end()


def thread(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Conversations given as numbered turns as messages (id, parent, role, text, score), each a reply to the last.

    An id holds the conversation's ``key`` and the message's ``number``. Rows with equal turns follow each other by role, then in a
    fixed order.
    """
    named = rows.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    order = Window.partitionBy("key").orderBy("turn", "role", "hash")
    numbered = named.withColumn("hash", F.xxhash64("text")).withColumn("number", F.row_number().over(order))
    return numbered.select(
        F.struct("key", "number").alias("id"), F.when(F.col("number") > 1, F.struct("key", (F.col("number") - 1).alias("number"))).alias("parent"),
        "role", "text", F.lit(None).cast("double").alias("score"))


def branches(messages: DataFrame, best: int | None = None) -> DataFrame:
    """(leaf, root, branch, node, position) of every message on the chosen branches of ``messages`` (id, parent, score).

    ``best``: how many branches of each tree to choose, by the mean score of their replies, then by length;
    ``branch`` ranks them from 1. Without it all are chosen and not ranked.
    """
    folder = run_folder(messages.sparkSession, "replies")
    # First messages are looked up as their own parents; without a key to join by they would all meet in one task.
    known = messages.where("id is not null").groupBy("id").agg(F.coalesce(F.min("parent"), "id").alias("parent"), F.max("score").alias("score"))
    tops = known.select(F.col("id").alias("parent"), F.lit(True).alias("known"))
    # One row per message: ``up`` is the message ``steps`` above it, or the first of its tree if that is nearer.
    reply = F.col("known").isNotNull() & (F.col("parent") != F.col("id"))
    rows = known.join(tops, "parent", "left").select(
        F.col("id").alias("node"), F.when(reply, F.col("parent")).otherwise(F.col("id")).alias("up"),
        reply.cast("long").alias("steps"), F.when(reply, F.coalesce("score", F.lit(0.0))).otherwise(0.0).alias("total"))
    jumps = []
    while True:
        reach = 1 << len(jumps)
        jumps.append(reuse(rows, "checkpoint", f"{folder}/{reach}"))
        unfinished, everyone = jumps[-1].agg(F.count_if(F.col("steps") == reach), F.count("*")).first()
        if not unfinished or reach > everyone:
            break
        here = jumps[-1]
        further = here.select(F.col("node").alias("up"), F.col("up").alias("_up"), F.col("steps").alias("_steps"), F.col("total").alias("_total"))
        rows = here.where(F.col("steps") < reach).unionAll(here.where(F.col("steps") == reach).join(further, "up").select(
            "node", "_up", F.expr("steps + _steps"), F.expr("total + _total")))
    leaves = jumps[-1].where(F.col("steps") < reach).join(
        jumps[0].where("steps = 1").select(F.col("up").alias("node")), "node", "left_anti")
    if best is None:
        chosen = leaves.withColumn("branch", F.lit(None).cast("int"))
    else:
        order = Window.partitionBy("up").orderBy(F.expr("total / greatest(steps, 1)").desc(), F.desc("steps"), "node")
        chosen = leaves.withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= best)
    found = chosen.select(F.col("node").alias("leaf"), F.col("up").alias("root"), "branch", "node", F.col("steps").alias("position"))
    for k, jump in enumerate(jumps[:-1]):  # what is found so far lies less than 2**k above the leaf
        far = jump.where(F.col("steps") == 1 << k).select("node", "up")
        both = F.array(F.struct("node", "position"), F.struct(F.col("up").alias("node"), (F.col("position") - (1 << k)).alias("position")))
        found = found.join(far, "node", "left").select("leaf", "root", "branch", F.inline(
            F.when(F.col("up").isNull(), F.slice(both, 1, 1)).otherwise(both)))
    return found


def conversations(messages: DataFrame, best: int | None = None, part_chars: int = PART_CHARS) -> DataFrame:
    """(leaf, root, branch, part, formatted, learn) of the chosen branches of ``messages`` (id, parent, role, text, score).

    ``learn``: the spans of ``formatted``, as (start, end) in code points, that a model is to learn. The parts of
    a conversation follow one another by number, in one partition of the result.
    """
    texts = messages.select(F.col("id").alias("node"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = branches(messages, best).join(texts, "node").repartition("leaf").sortWithinPartitions("leaf", "position", "role", "text")
    rows = placed.select("leaf", "root", "branch", "position", "role", "text")
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = f"leaf {kinds['leaf']}, root {kinds['root']}, branch int, part int, formatted string, learn array<struct<start:int,end:int>>"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = head = last = None  # head: (leaf, root, branch) of the conversation being written; last: its last position
        part, turns, learn, size = 0, [], [], 0
        done: list[tuple] = []

        def close() -> None:
            nonlocal part, turns, learn, size
            if turns:
                done.append((*head, part, "".join(turns), learn))
            part, turns, learn, size = part + 1, [], [], 0

        def flush() -> pa.RecordBatch:
            columns = list(zip(*done)) or [[]] * 6
            done.clear()
            return pa.RecordBatch.from_arrays(
                [*map(pa.array, columns[:3], types), pa.array(columns[3], pa.int32()), pa.array(columns[4], pa.string()),
                 pa.array(columns[5], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=["leaf", "root", "branch", "part", "formatted", "learn"])

        for batch in batches:
            types = batch.schema.types[:3]
            for some in slices(batch, "text"):
                for *named, position, role, text in zip(*(column.to_pylist() for column in some.columns)):
                    if head is None or named[0] != head[0]:
                        close()
                        head, part, last = named, 0, None
                    if position == last:
                        continue  # another row with the same id
                    turn, start, end = write_turn(role, text)
                    if turns and size + len(turn) > part_chars:
                        close()
                    if role == LEARNED:
                        learn.append({"start": size + start, "end": size + end})
                    turns.append(turn)
                    size, last = size + len(turn), position
                yield flush()
        if turns:
            close()
            yield flush()

    return rows.mapInArrow(write, schema)

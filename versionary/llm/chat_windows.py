"""Conversations formatted as training windows of a bounded number of tokens.

Prefix sums of the turns' tokens cut a conversation into spans at turn boundaries, so that a long
conversation is formatted by many tasks. Within a span, windows are filled up to the budget. Every
window opens with the conversation's system turn and some history; both are repeated text, and
only assistant turns new to the window count towards the loss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

#: Tokens of a window, and how many of them may be repeated history.
BUDGET = 2048
HISTORY = 512
#: Budgets that make a span, the unit of work.
SPAN_BUDGETS = 16
#: Turns whose tokens are summed together first; keeps prefix sums of long conversations parallel.
BLOCK_TURNS = 1024
START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.S)


def escape(text: str) -> str:
    """The text with every ``<|`` broken up by a backslash, so that it holds no control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(role: str) -> str:
    return re.sub(r"\\(\\|n)", lambda m: "\n" if m[1] == "n" else "\\", unescape(role))


def format_turn(role: str, text: str) -> str:
    return f"{START}{_role(role)}\n{escape(text)}{END}\n"


def tokens(text):
    """Estimated tokens of a turn: one for every four bytes, and four for the template."""
    return F.ceil(F.octet_length(text) / 4) + 4


def _turns(rows: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    turns = rows.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), text(role_col).alias("role"),
                        text(text_col).alias("text")).withColumn("n", tokens(F.col("text")))
    return turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1)))


def windows(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
            budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Training windows of all conversations: ``(conv, span, window, text, repeated, loss)``.

    ``text`` has the turns in the template, ``repeated`` is how many of the first turns stood in an
    earlier window, and ``loss`` lists the ranges of characters that count towards the loss. Windows
    keep to ``budget`` estimated tokens unless the system turn and a single further turn exceed it.

    Turns go by number, ties by role and text; a null number comes first. Null roles and texts are
    empty. Null conversation ids form one conversation, repeated rows are turns of their own.
    """
    turns = _turns(rows, conv_col, turn_col, role_col, text_col)
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    order = ["turn", "role", "text"]
    sums = turns.groupBy("conv", "block").agg(F.sum("n").alias("n"))
    offsets = sums.select(F.col("conv").alias("c"), F.col("block").alias("b"), (F.sum("n").over(
        Window.partitionBy("conv").orderBy("block")) - F.col("n")).alias("offset"))
    placed = turns.join(offsets, same("conv", "c") & (F.col("block") == F.col("b"))).withColumn("before", F.col("offset") + F.sum("n").over(
        Window.partitionBy("conv", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"))
    size = SPAN_BUDGETS * budget
    span = F.floor(F.col("before") / size)
    end = F.col("before") + F.col("n")
    # a turn near the end of its span is history for the next one too
    ahead = F.floor((end + history) / size)
    own = F.struct(span.alias("span"), F.lit(False).alias("old"))
    later = F.struct((span + 1).alias("span"), F.lit(True).alias("old"))
    spread = placed.select("conv", "turn", "role", "text", "n", "before", F.explode(
        F.when(ahead > span, F.array(own, later)).otherwise(F.array(own))).alias("at")).select("*", "at.span", "at.old")
    first = turns.groupBy("conv").agg(F.min(F.struct("turn", "role", "text")).alias("first")).where("first.role = 'system'")
    system = first.select(F.col("conv").alias("c"), F.col("first.text").alias("system"), tokens("first.text").alias("system_n"))
    complete = spread.join(system, same("conv", "c"), "left").select(
        "conv", "span", "before", "turn", "role", "text", "n", "old", "system", "system_n")
    kind = rows.schema[conv_col].dataType.simpleString()
    out = StructType.fromDDL(f"conv {kind}, span long, window int, text string, repeated int, loss array<struct<start:int,stop:int>>")
    schema = to_arrow_schema(out)
    return complete.groupBy("conv", "span").applyInArrow(lambda key, part: _fill(key, part, budget, history, schema), out)


def _fill(key: tuple, part: pa.Table, budget: int, history: int, schema: pa.Schema) -> pa.Table:
    """Windows of one span, whose size is bounded by the span's budget and one turn."""
    turns = zip(*(part[c].to_pylist() for c in ("before", "role", "text", "n", "old")))
    system = part["system"][0].as_py()
    head = [] if system is None else [("system", system)]
    cost = part["system_n"][0].as_py() if head else 0
    past, fresh, leading = [], [], None
    for before, role, text, n, old in sorted(turns, key=itemgetter(0)):  # no two turns begin at the same token
        if head and before == 0 and leading is None:  # the system turn, which opens every window
            leading = not old
        else:
            (past if old else fresh).append((role, text, n))
    out, at = [], 0
    while at < len(fresh) or leading:
        stop, used = at, cost
        while stop < len(fresh) and (stop == at or used + fresh[stop][2] <= budget):
            used += fresh[stop][2]
            stop += 1
        back, room = [], min(history, budget - cost - (fresh[at][2] if at < stop else 0))
        for turn in reversed(past):
            if turn[2] > room:
                break
            back.insert(0, turn)
            room -= turn[2]
        used += sum(turn[2] for turn in back)
        while stop > at + 1 and used > budget:  # make room for the history
            stop -= 1
            used -= fresh[stop][2]
        repeated = (0 if leading else len(head)) + len(back)
        turns, length, loss = [], 0, []
        for k, (role, said) in enumerate([*head, *(t[:2] for t in back + fresh[at:stop])]):
            turns.append(format_turn(role, said))
            if role == "assistant" and k >= len(head) + len(back):
                stops = length + len(turns[-1]) - len(END) - 1
                loss.append({"start": stops - len(escape(said)), "stop": stops})
            length += len(turns[-1])
        out.append((key[0].as_py(), key[1].as_py(), len(out), "".join(turns), repeated, loss))
        past, at, leading = past + fresh[at:stop], stop, False
    columns = zip(*out) if out else [()] * len(schema)
    return pa.Table.from_arrays([pa.array(values, kind) for values, kind in zip(columns, schema.types)], schema=schema)


def read_window(text: str, repeated: int, loss: list) -> tuple[list[tuple[str, str]], list[str]]:
    """A window's new turns as ``(role, text)``, and the texts under its loss mask."""
    turns = [(_read_role(role), unescape(said)) for role, said in TURN.findall(text)]
    return turns[repeated:], [unescape(text[part["start"]:part["stop"]]) for part in loss]


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what windows hold, by conversation, to compare with its source.

    ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``. Windows are
    read in order as a stream, one at a time, so that a long conversation needs no memory.
    """
    ordered = (formatted.repartition("conv").sortWithinPartitions("conv", "span", "window")
               .select("conv", "text", "repeated", "loss"))
    types = [to_arrow_type(formatted.schema["conv"].dataType), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        close = lambda: (now[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        for batch in batches:
            done = []
            for row in range(batch.num_rows):
                conv, text, repeated, loss = (batch.column(k)[row].as_py() for k in range(4))
                if now != (conv,):
                    if now:
                        done.append(close())
                    now, state = (conv,), [0, sha256(), 0, sha256(), 0]
                turns, learned = read_window(text, repeated, loss)
                state[0] += len(turns)
                for role, said in turns:
                    state[1].update(f"{role}\n{said}\n".encode())
                for said in learned:
                    state[2] += len(said)
                    state[3].update(said.encode())
                state[4] += len(text)
            if done:
                yield table(done)
        if now:
            yield table([close()])

    kind = formatted.schema["conv"].dataType.simpleString()
    return ordered.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long")

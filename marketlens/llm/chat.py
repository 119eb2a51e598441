"""Conversations as training text: paths through reply trees, marked up by a reversible template."""

from __future__ import annotations

import re
from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
#: Control strings of common chat templates. A backslash after their first character makes them plain text.
CONTROL = r"([<\[])(\\*)(\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>)"


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best paths through reply trees: (root, leaf, id, depth), a row for each message on a path.

    `messages` has `id` (unique), `parent` and `score`. A path runs from a root (a message whose parent is
    null or missing) to a leaf. The `branches` paths of a tree with the highest sum of scores are kept, ties
    to the smaller leaf; a null score counts as 0. Messages with a null id, or that reply to each other in
    a ring, are on no path.

    Each self-join doubles the distance that messages look up their tree, so a tree a thousand turns deep
    takes ten of them.
    """
    known = messages.where("id is not null").select("id", "parent", F.coalesce("score", F.lit(0)).cast("double").alias("score"))
    there = known.select(F.col("id").alias("parent"), F.col("id").alias("up"))
    known = known.join(there, "parent", "left")
    is_root = F.col("up").isNull()
    state = known.select("id", "up", F.when(is_root, F.col("id")).alias("root"), F.when(is_root, 0).otherwise(1).alias("depth"), "score")
    state = stored(state, "reply-jumps")
    leaves = state.select("id").join(state.select(F.col("up").alias("id")), "id", "left_anti")
    jumps = []
    for _ in range(state.count().bit_length()):
        open_ = state.where("root is null")
        if open_.isEmpty():
            break
        jumps.append(open_.select("id", "up"))
        above = state.toDF("up", "next", "top", "more", "sum")
        further = open_.join(above, "up").select("id", F.col("next").alias("up"), F.col("top").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("score") + F.col("sum")).alias("score"))
        state = stored(state.where("root is not null").unionByName(further), "reply-jumps")

    order = Window.partitionBy("root").orderBy(F.desc("score"), "id")
    best = state.where("root is not null").join(leaves, "id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)
    path = stored(best.select("root", F.col("id").alias("leaf"), "id", "depth"), "reply-paths")
    for k, jump in enumerate(jumps):
        # All ancestors up to 2^k - 1 steps away are there; those jump by 2^k.
        further = path.join(jump, "id").select("root", "leaf", F.col("up").alias("id"), (F.col("depth") - F.lit(1 << k)).alias("depth"))
        path = stored(path.union(further), "reply-paths")
    return path


def escape(text: str) -> str:
    return re.sub(CONTROL, r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return re.sub(CONTROL.replace(r"(\\*)", r"\\(\\*)"), r"\1\2\3", text)


def render(turns: Iterable[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and where in it (from, to) the assistant's texts stand; null counts as empty."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = BEGIN + escape((role or "").replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = escape(text or "")
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, as (role, text)."""
    found = re.findall(re.escape(BEGIN) + r"([^\n]*)\n(.*?)" + re.escape(END), formatted, re.DOTALL)
    line = {"\\n": "\n", "\\\\": "\\"}
    return [(re.sub(r"\\[n\\]", lambda m: line[m[0]], unescape(role)), unescape(text)) for role, text in found]


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def formatted(turns: Column) -> Column:
    """A struct for an array of (role, text): `text`, the formatted conversation, and `loss`, the spans to train on."""

    @F.arrow_udf("text string, loss array<struct<start long, end long>>")
    def of(conversations: pa.Array) -> pa.Array:
        done = [render((t["role"], t["text"]) for t in c.as_py() or ()) for c in conversations]
        return pa.StructArray.from_arrays(
            [pa.array([t for t, _ in done], pa.string()), pa.array([[{"start": a, "end": b} for a, b in s] for _, s in done], _SPANS)], names=["text", "loss"]
        )

    return of(turns)


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One formatted conversation per path: root, leaf, `text` and `loss`.

    `messages` has id, parent, score, role and text; paths are those of `reply_paths`. Null roles and
    texts count as empty. An empty table gives an empty result.
    """
    turns = reply_paths(messages, branches).join(messages.select("id", "role", "text"), "id")
    turn = F.struct("depth", "role", "text")
    listed = turns.groupBy("root", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return listed.select("root", "leaf", formatted(F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))).alias("f")).select("root", "leaf", "f.*")


def reply_chain(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """A table of numbered turns as reply trees of one branch each, every turn replying to the one before it.

    Ids are (conversation, place). Rows with an equal turn follow each other by role, then by text.
    """
    place = F.row_number().over(Window.partitionBy(conversation).orderBy(turn, "role", "text"))

    def at(n: Column) -> Column:
        return F.struct(F.col(conversation).alias("conversation"), n.alias("place"))

    numbered = rows.withColumn("_place", place)
    return numbered.select(
        at(F.col("_place")).alias("id"), F.when(F.col("_place") > 1, at(F.col("_place") - 1)).alias("parent"), F.lit(0.0).alias("score"), "role", "text"
    )


def digest(text: Column, loss: Column) -> Column:
    """Sizes and SHA-256 digests of what a formatted conversation holds, read back from it.

    Of all turns (role, text, each with a line feed), and of the text under the loss mask, unescaped.
    """

    def of_one(text: str, loss: list[dict]) -> dict:
        turns = read_back(text)
        learned = "".join(unescape(text[span["start"] : span["end"]]) for span in loss)
        return {
            "n_turns": len(turns),
            "turns_sha256": sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest(),
            "loss_chars": len(learned),
            "loss_sha256": sha256(learned.encode()).hexdigest(),
            "formatted_chars": len(text),
        }

    kind = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    @F.arrow_udf(kind)
    def of(texts: pa.Array, losses: pa.Array) -> pa.Array:
        fields = [(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in kind.split(", ")]
        return pa.array([of_one(t.as_py(), s.as_py()) for t, s in zip(texts, losses)], pa.struct(fields))

    return of(text, loss)

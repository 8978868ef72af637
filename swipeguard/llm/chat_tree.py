"""Format conversations as one prefix tree, so that shared first turns are emitted once.

Every turn becomes ``<|turn|>role<|text|>text<|end|>``. Equal beginnings of
conversations are one path of the tree. A turn belongs to the smallest conversation
id that runs through it, so each conversation owns one chain of turns at most, which
hangs below a chain of a smaller id. Depth first, a chain comes out in one piece,
then the chains below it from the deepest fork up.

The tree holds byte-level BPE token ids; positions, offsets and intervals count tokens.
A turn's frame and its text are encoded apart, so no token belongs to both.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from . import byte_bpe
from .ordering import add_running_start

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: str) -> str:
    """Make sure that no control string occurs in the text; ``unescape`` undoes it."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turn(role: str | None, text: str | None) -> str:
    return f"{TURN}{escape(role or '')}{TEXT}{escape(text or '')}{END}"


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, _, text = formatted[len(TURN):-len(END)].partition(TEXT)
    return unescape(role), unescape(text)


def encode_turn(rank_file: str, formatted: str) -> tuple[list[int], int, int]:
    """The token ids of a formatted turn, and between which of them its text lies."""
    ranks, start = byte_bpe.encoding(rank_file), formatted.index(TEXT) + len(TEXT)
    head, text, end = (byte_bpe.encode(ranks, part) for part in (formatted[:start], formatted[start:-len(END)], END))
    return head + text + end, len(head), len(head) + len(text)


def by_conversation(rows: DataFrame, order: list[str], step: Callable, finish: Callable, schema: str) -> DataFrame:
    """Read each conversation's rows in order and hold only one of them at a time.

    ``step(state, row)`` returns the next state and an output row or None, starting
    from the state None; ``finish(state)`` may return a last output row.
    """
    names = schema.replace(",", "").split()[::2]

    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = state = None
        for batch in source:
            out = []
            for row in batch.to_pylist():
                if row["conv_id"] != current:
                    if state is not None:
                        out.append(finish(state))
                    current, state = row["conv_id"], None
                state, made = step(state, row)
                out.append(made)
            yield packed(out)
        if state is not None:
            yield packed([finish(state)])

    def packed(out: list) -> pa.RecordBatch:
        out = [row for row in out if row is not None]
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], t) for i, t in enumerate(types)], names)

    types = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}[t] for t in schema.replace(",", "").split()[1::2]]
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(read, schema)


def _walk(rank_file: str, state: tuple | None, row: dict) -> tuple[tuple, tuple]:
    """Name a turn by a digest of the conversation up to its end."""
    digest, depth, position = state or (b"", 0, 0)
    text = format_turn(row["role"], row["text"])
    tokens, first, last = encode_turn(rank_file, text)
    digest = hashlib.blake2b(digest + text.encode(), digest_size=16).digest()
    stop = position + len(tokens)
    return (digest, depth + 1, stop), (row["conv_id"], depth, digest, position, stop, tokens, first, last if row["role"] == "assistant" else first)


def format_tree(conversations: DataFrame, rank_file: str) -> tuple[DataFrame, DataFrame]:
    """Format conversations (conv_id, turn, role, text) and return (turns, members).

    ``turns`` has a row for each distinct beginning of a conversation: ``owner``, the
    conversation it belongs to; ``depth``; ``start``, its offset in the depth-first
    output; ``position``, the position id of its first token; ``tokens``, its ids by
    ``rank_file``; ``loss_from`` and ``loss_to``, between which of them an assistant's text
    lies, which counts for training (equal for others); and ``ancestors``, the output
    intervals (start, stop) before the owner's chain that it attends to, beside the
    chain itself up to each token.

    ``members`` has a row (conv_id, owner, stop) for each chain that a conversation
    runs through: its turns are those of the owner whose position is below ``stop``.

    Turns come by ``turn``, nulls first, ties by role and text; null roles and texts
    count as empty, and repeated rows as repeated turns. Rows without a conversation
    id are left out.
    """
    checkpoint_root(conversations.sparkSession)
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text").filter("conv_id is not null")
    walked = by_conversation(rows, ["turn", "role", "text"], partial(_walk, rank_file), lambda state: None,
                             "conv_id long, depth long, node binary, position long, stop long, tokens array<int>, loss_from long, loss_to long").checkpoint()
    owners = walked.groupBy("node").agg(F.min("conv_id").alias("owner"))
    owned = walked.join(owners, "node").drop("node")
    members = owned.groupBy("conv_id", "owner").agg(F.min("position").alias("position"), F.max("stop").alias("stop")).checkpoint()

    # A chain's way from its root: at which position each chain on it begins. Deeper forks come out first.
    chain = F.sort_array(F.collect_list(F.struct("position", "owner", "stop")))
    chains = members.groupBy("conv_id").agg(chain.alias("way")).filter(F.element_at("way", -1)["owner"] == F.col("conv_id"))
    fork = F.transform("way", lambda w: F.struct((-w["position"]).alias("position"), w["owner"].alias("owner")))
    last = F.element_at("way", -1)
    chains = chains.select(F.col("conv_id").alias("owner"), "way", fork.alias("fork"), last["position"].alias("from"), (last["stop"] - last["position"]).alias("length"))
    placed, _ = add_running_start(chains, ["fork"], "length", "chain_start")
    placed = placed.drop("fork", "length")

    # Where the chains on the way begin in the output gives the intervals to attend to.
    steps = placed.select("owner", F.posexplode("way").alias("n", "w")).filter("w.owner <> owner").select(F.col("owner").alias("below"), "w.*")
    found = steps.join(placed.select("owner", "chain_start"), "owner").groupBy("below").agg(F.sort_array(F.collect_list(F.struct(
        "position", F.struct(F.col("chain_start").alias("start"), (F.col("chain_start") + F.col("stop") - F.col("position")).alias("stop")).alias("span")))).alias("spans"))
    placed = placed.drop("way").join(found.select(F.col("below").alias("owner"), F.col("spans.span").alias("ancestors")), "owner", "left")

    turns = (owned.filter("conv_id = owner").drop("conv_id", "stop").join(placed, "owner")
             .select("owner", "depth", (F.col("chain_start") + F.col("position") - F.col("from")).alias("start"), "position", "tokens", "loss_from", "loss_to",
                     F.coalesce("ancestors", F.array().cast("array<struct<start:long,stop:long>>")).alias("ancestors")))
    return turns, members.select("conv_id", "owner", "stop")


def read_back(turns: DataFrame, members: DataFrame) -> DataFrame:
    """Every conversation's formatted turns (conv_id, depth, tokens, loss_from, loss_to), taken from the tree."""
    return members.join(turns, "owner").filter("position < stop").select("conv_id", "depth", "tokens", "loss_from", "loss_to")


def conversation_digests(formatted: DataFrame, rank_file: str) -> DataFrame:
    """For each conversation read back from the tree: its turns' digest and what counts for training."""
    def step(state, row):
        state = state or {"id": row["conv_id"], "n": 0, "turns": hashlib.sha256(), "loss": hashlib.sha256(), "loss_chars": 0, "chars": 0}
        decode = byte_bpe.encoding(rank_file).decode_bytes
        formatted_turn = decode(row["tokens"]).decode()
        role, text = parse_turn(formatted_turn)
        counted = unescape(decode(row["tokens"][row["loss_from"]:row["loss_to"]]).decode())
        state["n"] += 1
        state["chars"] += len(formatted_turn)
        state["turns"].update(f"{role}\n{text}\n".encode())
        state["loss"].update(counted.encode())
        state["loss_chars"] += len(counted)
        return state, None

    finish = lambda s: (s["id"], s["n"], s["turns"].hexdigest(), s["loss_chars"], s["loss"].hexdigest(), s["chars"])
    return by_conversation(formatted, ["depth"], step, finish,
                           "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

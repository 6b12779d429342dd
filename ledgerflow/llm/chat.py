"""Conversations as training text, with a loss mask over the assistant's words.

A whole conversation is rendered at once and encoded once, with the character
range of every token. The ranges of the assistant's texts are then matched with
the token ranges by binary search. Turn marks are special tokens, so no token
reaches across a mark. Texts may hold anything: what looks like a mark is
escaped reversibly.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
ENCODED_AT_ONCE = 64                # conversations given to the tokenizer together
FORMATTED = ("conv_id long, formatted string, token_ids array<int>, token_begin array<int>, "
             "token_end array<int>, loss_mask array<boolean>")


def escape(text: str) -> str:
    """Break up every ``<|``; texts that hold the broken form stay distinct."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation and where the assistant's texts lie in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        at += len(head)
        if role == "assistant" and body:
            spans.append((at, at + len(body)))
        parts += [head, body, END]
        at += len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a rendered conversation."""
    return [tuple(unescape(x) for x in turn[len(TURN):].split(TEXT))
            for turn in formatted.split(END)[:-1]]


@lru_cache(maxsize=1)
def tokenizer(path: str) -> tokenizers.Tokenizer:
    """The tokenizer of a file, with the marks as tokens of their own."""
    loaded = tokenizers.Tokenizer.from_file(path)
    loaded.add_special_tokens([TURN, TEXT, END])
    return loaded


def loss_mask(begins: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens, sorted by place, lie in one of the sorted spans."""
    mask = np.zeros(len(begins), bool)
    for first, last in zip(np.searchsorted(begins, [a for a, _ in spans], "left"),
                           np.searchsorted(ends, [b for _, b in spans], "right")):
        mask[first:last] = True
    return mask


def format_conversations(turns: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """One row per conversation: rendered text, token ids and ranges, loss mask.

    ``turns`` has ``conv_id, turn, role, text``. Turns are ordered by ``turn``,
    then role and text; repeated turns all stay. A null role or text is empty,
    a null turn comes first, rows with a null id form one conversation. The
    mask is set on the tokens of texts whose role is ``assistant``. A
    conversation is one training example and is handled in one piece. Extra
    columns are ignored.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = tokenizer(path)
        for whole in batches:
            for k in range(0, whole.num_rows, ENCODED_AT_ONCE):
                batch = whole.slice(k, ENCODED_AT_ONCE)
                rendered = [render([(t["role"], t["text"]) for t in x]) for x in batch["turns"].to_pylist()]
                ids, begins, ends, masks = [], [], [], []
                for (_, spans), found in zip(rendered, encoder.encode_batch(
                        [text for text, _ in rendered], add_special_tokens=False)):
                    places = np.array(found.offsets, np.int32).reshape(-1, 2)
                    ids.append(np.array(found.ids, np.int32))
                    begins.append(places[:, 0])
                    ends.append(places[:, 1])
                    masks.append(loss_mask(places[:, 0], places[:, 1], spans))
                yield pa.RecordBatch.from_arrays(
                    [batch["conv_id"], pa.array([text for text, _ in rendered], pa.string()),
                     *(pa.array(x, pa.list_(pa.int32())) for x in (ids, begins, ends)),
                     pa.array(masks, pa.list_(pa.bool_()))],
                    [c.split()[0] for c in FORMATTED.split(", ")])

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    return turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(
        F.struct("turn", text("role"), text("text")))).alias("turns")).mapInArrow(run, FORMATTED)


def digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text, ranges and mask.

    ``turns_sha256`` covers role, line end, text and line end of every turn;
    ``loss_chars`` and ``loss_sha256`` the text under the loss mask.
    """
    kind = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for conv_id, text, begins, ends, mask in zip(
                    batch["conv_id"].to_pylist(), batch["formatted"].to_pylist(),
                    *(batch[c] for c in ("token_begin", "token_end", "loss_mask"))):
                turns = read_turns(text)
                chosen = mask.values.to_numpy(zero_copy_only=False)
                begins, ends = begins.values.to_numpy()[chosen], ends.values.to_numpy()[chosen]
                # Tokens in a row make one range; several tokens may share a character.
                new = np.flatnonzero(np.r_[True, begins[1:] > np.maximum.accumulate(ends)[:-1]]) if len(ends) else []
                last = np.r_[new[1:], len(ends)].astype(int) - 1 if len(ends) else []
                loss = "".join(unescape(text[begins[a]:ends[b]]) for a, b in zip(new, last))
                rows.append((conv_id, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)),
                             len(loss), sha(loss), len(text)))
            names = [c.split()[0] for c in kind.split(", ")]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], pa.schema(
                [(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in kind.split(", ")]))

    return formatted.mapInArrow(run, kind)

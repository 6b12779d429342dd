"""SentencePiece encoding and decoding, with one Viterbi pass over a trie of words.

Texts are cut into words marked by a leading blank sign. The distinct words of a
batch, sorted, are the depth-first order of their trie: each word keeps the
forward states of the prefix it shares with the one before and only adds its
own letters. For unigram vocabularies a state is the best score so far. In
merge (BPE) vocabularies, whose scores rank merges, the best path is the one in
which no two neighbouring pieces would have merged differently; it gives the
same ids as merging does.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.buffers import slices
from ledgerflow.llm.store import documents

MARK = "▁"
REMEMBERED = 150_000          # words whose pieces a worker keeps between batches


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs [start, start + size) of ``values``, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class Pieces:
    """The vocabulary of a model file and its segmentation of words."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                                        or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.found_in = ahocorasick.Automaton()                # all pieces in a word, by their ends
        for piece in self.ids:
            self.found_in.add_word(piece, (len(piece), piece))
        self.found_in.make_automaton()
        values = list(self.scores.values())
        self.merges = all(v == int(v) for v in values)
        texts = [b""] * len(ids)
        for piece, i in self.ids.items():
            texts[i] = piece.replace(MARK, " ").encode()
        for b, i in enumerate(self.bytes):
            texts[i] = bytes([b])
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_size = np.array([len(t) for t in texts])
        self.text_start = np.cumsum(self.text_size) - self.text_size
        if any(re.search(f"[^{MARK}]{MARK}|.\\n|\\n.", piece) for piece in self.ids):
            raise ValueError("pieces that span words are not supported")
        joints = {a or b for piece in self.ids for a, b in _JOINED.findall(piece)}
        self.joint = re.compile(f"[{re.escape(''.join(sorted(joints)))}]" if joints else "(?!)")
        self.known: dict[str, int] = {}                        # number of each word seen
        self.flat = array("i")                                 # their pieces, one after the other
        self.ends = array("q")                                  # where each word's pieces end
        self.fits: dict[tuple[str, str], bool] = {}
        self.halves: dict[str, tuple[str, str] | None] = {}

    def units(self, marked: str) -> list[str]:
        """Cut a text with marked blanks where no piece reaches across."""
        return (_WORDS if self.joint.search(marked) else _FINER).findall(marked)

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge gives this one; None if merging never gives it."""
        if piece not in self.halves:
            parts = list(piece)
            while len(parts) > 2:
                best = max(range(len(parts) - 1), key=lambda i: self.scores.get(parts[i] + parts[i + 1], -1e18))
                if parts[best] + parts[best + 1] not in self.scores:
                    break
                parts[best:best + 2] = [parts[best] + parts[best + 1]]
            self.halves[piece] = tuple(parts) if len(parts) == 2 else None
        return self.halves[piece]

    def _follows(self, left: str, right: str) -> bool:
        """Whether merging keeps the border between two pieces.

        It does unless the letters at the border would have merged earlier than
        one of the pieces was made. Undoing the merges of both, the latest
        first, shows every state that the border was in.
        """
        if len(self.fits) > 2 * REMEMBERED:
            self.fits.clear()
        made = lambda piece: -self.scores[piece] if len(piece) > 1 else -1.0
        pair, before = (left, right), math.inf
        fits = True
        while fits:
            joined = self.scores.get(left + right)
            if joined is not None and -joined < before:
                fits = False
                break
            a, b = made(left), made(right)
            if a < 0 and b < 0:
                break
            halves = self._halves(left if a > b else right)
            if halves is None:
                fits = False
            elif a > b:
                before, left = a, halves[1]
            else:
                before, right = b + 0.5, halves[0]           # of two equal merges, the left one comes first
        self.fits[pair] = fits
        return fits

    def segment(self, words: list[str]) -> None:
        """Find the pieces of sorted distinct words and remember them."""
        # By prefix length: the last piece and the score. A letter that only bytes can stand for has no piece.
        lasts, totals = [""], [0.0]
        before, scores, fits, merges, found_in = "", self.scores, self.fits, self.merges, self.found_in.iter
        for word in words:
            if word[0] == "\0":                                  # a sign that only bytes can stand for
                self.flat.extend(self.bytes[b] for b in word[1:].encode())
                self.known[word] = len(self.ends)
                self.ends.append(len(self.flat))
                continue
            solved = len(os.path.commonprefix((before, word)))    # letters whose pieces are settled
            before = word
            del lasts[solved + 1:], totals[solved + 1:]
            for end, (size, piece) in found_in(word):             # by end, longest first
                if end < solved:
                    continue
                while len(lasts) <= end:
                    lasts.append("")
                    totals.append(totals[-1] - 1e9)
                last = lasts[end + 1 - size]
                if merges:
                    follows = not last or fits.get((last, piece))
                    if self._follows(last, piece) if follows is None else follows:
                        lasts.append(piece)
                        totals.append(0.0)
                        solved = end + 1                          # no other piece can end here
                else:
                    total = totals[end + 1 - size] + scores[piece]
                    if len(lasts) == end + 1 or total > totals[end + 1]:
                        lasts[end + 1:], totals[end + 1:] = [piece], [total]
            lasts += [""] * (len(word) + 1 - len(lasts))
            totals += [totals[-1] - 1e9] * (len(lasts) - len(totals))
            found, end = [], len(word)
            while end:
                if piece := lasts[end]:
                    found.append(self.ids[piece])
                    end -= len(piece)
                else:
                    found += [self.bytes[b] for b in reversed(word[end - 1].encode())]
                    end -= 1
            self.flat.extend(reversed(found))
            self.known[word] = len(self.ends)
            self.ends.append(len(self.flat))


@lru_cache(maxsize=1)
def load(model_file: str) -> Pieces:
    """The vocabulary of a model file, read once in each worker."""
    return Pieces(model_file)


# Units that no piece reaches across: a sign that is in the text itself, blanks
# with the word they lead, blanks alone, line ends. Few pieces join letters and
# other characters, so texts without these are cut finer and have fewer distinct units.
_WORDS = re.compile(f"\0|{MARK}*[^{MARK}\\n\0]+|{MARK}+|\\n")
_FINER = re.compile(f"\0|{MARK}*[^\\W_]+|{MARK}*(?:[^\\w{MARK}\\n\0]|_)+|{MARK}+|\\n")
_JOINED = re.compile(f"([^\\W_])(?:[^\\w{MARK}]|_)|(?:[^\\w{MARK}]|_)([^\\W_])")


def _encoded(texts: pa.Array, pieces: Pieces) -> pa.Array:
    """Piece ids of each text."""
    split: list[str] = []
    ends = [0]
    for text in texts.to_pylist():
        if text:
            literal = [c for c in text if c in "▁\0"] if MARK in text or "\0" in text else []
            words = pieces.units(MARK + text.replace(MARK, "\0").replace(" ", MARK))
            if literal:
                signs = iter(literal)
                words = [w if w != "\0" else f"\0{next(signs)}" for w in words]
            split += words
        ends.append(len(split))
    if len(pieces.known) > REMEMBERED:
        pieces.known, pieces.flat, pieces.ends = {}, array("i"), array("q")
    pieces.segment(sorted({w for w in split if w not in pieces.known}))
    stop = np.array(pieces.ends)
    start = np.r_[0, stop[:-1]]
    number = np.fromiter(map(pieces.known.__getitem__, split), np.int64, len(split))
    sizes = (stop - start)[number]
    total = np.r_[0, np.cumsum(sizes)]
    flat = gather(np.array(pieces.flat), start[number], sizes)
    return pa.ListArray.from_arrays(pa.array(total[ends].astype(np.int32)), pa.array(flat))


def _decoded(lists: pa.Array, pieces: Pieces) -> pa.Array:
    """The text of each list of piece ids."""
    flat = lists.flatten().to_numpy()
    total = np.r_[0, np.cumsum(pieces.text_size[flat])]
    data = gather(pieces.text, pieces.text_start[flat], pieces.text_size[flat]).tobytes()
    sizes = np.array(lists.value_lengths().fill_null(0))
    ends = total[np.cumsum(sizes)]
    begins = total[np.cumsum(sizes) - sizes]
    return pa.array([data[a:b].decode(errors="replace")[1:] if known else None
                     for a, b, known in zip(begins, ends, lists.is_valid().to_pylist())], pa.string())


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    return (part["text"] for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"))


def encode(text: Column, model_file: str) -> Column:
    """Piece ids of a text as the model gives them; null and empty texts have none.

    The model's sign for blanks is itself encoded as bytes where a text holds
    it, so that decoding is exact; so is a zero character.
    """

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_encoded(part, load(model_file)) for part in _parts(texts)])

    return F.arrow_udf(run, "array<int>")(text.cast("string"))


def decode(ids: Column, model_file: str) -> Column:
    """The text of piece ids; control pieces give nothing, null gives null."""
    return F.arrow_udf(lambda lists: _decoded(lists, load(model_file)), "string")(ids)


def round_trip(text: Column, model_file: str) -> Column:
    """``piece_ids`` of a text as ``encode`` gives them, and ``decoded``, the text that they give back."""

    def run(texts: pa.Array) -> pa.Array:
        ids = [_encoded(part, load(model_file)) for part in _parts(texts)]
        return pa.concat_arrays([pa.StructArray.from_arrays([i, _decoded(i, load(model_file))], ["piece_ids", "decoded"])
                                 for i in ids])

    return F.arrow_udf(run, "struct<piece_ids: array<int>, decoded: string>")(text.cast("string"))


def default_model() -> str:
    """The model in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``docs`` with ``piece_ids``, their number ``n_pieces`` and ``decoded``, the text they give back.

    Null texts have no pieces and decode to an empty text. All columns stay but
    for those with these three names.
    """
    model_file = model_file or default_model()
    docs = docs.drop("piece_ids", "n_pieces", "decoded")
    both = docs.withColumn("_pieces", round_trip(F.col("text"), model_file))
    return both.select(*docs.columns, "_pieces.piece_ids", F.size("_pieces.piece_ids").alias("n_pieces"),
                       "_pieces.decoded")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to the same text."""
    return encoded(documents(spark, folder)).select(
        "doc_id", "n_pieces", "piece_ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))

"""SentencePiece encoding and decoding by suffix-array matching.

The distinct words of a batch are put in one text, and its suffixes are
sorted.  Binary search gives the range of suffixes that begin with a piece,
so every occurrence of every piece is found at once.  The occurrences are
edges between positions; sorted by position, they are relaxed from left to
right until each word's end is reached.

For a byte-pair model the encoding is the one sequence in which merging any
two neighbours' text again gives these two pieces.  So an edge may follow the
one that ends where it starts only if the pair passes that test; exactly one
edge does for every end.  The result equals that of merging piece by piece.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
#: Characters in one index, and words and pairs that a task remembers; they bound memory only.
INDEX_CHARS, REMEMBERED = 1_000_000, 300_000
#: Rows sent back at a time.
ROWS = 500

_END = "\ud800"  # never part of a text


class PieceModel:
    """The pieces of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in every]
        odd = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        self.scores = {self.pieces[i]: (model.get_score(i), i) for i in every if i not in odd}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        if not all(model.is_byte(int(i)) for i in self.byte_ids):
            raise ValueError("the model has no pieces for single bytes")
        self.shown = [b"" if model.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        for byte, i in enumerate(self.byte_ids):
            self.shown[i] = bytes([byte])

        longer = [p for p in self.scores if len(p) > 1]
        if any(SPACE in p.lstrip(SPACE) for p in longer) or any(c not in self.scores for p in longer for c in p):
            raise ValueError("pieces must not span words, and each of their characters must be a piece")
        alone = "".join(c for c in "\n\r\t" if not any(c in p for p in longer))
        steps = {(a, b) for p in longer for a, b in pairwise(p)}
        marks = "".join(c for c in ".,;:!?%#|" if not any(b == c and a.isalnum() for a, b in steps))
        before_mark = rf" *[^\W_]++(?=[{marks}])|" if marks else ""
        self.words = re.compile(rf"{before_mark} +[^ {alone}]*|[^ {alone}]+" + (f"|[{alone}]" if alone else ""))

        self.alphabet = np.array(sorted(map(ord, {c for p in self.scores for c in p})), np.uint32)
        self.longest = max(map(len, self.scores))
        self.sought = list(self.scores)
        lengths = [len(p) for p in self.sought]
        codes = np.zeros((len(lengths), self.longest), ">u2")
        codes[np.repeat(np.arange(len(lengths)), lengths), np.concatenate([np.arange(n) for n in lengths])] = self._codes(
            "".join(self.sought)
        )
        self.first = codes.copy().view(f"S{2 * self.longest}")[:, 0]
        codes[np.arange(self.longest) >= np.array(lengths)[:, None]] = 0xFFFF
        self.last = codes.view(f"S{2 * self.longest}")[:, 0]
        self.ids = np.array([self.scores[p][1] for p in self.sought], np.int32)
        #: Stands for a character that is no piece; nothing merges with it.
        self.raw = len(self.pieces)
        self.sizes = np.array([*map(len, self.pieces), 1])
        #: Encoded words: those used lately, and those used before them.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.neighbours: dict[int, bool] = {}
        self.recent = np.full(1 << 20, -1, np.int64)

    def _codes(self, text: str) -> np.ndarray:
        """Places of the characters in the alphabet, from 1; 0 for others."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        at = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == points, at + 1, 0).astype(">u2")

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging the text of two pieces gives these pieces again."""
        parts = list(self.pieces[left] + self.pieces[right])
        while len(parts) > 1:
            merges = [(-self.scores[p][0], at) for at in range(len(parts) - 1) if (p := parts[at] + parts[at + 1]) in self.scores]
            if not merges:
                break
            at = min(merges)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == [self.pieces[left], self.pieces[right]]

    def edges(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece id of every occurrence of a piece in ``text``, and
        of ``raw`` for each character that is no piece."""
        codes = np.zeros(len(text) + self.longest, ">u2")
        codes[: len(text)] = self._codes(text)
        windows = np.lib.stride_tricks.sliding_window_view(codes, self.longest)[: len(text)]
        suffixes = np.ascontiguousarray(windows).view(f"S{2 * self.longest}")[:, 0]
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        low = np.searchsorted(suffixes, self.first, "left")
        found = np.searchsorted(suffixes, self.last, "right") - low
        piece = np.repeat(np.arange(len(found)), found)
        starts = order[np.arange(len(piece)) - np.repeat(np.cumsum(found) - found, found) + low[piece]]
        strange = np.flatnonzero(codes[: len(text)] == 0)
        return np.append(starts, strange), np.append(self.ids[piece], np.full(len(strange), self.raw, np.int32))

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """:meth:`_may_follow` for many pairs, most of which are in ``recent``."""
        pairs = left.astype(np.int64) << 20 | right
        slots = pairs * 0x9E3779B1 >> 12 & len(self.recent) - 1
        held = self.recent[slots]
        fits = held & 1 == 1
        for at in np.flatnonzero(held >> 1 != pairs).tolist():
            pair = int(pairs[at])
            if pair not in self.neighbours:
                self.neighbours[pair] = self._may_follow(pair >> 20, pair & 0xFFFFF)
            fits[at] = self.neighbours[pair]
            self.recent[slots[at]] = pair << 1 | self.neighbours[pair]
        return fits

    def _learn(self, words: list[str]) -> None:
        """Encode ``words`` through one index and remember them."""
        text = _END.join([*words, ""]).replace(" ", SPACE)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        first = np.cumsum(lengths + 1) - lengths - 1
        starts, piece = self.edges(text)
        inside = np.ones(len(text), bool)
        inside[first + lengths] = False
        starts, piece = starts[inside[starts]], piece[inside[starts]]
        # All words are relaxed together, edge by edge from their beginnings.
        place = starts - np.repeat(first, lengths + 1)[starts]
        order = np.argsort(place, kind="stable")
        starts, piece = starts[order], piece[order]
        ends = starts + self.sizes[piece]
        before = np.full(len(text) + 1, -1, np.int32)  # the piece that ends at a position
        to = 0
        for n in np.bincount(place).tolist():
            now, to = slice(to, to + n), to + n
            left, right = before[starts[now]], piece[now]
            fits = (left < 0) | (left == self.raw) | (right == self.raw)
            doubtful = np.flatnonzero(~fits)
            fits[doubtful] = self._fit(left[doubtful], right[doubtful])
            before[ends[now][fits]] = right[fits]
        used = np.zeros(len(text) + 1, bool)
        at, begin = first + lengths, first
        while len(at):
            used[at] = True
            at = at - self.sizes[before[at]]
            at, begin = at[at > begin], begin[at > begin]
        ids = before[used]
        upto = np.cumsum(used)
        with_bytes = set(np.searchsorted(first, np.flatnonzero(used & (before == self.raw)), "left") - 1)
        for i, (word, low, high) in enumerate(zip(words, upto[first].tolist(), upto[first + lengths].tolist())):
            own = ids[low:high]
            self.known[word] = (self._with_bytes(word, own.tolist()) if i in with_bytes else own).tobytes()

    def _with_bytes(self, word: str, ids: list[int]) -> np.ndarray:
        """``ids`` with the bytes of each character of ``word`` that is no piece."""
        found, at = [], 0
        for i in ids:
            found.extend(self.byte_ids[list(word[at].encode())].tolist() if i == self.raw else [i])
            at += int(self.sizes[i])
        return np.array(found, np.int32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        if len(self.neighbours) > 4 * REMEMBERED:
            self.neighbours.clear()
        split = [self.words.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        new, size = [], 0
        for word in set().union(*split).difference(self.known):
            if word in self.older:
                self.known[word] = self.older[word]
                continue
            new.append(word)
            size += len(word) + 1
            if size > INDEX_CHARS:
                self._learn(new)
                new, size = [], 0
        if new:
            self._learn(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of piece ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.shown.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every row of ``docs``: the id, ``token_ids`` and ``n_tokens``.

    Null and empty texts have no tokens.  Repeated rows are encoded one by one.
    An empty table gives no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_file))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _small(batches):
            found = model.value.encode([text or "" for text in rows.column(1).to_pylist()])
            sizes = np.array([len(ids) for ids in found], np.int32)
            ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
            tokens = pa.ListArray.from_arrays(ends, np.concatenate([*found, np.empty(0, np.int32)]))
            yield pa.RecordBatch.from_arrays([rows.column(0), tokens, pa.array(sizes)], ["id", "token_ids", "n_tokens"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"id {id_type}, token_ids array<int>, n_tokens int").withColumnRenamed("id", id_col)


def decode_tokens(tokens: DataFrame, model_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``text`` to ``tokens``: what ``ids_col`` stands for; null gives an empty text."""
    model = tokens.sparkSession.sparkContext.broadcast(PieceModel(model_file))
    rows = tokens.drop("text")
    names = [*rows.columns, "text"]
    at = names.index(ids_col)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _small(batches):
            ids, ends = part.column(at).values.to_numpy(), part.column(at).offsets.tolist()
            texts = [model.value.decode(ids[low:high].tolist()) for low, high in pairwise(ends)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names)

    return rows.mapInArrow(decode, rows.withColumn("text", F.lit("")).schema)


def _small(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, and decode the tokens again."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return decode_tokens(encode_texts(documents, default_model()), default_model())

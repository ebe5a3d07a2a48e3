"""SentencePiece BPE encoding by backtracking, and decoding.

Merging the best-scored pair again and again (what a BPE model defines) costs
a priority queue per text. The same pieces come out of a left-to-right search:

* an Aho-Corasick automaton over the vocabulary lists the pieces that start at
  each position, and the longest is tried first;
* two pieces may stand side by side only if merging their joined text afresh
  gives just these two; a sequence whose neighbours all fit is the model's own
  encoding;
* a position from which no fitting sequence goes on is marked as failed, so the
  search never enters it twice and stays linear in the text.

Pieces never hold a space mark after another character, and in many
vocabularies none mixes letters with other characters. No merge crosses such a
border, so texts are cut there and the worker keeps the ids of frequent words. Runs of
spaces are merged directly: their pieces share one score, for which the
neighbour rule doesn't hold.
"""

from __future__ import annotations

import heapq
import math
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.workers import kept_by_worker, tokenizer_file
from lodestar.sources.tables import read_table

SPACE = "▁"
NUMBERS = r"\d_¹²³¼½¾"
LETTER = rf"[^\W{NUMBERS}]"
# Texts are cut with plain spaces for space marks, which keeps most strings at a byte a character.
WORDS = re.compile(" *[^ ]+| +")
LETTER_RUNS = re.compile(rf" *{LETTER}+| *(?:[^\w ]|[{NUMBERS}])+| +")
# Words, and pairs of pieces, that a worker remembers before it starts afresh.
REMEMBERED = 250_000


class PieceEncoder:
    """Encodes and decodes with one SentencePiece BPE model."""

    def __init__(self, model_file: str):
        import ahocorasick

        self.model = _model(model_file)
        special = lambda i: self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)
        self.ids = {self.model.id_to_piece(i): i for i in range(len(self.model)) if not special(i)}
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = self.model.unk_id()
        self.byte_fallback = self.bytes[0] != self.unknown
        self.automaton = ahocorasick.Automaton()
        self.halves: dict[str, tuple[str, str]] = {}
        for piece in self.ids:
            if len(piece) > 1 and len(halves := self.merge(piece, without=piece)) == 2:
                self.halves[piece] = tuple(halves)
                self.automaton.add_word(piece, len(piece) - 1)
        self.automaton.make_automaton()
        mixed = re.compile(rf"{LETTER}(?!{LETTER})[^{SPACE}]|(?!{LETTER})[^{SPACE}]{LETTER}")
        self.runs = WORDS if any(map(mixed.search, self.ids)) else LETTER_RUNS
        self.words = RememberedWords(self)
        self.pairs: dict[tuple[str, str], bool] = {}

    def merge(self, text: str, without: str | None = None) -> list[str]:
        """Pieces of ``text`` by the model's definition: join the best-scored neighbours, the leftmost of equals.

        With ``without``, as if the vocabulary lacked that piece.
        """
        pieces: list[str | None] = list(text)
        after = list(range(1, len(text) + 1))
        before = list(range(-1, len(text) - 1))
        queue: list[tuple[float, int, str, int]] = []

        def offer(left: int, right: int) -> None:
            joined = pieces[left] + pieces[right]
            if joined in self.scores and joined != without:
                heapq.heappush(queue, (-self.scores[joined], left, joined, right))

        for i in range(len(text) - 1):
            offer(i, i + 1)
        while queue:
            _, left, joined, right = heapq.heappop(queue)
            if pieces[left] is None or pieces[right] is None or pieces[left] + pieces[right] != joined or after[left] != right:
                continue
            pieces[left], pieces[right] = joined, None
            after[left] = after[right]
            if after[left] < len(text):
                before[after[left]] = left
                offer(left, after[left])
            if before[left] >= 0:
                offer(before[left], left)
        return [p for p in pieces if p is not None]

    def fit(self, left: str, right: str) -> bool:
        """Whether two pieces can be neighbours, that is, whether merging their joined text gives them again.

        The merges of both pieces are undone from the last to the first. If the
        parts then touching could have been joined across the border before the
        merge just undone, the model would have done so.
        """
        pair = (left, right)
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.pairs[pair] = self._fit(left, right)
        return known

    def _fit(self, left: str, right: str) -> bool:
        scores, halves, done, first = self.scores, self.halves, -math.inf, False
        while True:
            across = scores.get(left + right, -math.inf)
            if across > done or first and across == done:
                return False
            made_left = scores[left] if left in halves else math.inf
            made_right = scores[right] if right in halves else math.inf
            if made_left == made_right == math.inf:
                return True
            done = min(made_left, made_right)
            first = made_left >= made_right  # of equal merges the leftmost is done first
            if made_left < made_right:
                left = halves[left][1]
            else:
                right = halves[right][0]

    def search(self, word: str) -> list[str]:
        """Pieces of ``word`` by longest matches, neighbour checks and failed positions."""
        size, pairs, halves = len(word), self.pairs, self.halves
        longest = list(range(1, size + 1))
        for last, before in self.automaton.iter(word):
            longest[last - before] = last + 1
        failed = bytearray(size + 1)
        path: list[str] = [""]
        start, end = 0, longest[0]
        while True:
            piece = word[start:end]
            if not failed[end] and (start == 0 or pairs.get((path[-1], piece)) or self.fit(path[-1], piece)):
                path.append(piece)
                if end == size:
                    return path[1:]
                start, end = end, longest[end]
                continue
            end -= 1
            while end > start + 1 and word[start:end] not in halves:
                end -= 1
            if end == start:
                failed[start] = 1
                start -= len(path.pop())

    def word_ids(self, word: str) -> bytes:
        """Ids of one word with its leading space marks, as 32-bit integers."""
        found = array("i")
        for piece in self.merge(word) if word.startswith(SPACE * 2) else self.search(word):
            if piece in self.ids:
                found.append(self.ids[piece])
            elif self.byte_fallback:
                found.extend(self.bytes[b] for b in piece.encode())
            elif not found or found[-1] != self.unknown:
                found.append(self.unknown)
        return found.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as 32-bit integers, without begin or end ids."""
        spaced = self.model.normalize(text).replace(SPACE, " ")
        return b"".join(map(self.words.__getitem__, self.runs.findall(spaced)))

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids) if ids else ""


class RememberedWords(dict):
    """Ids of words, encoded when first asked for."""

    def __init__(self, encoder: PieceEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        ids = self.encoder.word_ids(word.replace(" ", SPACE))
        if len(word) < 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


def _model(model_file: str):
    """The library's own model, which is all that decoding needs."""
    import sentencepiece

    return kept_by_worker(("piece model", model_file), lambda: sentencepiece.SentencePieceProcessor(model_file=model_file))


def _encoder(model_file: str) -> PieceEncoder:
    return kept_by_worker(("pieces", model_file), lambda: PieceEncoder(model_file))


def encode_pieces(text: str | F.Column, model_file: str) -> F.Column:
    """Column of SentencePiece ids (``array<int>``) of a text column; a null text has no ids."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model_file)
        for batch in batches:
            # All ids of a batch go to one buffer, which is also the result's: thousands of small ones would stay with the worker.
            ids, ends = bytearray(), array("i", [0])
            for text in batch:
                ids += encoder.encode(text.as_py() or "")
                ends.append(len(ids) // 4)
            yield pa.ListArray.from_arrays(pa.array(np.frombuffer(ends, np.int32)), pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(ids)]))

    return encode(text)


def decode_pieces(ids: str | F.Column, model_file: str) -> F.Column:
    """Column of the texts that a column of SentencePiece ids stands for; null gives an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(model_file)
        for batch in batches:
            values, ends = batch.values.to_numpy(), batch.offsets.to_numpy()
            texts, stops = bytearray(), array("i", [0])
            for a, b in zip(ends, ends[1:]):
                texts += model.decode(values[a:b].tolist()).encode() if b > a else b""
                stops.append(len(texts))
            yield pa.StringArray.from_buffers(len(batch), pa.py_buffer(stops), pa.py_buffer(texts))

    return decode(ids)


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Digest of every document's ids and of the text they decode to.

    One row per row of ``documents``, repeated rows included. A null or empty
    text has no ids and decodes to an empty text.
    """
    model = model_file or tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    encoded = docs.select("doc_id", encode_pieces("text", model).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode_pieces("ids", model), 256).alias("decoded_sha256"),
    )

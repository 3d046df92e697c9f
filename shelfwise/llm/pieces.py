"""Encoding texts into the ids of a SentencePiece model, and back.

A merge-based model splits every text in exactly one way.  That split can be found from left
to right: the pieces of a longer text start like those of its beginnings, and two pieces can
be neighbours only if merging their joint text yields the two again.  So the encoder keeps,
for each position, a backpointer to where the last piece of the text up to there begins.
Only a window of the longest piece's length is looked at.  Whenever the paths from all its
positions meet in one boundary, what lies before is final: its ids are committed and its
backpointers dropped, so memory does not grow with the text.

In vocabularies where no piece continues after a word into the next space, paths meet at every
such place.  Words are then encoded by themselves, and a bounded memory keeps their ids.  The same
holds between two characters that stand side by side in no piece, so a new word is cut there
into parts, which repeat far more often than words do and have a memory of their own.

Characters without a piece become byte pieces.  NULL and empty texts have no ids.  Decoding
restores the text exactly, except for U+2581, which these models use for the space.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
KNOWN_WORDS, KNOWN_LENGTH = 1 << 18, 64


class PieceCodec:
    """Encoder and decoder for the vocabulary of a merge-based SentencePiece model."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [i for i in range(len(self.pieces)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.scores = {self.pieces[i]: model.get_score(i) for i in plain}
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in range(len(self.pieces)) if model.is_byte(i)}
        self.of_byte = {i: bytes([b]) for b, i in self.bytes.items()}
        self.longest = max(map(len, self.ids))
        self.words_apart = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.joined = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.known_parts: dict[str, tuple[int, ...]] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best pair again and again."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((s for s in scores if s is not None), default=None)
            if best is None:
                return parts
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _fit(self, left: str, right: str) -> bool:
        fit = self.neighbours.get((left, right))
        if fit is None:
            fit = self.neighbours[left, right] = self.merged(left + right) == [left, right]
        return fit

    def split(self, text: str) -> Iterator[str]:
        """Pieces of ``text``, committed as soon as they are certain."""
        last: dict[int, str] = {}  # last piece of the text up to a position
        start, ids, longest = 0, self.ids, self.longest
        for end in range(1, len(text) + 1):
            for begin in range(max(start, end - longest), end):  # only one piece fits, mostly the longest
                piece = text[begin:end]
                if (piece in ids or end - begin == 1) and (begin == 0 or self._fit(last[begin], piece)):
                    last[end] = piece
                    break
            if end - start >= 4 * longest:
                paths = set(range(end - longest + 1, end + 1))
                while len(paths) > 1:
                    at = max(paths)
                    paths.remove(at)
                    paths.add(at - len(last[at]))
                meeting = paths.pop()
                if meeting > start:
                    yield from self._path(last, start, meeting)
                    last = {at: piece for at, piece in last.items() if at >= meeting}
                    start = meeting
        yield from self._path(last, start, len(text))

    @staticmethod
    def _path(last: dict[int, str], start: int, end: int) -> list[str]:
        pieces = []
        while end > start:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def _part_ids(self, part: str) -> list[int]:
        found = []
        for piece in self.split(part):
            one = self.ids.get(piece)
            found += [one] if one is not None else [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")]
        if len(part) <= KNOWN_LENGTH:
            self.known_parts[part] = tuple(found)
        return found

    def _word_ids(self, word: str) -> list[int]:
        joined, known, found, start = self.joined, self.known_parts.get, [], 0
        for end, pair in enumerate(zip(word, word[1:]), 1):
            if pair not in joined:
                part = word[start:end]
                found += known(part) or self._part_ids(part)
                start = end
        part = word[start:]
        found += known(part) or self._part_ids(part)
        if len(word) <= KNOWN_LENGTH:
            self.known[word] = tuple(found)
        return found

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        for memory in (self.known, self.known_parts, self.neighbours):
            if len(memory) > KNOWN_WORDS:
                memory.clear()
        text = SPACE + text.replace(" ", SPACE)
        words = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", text) if self.words_apart else [text]
        known, ids = self.known.get, []
        for word in words:
            ids += known(word) or self._word_ids(word)
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        pieces, of_byte = self.pieces, self.of_byte
        if of_byte.keys().isdisjoint(ids):
            text = "".join([pieces[i] for i in ids])
        else:
            text = b"".join([of_byte.get(i) or pieces[i].encode("utf-8", "surrogatepass") for i in ids]).decode("utf-8", "surrogatepass")
        return text[1:].replace(SPACE, " ")


@lru_cache(maxsize=1)
def worker_codec(model_file: str) -> PieceCodec:
    """Codec that a Python worker keeps from task to task, with the words it knows."""
    return PieceCodec(model_file)


def encoded(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, ids, restored``: restored tells whether the decoded ids are the text again.

    ``model_file`` is a path that every executor can open; by default the model in the
    folder that TOKENIZER_DIR names on the executor.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = worker_codec(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
        for batch in batches:
            ids = [codec.encode(text) for text in batch["text"]]
            restored = [codec.decode(i) == (text or "") for i, text in zip(ids, batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids, "restored": restored})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids array<int>, restored boolean")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every document, each checked by decoding it again."""
    return encoded(read_table(spark, data_dir, "documents"))

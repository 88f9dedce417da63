"""SentencePiece encoding and decoding by a table of distinct marked words.

No piece of the model has a white-space marker after another character, so a
text can be cut before every run of markers without changing its pieces. Each
task segments a distinct marked word once, keeps its ids in a table, and joins
them back in the order of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MARK = "▁"
#: Distinct words that a task's table holds before it starts anew.
TABLE_WORDS = 400_000
SLICE = 200
MARKED = re.compile(f"[ {MARK}]+[^ {MARK}]*")


class MarkedWords(dict):
    """Ids of the distinct marked words that a task has met."""

    def __init__(self, model: bytes):
        import sentencepiece

        super().__init__()
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.mark = self.pieces.piece_to_id(MARK)
        if any(MARK in self.pieces.id_to_piece(i).lstrip(MARK) for i in range(len(self.pieces))):
            raise ValueError("the model has pieces that cross white-space markers")

    def learn(self, words: set[str]) -> None:
        """Segment the words that the table lacks."""
        new = [w for w in words if w not in self]
        if len(self) + len(new) > TABLE_WORDS:
            self.clear()
            new = list(words)
        # The processor puts one marker in front itself, but not before nothing.
        self.update(zip(new, self.pieces.encode([w[1:] for w in new], num_threads=1)))
        self.update((w, [self.mark]) for w in (" ", MARK) if w in words)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text."""
        marked = [MARKED.findall(" " + t) if t else [] for t in texts]
        self.learn(set(chain.from_iterable(marked)))
        return [list(chain.from_iterable(map(self.__getitem__, words))) for words in marked]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Token ids of every whole text and the text they decode to: (doc_id, ids, decoded).

    The ids are those of the sentencepiece library for the whole text, without
    begin or end ids. A null text counts as empty and has no ids. Repeated rows
    stay, further columns are ignored, and an empty table gives an empty result.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = MarkedWords(model)
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                ids = words.encode([t or "" for t in part.column("text").to_pylist()])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.fromiter(chain.from_iterable(ids), np.int32, count=ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                     pa.array(words.pieces.decode(ids) if ids else [], pa.string())],
                    names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")

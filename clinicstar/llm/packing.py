"""Packing tokenised documents into training sequences of several lengths.

Each context size is a tier, and documents are routed to tiers by length.
What fills whole windows of the longest tier is cut into them; the rest goes
to the shortest tier whose window it fits.  From the longest tier down, every
tier packs its own pieces into windows of its size, longest first, and fills
the gap that stays in a window from the shorter tiers, where a piece may be
cut to fit exactly.  So short documents train at a short context, and no
window is padded.  Still shorter sequences remain only for the last tokens of
a batch.  Sequences are then dealt to step groups so that the groups of a task
cost about the same attention.

All of this needs no shuffle: every task packs the documents it reads.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_bpe import ByteBpe
from .common import text_or_empty

# Context sizes, each a power of two, longest first.
WINDOWS = (1024, 512, 256)
# Sequences of one training step.
STEP_SEQUENCES = 64
# Documents' tokens held at a time by a task while it packs them.
BATCH_TOKENS = 4_000_000
COLUMNS = ("doc_id {id}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
           "step_group long")


class Packer:
    """Packs pieces (document number, start, length) into sequences of the lengths ``windows``."""

    def __init__(self, windows: tuple[int, ...] = WINDOWS):
        self.windows = windows
        # Waiting pieces as (length, document, start), in order of length.  The last list holds what fits the
        # shortest window only, the one before it what needs the next longer window, and so on.
        self.tiers: list[list[tuple[int, int, int]]] = [[] for _ in windows]
        self.waiting = 0

    def add(self, doc: int, length: int) -> Iterator[list[tuple[int, int, int]]]:
        """Route a document; yields the windows that it fills alone."""
        longest = self.windows[0]
        whole = length - length % longest
        for start in range(0, whole, longest):
            yield [(doc, start, longest)]
        if length > whole:
            self._wait((length - whole, doc, whole))

    def _wait(self, piece: tuple[int, int, int]) -> None:
        insort(self.tiers[sum(piece[0] <= w for w in self.windows) - 1], piece)
        self.waiting += piece[0]

    def _take(self, room: int) -> tuple[int, int, int]:
        """The longest waiting piece that fits into ``room``, else part of the shortest that doesn't."""
        for pieces in self.tiers:
            if pieces and pieces[0][0] <= room:
                length, doc, start = pieces.pop(bisect_left(pieces, (room + 1,)) - 1)
                self.waiting -= length
                return doc, start, length
        length, doc, start = next(p for p in reversed(self.tiers) if p).pop(0)
        self.waiting -= length
        self._wait((length - room, doc, start + room))
        return doc, start, room

    def _sequence(self, size: int) -> list[tuple[int, int, int]]:
        pieces, room = [], size
        while room:
            pieces.append(self._take(room))
            room -= pieces[-1][2]
        return pieces

    def fill(self) -> Iterator[list[tuple[int, int, int]]]:
        """Pack all waiting pieces, tier by tier; what is left then goes to ever smaller powers of two."""
        for size, own in zip(self.windows, self.tiers):
            while own and self.waiting >= size:
                yield self._sequence(size)
        while self.waiting:
            yield self._sequence(min(self.windows[-1], 1 << (self.waiting.bit_length() - 1)))


def _balanced(sequences: list[list[tuple[int, int, int]]]) -> np.ndarray:
    """A step group for each sequence: sorted by attention cost and dealt back and forth."""
    costs = np.array([sum(n * n for _, _, n in s) for s in sequences])
    groups = max(1, -(-len(sequences) // STEP_SEQUENCES))
    turn = np.arange(len(sequences)) % (2 * groups)
    out = np.empty(len(sequences), np.int64)
    out[np.argsort(-costs, kind="stable")] = np.minimum(turn, 2 * groups - 1 - turn)
    return out


def pack(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text",
         end_id: int = 0) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and pack them into sequences.

    Returns one row per piece of a document: ``doc_id``, ``start`` (ids of its
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``step_group``.  Every id lies in exactly one piece.  Sequences hold as many
    ids as one of ``WINDOWS`` or, for the last ones of a batch, a smaller power
    of two, so none needs padding.  Null and empty texts are the end id alone.
    Repeated rows are packed each, and an empty table gives an empty result."""
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = json.load(file)
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    kind = docs.schema[doc_id].dataType.simpleString()
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def pack_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, task, made = ByteBpe.shared(shared.value), None, 0
        ids: list[bytes] = []
        keys: list = []
        packer, ready = Packer(), []

        def rows() -> pd.DataFrame:
            nonlocal made
            steps, out = _balanced(ready), []
            for number, sequence in enumerate(ready):
                offset = 0
                for doc, start, length in sequence:
                    out.append((keys[doc], start, length, ids[doc][4 * start : 4 * (start + length)],
                                len(ids[doc]) // 4, task + made + number, offset, task + made + int(steps[number])))
                    offset += length
            made += len(ready)
            ready.clear()
            return pd.DataFrame(out, columns=names)

        held = 0
        for batch in batches:
            task = int(batch["task"].iloc[0]) << 40 if task is None and len(batch) else task
            for key, t in zip(batch["doc_id"], batch["text"]):
                keys.append(key)
                ids.append(bpe.encode(t).astype("<u4").tobytes() + end_id.to_bytes(4, "little"))
                ready.extend(packer.add(len(ids) - 1, len(ids[-1]) // 4))
                held += len(ids[-1]) // 4
                if held >= BATCH_TOKENS:
                    ready.extend(packer.fill())
                    yield rows()
                    ids, keys, held = [], [], 0
        ready.extend(packer.fill())
        if ready:
            yield rows()

    narrow = docs.select(F.spark_partition_id().alias("task"), F.col(doc_id).alias("doc_id"),
                         text_or_empty(text).alias("text"))
    return narrow.mapInPandas(pack_task, COLUMNS.format(id=kind))

"""Packing documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for the packing, so the
driver plans over that histogram, which has at most ``capacity`` entries at
any corpus size.  It first fixes sets of up to three pieces that provably
dominate every alternative (Martello and Toth's reduction) and packs the rest
best fit, longest first.  Pieces then find their place by their position in
the order of lengths.

Null or empty texts are documents of the end id alone.  Repeated rows are
packed each on its own, null document ids too; an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.storage import stored
from mailsift.llm.word_tokens import cuts_at_white_space, word_ids
from mailsift.operators.ordering import with_position

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int,
                 with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), end each with ``end_id`` and cut those over ``capacity`` tokens.

    One row per piece: doc_id, piece from 0, start in the document, length and
    the CRC-32 of its little-endian 32-bit ids; ``with_ids`` adds the ids.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if not cuts_at_white_space(definition):
        raise ValueError(f"{tokenizer_file} joins characters across white space; its words can't be encoded alone")
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(definition)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packed = words.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(packed), 4 * capacity)):
                    own = packed[at:at + 4 * capacity]
                    row = (doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own))
                    rows.append((*row, np.frombuffer(own, "<i4")) if with_ids else row)
            names = PIECES.replace(",", "").split()[::2] + ["ids"] * with_ids
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.list_(pa.int32())] * with_ids
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, PIECES + ", ids array<int>" * with_ids)


class Plan:
    """Where the pieces go: runs of positions, in the order of lengths, that fill like sequences alike."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.next_position = np.concatenate([[0], np.cumsum(self.left)[:-1]])
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []  # position, sequence, pieces in each, offset, length
        self._fix_dominating()
        self._best_fit()

    def _put(self, length: int, sequence: int, sequences: int, each: int, offset: int) -> None:
        """The next pieces of this length go to ``sequences`` sequences from ``sequence`` on, ``each`` to every one."""
        if sequences:
            self.runs.append((int(self.next_position[length]), sequence, each, offset, length))
            self.next_position[length] += sequences * each
            self.left[length] -= sequences * each

    def _fix_dominating(self) -> None:
        """Fix the longest piece with what beats any other filling beside it, as long as there is such a set."""
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                beside = _dominating(self.left, length, self.capacity - length)
                if beside is None:
                    break
                together = Counter([length, *beside])
                # What dominates once does so until one of its lengths runs out, since others only get fewer.
                n = min(int(self.left[own]) // each for own, each in together.items())
                offset = 0
                for own, each in together.items():
                    self._put(own, self.sequences, n, each, offset)
                    offset += own * each
                self.sequences += n

    def _best_fit(self) -> None:
        """Longest first, each piece into the fullest sequence that has room; like sequences are filled together."""
        rooms: list[int] = []
        open_: dict[int, list[tuple[int, int]]] = {}

        def keep(room: int, sequence: int, n: int) -> None:
            if n and room:
                if room not in open_:
                    open_[room] = []
                    insort(rooms, room)
                open_[room].append((sequence, n))

        for length in range(self.capacity, 0, -1):
            while n := int(self.left[length]):
                at = bisect_left(rooms, length)
                if at < len(rooms):
                    room = rooms[at]
                    sequence, alike = open_[room].pop()
                    if not open_[room]:
                        del open_[room], rooms[at]
                else:
                    room, sequence = self.capacity, self.sequences
                    alike = -(-n // (room // length))
                    self.sequences += alike
                each = room // length
                full, rest = min(n // each, alike), 0
                self._put(length, sequence, full, each, self.capacity - room)
                if full < alike:
                    rest = n - full * each
                    self._put(length, sequence + full, int(rest > 0), rest, self.capacity - room)
                keep(room - each * length, sequence, full)
                if rest:
                    keep(room - rest * length, sequence + full, 1)
                keep(room, sequence + full + (rest > 0), alike - full - (rest > 0))


def _dominating(left: np.ndarray, length: int, room: int) -> list[int] | None:
    """The lengths to put beside a piece of ``length``, if no other filling of its ``room`` can be better.

    A filling is no better if its pieces fit into the places of the chosen
    ones.  So the largest partner is best if it fills the room, if no two
    pieces fit, or if at most two do and never fill more.  Otherwise, where at
    most two fit, the partner and the largest third piece are best if they fill
    as much as any two and no two pieces longer than the third fit.
    """
    others = left.copy()
    others[length] -= 1
    sizes = np.flatnonzero(others[:room + 1])
    if not len(sizes):
        return []
    partner = int(sizes[-1])
    if partner == room or _smallest(others, sizes, 2) > room:
        return [partner]
    if _smallest(others, sizes, 3) <= room:
        return None
    most = _largest_pair(others, sizes, room)
    if most <= partner:
        return [partner]
    third = most - partner
    if others[third] > (third == partner) and _smallest(others, sizes[sizes > third], 2) > room:
        return [partner, third]
    return None


def _smallest(others: np.ndarray, sizes: np.ndarray, n: int) -> float:
    """What the ``n`` smallest pieces of these sizes fill; infinite if there are fewer."""
    first = np.repeat(sizes[:n], np.minimum(others[sizes[:n]], n))[:n]
    return int(first.sum()) if len(first) == n else np.inf


def _largest_pair(others: np.ndarray, sizes: np.ndarray, room: int) -> int:
    """The most that two pieces fill of ``room``."""
    present = np.where(others[:room + 1] > 0, np.arange(room + 1), 0)
    below = np.maximum.accumulate(present)
    second = below[np.minimum(room - sizes, sizes)]
    second = np.where((second == sizes) & (others[sizes] < 2), below[np.maximum(sizes - 1, 0)], second)
    return int(np.where(second > 0, sizes + second, 0).max())


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (with a length from 1 to ``capacity``), filling few sequences without gaps."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = np.array(sorted(Plan(counts, capacity).runs), np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch.column(batch.num_columns - 1).to_numpy()
            first, sequence, each, offset, length = runs[np.searchsorted(runs[:, 0], position, "right") - 1].T
            nth = position - first
            columns = batch.columns[:-1] + [pa.array(sequence + nth // each), pa.array(offset + nth % each * length)]
            yield pa.record_batch(columns, names=batch.schema.names[:-1] + ["sequence_id", "offset"])

    order = [F.col(c) for c in ("length", "doc_id", "piece", "ids_crc32")]
    placed = with_position(pieces, order, "_position")
    fields = ", ".join(f"`{c}` {t}" for c, t in placed.drop("_position").dtypes)
    return placed.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every piece of ``docs`` (doc_id, text) with its place in the packed sequences."""
    return pack(stored(token_pieces(docs, tokenizer_file, capacity, end_id), "token-pieces"), capacity)


def sequence_ids(docs: DataFrame, placed: DataFrame, tokenizer_file: str, capacity: int = 4096,
                 end_id: int = 1) -> DataFrame:
    """The sequences themselves: sequence_id and its ids, from the documents and their places.

    Document ids must be unique here, since they lead from a place to its text.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity, end_id, with_ids=True).select("doc_id", "piece", "ids")
    parts = pieces.join(placed.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    return parts.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])).alias("ids"))

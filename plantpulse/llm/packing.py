"""Fixed-length training sequences packed from the tokens of whole documents."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.batches import text_slices
from plantpulse.llm.bpe import WORDS

BUFFER_TOKENS = 4 << 20
SCHEMA = ("token_ids binary, position_ids binary, segment_ends array<int>, doc_ids array<long>, "
          "doc_offsets array<int>, n_tokens int")


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """A byte-level vocabulary in the rank format of ``tiktoken``, one copy per Python worker."""
    with open(path, "rb") as file:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(path, pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})


class RoomTree:
    """Open sequences by the room they have left; finds the one with the least room that suffices.

    A segment tree over all amounts of room counts the sequences below each node.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.waiting: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.waiting[room].append(sequence)
        self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``need``."""
        node = need + self.leaves
        while not self.counts[node]:
            # Go up until there is something to the right, then down to its smallest room.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
            if self.counts[node]:
                break
        while node < self.leaves:
            node *= 2
            if not self.counts[node]:
                node += 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.waiting[room].pop()

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put pieces into sequences, longest first, each where it leaves the least room."""
    rooms, sequences = RoomTree(capacity), []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = rooms.take(lengths[piece])
        room, sequence = found or (capacity, len(sequences))
        if not found:
            sequences.append([])
        sequences[sequence].append(piece)
        if room > lengths[piece]:
            rooms.add(room - lengths[piece], sequence)
    return sequences


def pack(pieces: list[tuple[int | None, int, np.ndarray]], capacity: int,
         padding: int) -> pa.RecordBatch:
    """Packed sequences of pieces (``doc_id``, offset in the document, tokens)."""
    columns: dict[str, list] = {name.split()[0]: [] for name in SCHEMA.split(", ")}
    for sequence in best_fit([len(p[2]) for p in pieces], capacity):
        tokens, positions = np.full(capacity, padding, "<i4"), np.zeros(capacity, "<i4")
        ends = [0]
        for i in sequence:
            part, start = pieces[i][2], ends[-1]
            ends.append(start + len(part))
            tokens[start:ends[-1]], positions[start:ends[-1]] = part, np.arange(len(part))
        columns["token_ids"].append(tokens.tobytes())
        columns["position_ids"].append(positions.tobytes())
        columns["segment_ends"].append(ends)
        columns["doc_ids"].append([pieces[i][0] for i in sequence])
        columns["doc_offsets"].append([pieces[i][1] for i in sequence])
        columns["n_tokens"].append(ends[-1])
    types = [pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()),
             pa.list_(pa.int32()), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns.values(), types)],
                                      list(columns))


def pack_documents(docs: DataFrame, path: str, capacity: int = 2048, padding: int = 0) -> DataFrame:
    """Sequences of ``capacity`` tokens from every whole text of ``docs`` (``doc_id``, ``text``).

    A document longer than a sequence is cut into pieces, none of which is lost: ``doc_offsets``
    tells where each begins in its document. Each row is one sequence: ``token_ids`` and
    ``position_ids`` are little-endian 32-bit integers, positions start at 0 again in each segment,
    and ``segment_ends`` holds the cumulative lengths from 0 on. The rest, beyond ``n_tokens``, is
    ``padding``. Documents without tokens are in no sequence. Tasks pack about four million tokens at
    a time. ``path`` names a ``tiktoken`` rank file that every executor has; strings of special tokens
    are ordinary text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, pieces, held = encoding(path), [], 0
        for rows in text_slices(batches):
            for doc_id, text in zip(rows.column("doc_id").to_pylist(),
                                    rows.column("text").to_pylist()):
                ids = tokenizer.encode_to_numpy(text, disallowed_special=())
                pieces += [(doc_id, i, ids[i:i + capacity]) for i in range(0, len(ids), capacity)]
                held += len(ids)
            if held >= BUFFER_TOKENS:
                yield pack(pieces, capacity, padding)
                pieces, held = [], 0
        if pieces:
            yield pack(pieces, capacity, padding)

    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select("doc_id", text).mapInArrow(run, SCHEMA)


def write_packed(docs: DataFrame, path: str, output: str, capacity: int = 2048,
                 padding: int = 0) -> None:
    """Write the sequences of :func:`pack_documents` as Parquet to a new folder ``output``."""
    pack_documents(docs, path, capacity, padding).write.parquet(output)

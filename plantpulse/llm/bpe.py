"""Byte-level BPE encoding and decoding of whole corpora.

Most words need no merging. A greedy longest match proposes tokens for each new word. A proposal
is the BPE result exactly when no merge would have crossed a boundary between two neighbouring
tokens first, and NumPy tests that for all pairs of a batch at once. Only words that fail the test
are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from plantpulse.llm.batches import map_texts

# The published split pattern of byte-level BPE vocabularies.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for ASCII bytes, where the standard library is several times faster.
ASCII_WORDS = re.compile(
    rb"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+")
# A run of ASCII white space with the text after it. Words never reach across such runs.
CHUNKS = regex.compile(rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
WIDE_SPACES = regex.compile(r"[^\S \t-\r]")
NEVER = np.iinfo(np.int64).max
KEPT_CHUNKS = 300_000
SHORT_WORD = 48
SLOT_BITS = 19


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself where it is printable
    Latin-1, else the next free code point from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {chr(b if b in shown else next(spare)): b for b in range(256)}


def unpack(tokens: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Cut flat token ids into one byte string of 32-bit integers per word."""
    data, stops = tokens.astype(np.int32).tobytes(), (4 * ends).tolist()
    return [data[i:j] for i, j in zip([0, *stops], stops)]


class ByteBpe:
    """A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        added = spec["added_tokens"]
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or (
                spec["normalizer"] or spec["pre_tokenizer"]["add_prefix_space"]
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        byte_of = printable_bytes()
        spelled = {token: bytes(map(byte_of.__getitem__, token))
                   for token in spec["model"]["vocab"]}
        vocab = spec["model"]["vocab"]
        size = max([*vocab.values(), *(t["id"] for t in added)]) + 1
        self.spelling = [b""] * size
        for token, i in vocab.items():
            self.spelling[i] = spelled[token]
        self.special = {t["content"]: t["id"] for t in added}
        for content, i in self.special.items():
            self.spelling[i] = content.encode()
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None

        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], dtype=np.int64)
        self.size = size
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.made_at = np.full(size, -1, dtype=np.int64)
        self.left[pairs[:, 2]], self.right[pairs[:, 2]] = pairs[:, 0], pairs[:, 1]
        self.made_at[pairs[:, 2]] = np.arange(len(pairs))
        self._index_pairs(pairs[:, 0] * size + pairs[:, 1])
        self.made = pairs[:, 2]
        self.merges = {(int(a), int(b)): (rank, int(made))
                       for rank, (a, b, made) in enumerate(pairs)}
        self.byte_ids = [vocab[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])]
        self._find_reachable(pairs)
        self.known_chunks: dict[bytes | int, bytes] = {}

    def _find_reachable(self, pairs: np.ndarray) -> None:
        """Only tokens that encoding their own text yields may be proposed."""
        broken = self.crossed(pairs[:, 0], pairs[:, 1], inside=True)
        reachable = dict.fromkeys(self.byte_ids, True)
        for (a, b, made), bad in zip(pairs.tolist(), broken.tolist()):
            reachable[made] = not bad and reachable.get(a, False) and reachable.get(b, False)
        self.ids = {self.spelling[i]: i for i, good in reachable.items() if good}
        self.longest: dict[bytes, int] = {}
        for text in self.ids:
            if len(text) > 3:
                self.longest[text[:4]] = max(len(text), self.longest.get(text[:4], 4))

    def _index_pairs(self, keys: np.ndarray) -> None:
        """Hash tables from a pair to its rank; pairs that share a slot move on to the next table."""
        self.pair_tables = []
        left, factor = np.arange(len(keys)), 0x9E3779B97F4A7C15
        while len(left):
            slots = self._slots(keys[left], factor)
            _, first = np.unique(slots, return_index=True)
            table_keys = np.full(1 << SLOT_BITS, -1)
            table_ranks = np.full(1 << SLOT_BITS, NEVER)
            table_keys[slots[first]] = keys[left[first]]
            table_ranks[slots[first]] = left[first]
            self.pair_tables.append((factor, table_keys, table_ranks))
            left, factor = np.delete(left, first), (factor * factor) % (1 << 64)

    @staticmethod
    def _slots(keys: np.ndarray, factor: int) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(factor)) >> np.uint64(64 - SLOT_BITS)).view(
            np.int64)

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """When each pair is merged; ``NEVER`` for pairs that are not."""
        keys = a * self.size + b
        found = np.full(len(keys), NEVER)
        for factor, table_keys, table_ranks in self.pair_tables:
            slots = self._slots(keys, factor)
            np.copyto(found, table_ranks[slots], where=table_keys[slots] == keys)
        return found

    def crossed(self, a: np.ndarray, b: np.ndarray, inside: bool = False) -> np.ndarray:
        """For each pair of neighbours: would a merge over their boundary have come first?

        The merges that built both tokens are taken back from last to first. At every stage two
        parts touch at the boundary, until one of them was merged further into its own token.
        ``inside`` leaves out the merge of the whole tokens ``a`` and ``b``.
        """
        a, b = a.copy(), b.copy()
        a_until, b_until = np.full(len(a), NEVER), np.full(len(a), NEVER)
        bad = np.zeros(len(a), dtype=bool)
        open_pairs = np.arange(len(a))
        while len(open_pairs):
            x, y = a[open_pairs], b[open_pairs]
            if not inside:
                rank = self.ranks(x, y)
                # Of equal merges the leftmost comes first.
                bad[open_pairs] = ((rank < a_until[open_pairs]) & (rank <= b_until[open_pairs])
                                   & (rank != NEVER))
            inside = False
            x_made, y_made = self.made_at[x], self.made_at[y]
            go_on = ~bad[open_pairs] & ((x_made >= 0) | (y_made >= 0))
            take_left = go_on & (x_made > y_made)
            take_right = go_on & ~take_left
            i, j = open_pairs[take_left], open_pairs[take_right]
            a_until[i], a[i] = x_made[take_left], self.right[x[take_left]]
            b_until[j], b[j] = y_made[take_right], self.left[y[take_right]]
            open_pairs = open_pairs[go_on]
        return bad

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The longest known token at each place, from left to right, and where each word ends."""
        ids, longest = self.ids, self.longest
        tokens: list[int] = []
        ends = []
        for word in words:
            start, end = 0, len(word)
            while start < end:
                part = word[start:start + longest.get(word[start:start + 4], 3)]
                while part not in ids:
                    part = part[:-1]
                tokens.append(ids[part])
                start += len(part)
            ends.append(len(tokens))
        return np.array(tokens, np.int64), np.array(ends, np.int64)

    def merge(self, word: bytes) -> list[int]:
        """Exact BPE: merge the lowest-ranked, leftmost pair until none is left."""
        tokens = [self.byte_ids[b] for b in word]
        after = [*range(1, len(tokens)), -1]
        before = [*range(-1, len(tokens) - 1)]
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            found = self.merges.get((tokens[i], tokens[j]))
            if found:
                heapq.heappush(queue, (found[0], i, tokens[i], tokens[j], found[1]))

        for i in range(len(tokens) - 1):
            offer(i, i + 1)
        while queue:
            _, i, x, y, made = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != x or j < 0 or tokens[j] != y:
                continue
            tokens[i], tokens[j] = made, -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
                offer(i, after[i])
            if before[i] >= 0:
                offer(before[i], i)
        return [t for t in tokens if t >= 0]

    def merge_together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """``merge`` for many short words: each round merges the next pair of every word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        tokens = np.array(self.byte_ids)[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done_tokens, done_words = [tokens[:0]], [word[:0]]
        while len(tokens):
            rank = np.full(len(tokens), NEVER)
            rank[:-1] = np.where(word[1:] == word[:-1], self.ranks(tokens[:-1], tokens[1:]), NEVER)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(word)])
            best = np.minimum.reduceat(rank, starts)
            going = np.repeat(best != NEVER, lengths)
            done_tokens.append(tokens[~going])
            done_words.append(word[~going])
            hits = np.flatnonzero(going & (rank == np.repeat(best, lengths)))
            first = hits[np.unique(word[hits], return_index=True)[1]]
            tokens[first] = self.made[rank[first]]
            going[first + 1] = False
            tokens, word = tokens[going], word[going]
        tokens, word = np.concatenate(done_tokens), np.concatenate(done_words)
        return (tokens[np.argsort(word, kind="stable")],
                np.cumsum(np.bincount(word, minlength=len(words))))

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word as packed 32-bit integers: proposed, checked together, and merged
        exactly where the check failed."""
        tokens, ends = self.propose(words)
        word_of = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
        together = np.flatnonzero(word_of[1:] == word_of[:-1])
        bad = self.crossed(tokens[together], tokens[together + 1])
        packed = unpack(tokens, ends)
        failed = np.unique(word_of[together[bad]]).tolist()
        short = [i for i in failed if len(words[i]) <= SHORT_WORD]
        for i, ids in zip(short, unpack(*self.merge_together([words[i] for i in short]))):
            packed[i] = ids
        for i in failed:
            if len(words[i]) > SHORT_WORD:
                packed[i] = np.array(self.merge(words[i]), np.int32).tobytes()
        return packed

    def _learn_chunks(self, chunks: Iterable[bytes]) -> None:
        known, plain, mixed = self.known_chunks, [], {}
        for chunk in chunks:
            if chunk.isascii():
                words = ASCII_WORDS.findall(chunk)
            elif (text := chunk.decode()).isalpha() or (text[0] == " " and text[1:].isalpha()):
                words = [chunk]
            else:
                words = [w.encode() for w in WORDS.findall(text)]
            if len(words) == 1:
                plain.append(chunk)
            else:
                mixed[chunk] = words
        known.update(zip(plain, self.encode_words(plain)))
        words = list(set(chain.from_iterable(mixed.values())).difference(known))
        tokens = dict(zip(words, self.encode_words(words)))
        for chunk, parts in mixed.items():
            known[chunk] = b"".join([tokens.get(part) or known[part] for part in parts])

    def _chunks(self, text: str) -> list[bytes]:
        # White space beyond ASCII joins runs that a chunk would part; such a text is one chunk.
        if not text.isascii() and WIDE_SPACES.search(text):
            return [w.encode() for w in WORDS.findall(text)]
        return CHUNKS.findall(text.encode())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, as ``tokenizers`` gives them without added special tokens."""
        pieces: list[list[bytes | int]] = []
        for text in texts:
            if self.special_pattern and any(s in text for s in self.special):
                parts: list[bytes | int] = []
                for part in self.special_pattern.split(text):
                    parts.extend([self.special[part]] if part in self.special
                                 else self._chunks(part))
                pieces.append(parts)
            else:
                pieces.append(self._chunks(text))
        needed = set(chain.from_iterable(pieces))
        if len(self.known_chunks) > KEPT_CHUNKS:  # the chunks of these texts are the ones to keep
            self.known_chunks = {c: self.known_chunks[c] for c in needed & self.known_chunks.keys()}
        known = self.known_chunks
        known.update((i, np.int32(i).tobytes()) for i in self.special.values())
        self._learn_chunks(needed.difference(known))
        return [np.frombuffer(b"".join(map(known.__getitem__, p)), np.int32) for p in pieces]

    def decode(self, tokens: Iterable[int]) -> str:
        """The text of token ids, special ones included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.spelling.__getitem__, tokens)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> ByteBpe:
    """One copy per Python worker."""
    return ByteBpe(path)


def encode_documents(docs: DataFrame, path: str, decoded: bool = False) -> DataFrame:
    """Token ids of every whole text of ``docs`` (``doc_id``, ``text``; other columns are left out).

    Returns one row per input row with ``doc_id`` and ``token_ids``, and with ``decoded`` also the
    text that these ids stand for. A null or empty text has no tokens. Strings of special tokens
    inside a text become those tokens. ``path`` names a vocabulary file that every executor has.
    """
    def per_slice():
        bpe = vocabulary(path)

        def encode(rows: pa.RecordBatch) -> pa.RecordBatch:
            tokens = bpe.encode(rows.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, tokens)])
            flat = np.concatenate([np.empty(0, np.int32), *tokens])
            out = {"doc_id": rows.column("doc_id"),
                   "token_ids": pa.ListArray.from_arrays(ends.astype(np.int32), flat)}
            if decoded:
                out["decoded"] = pa.array([bpe.decode(t.tolist()) for t in tokens], pa.string())
            return pa.RecordBatch.from_pydict(out)
        return encode

    schema = "doc_id long, token_ids array<int>" + (", decoded string" if decoded else "")
    return map_texts(docs, per_slice, schema, "doc_id")


def decode_documents(tokens: DataFrame, path: str) -> DataFrame:
    """Texts of rows with ``doc_id`` and ``token_ids``; null ids give the empty text."""
    def run(batches):
        bpe = vocabulary(path)
        for rows in batches:
            texts = [bpe.decode(t or ()) for t in rows.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": rows.column("doc_id"), "text": pa.array(texts, pa.string())})

    return tokens.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")

"""Byte-level BPE: texts to token ids and back.

A text is cut into pieces by the vocabulary's split pattern. Every distinct
piece starts as its single bytes; the adjacent pair of lowest rank is merged,
the leftmost first, until no pair is in the rank map. The merges of all new
pieces of a slice are folded side by side, and a worker remembers the pieces it
has met. Decoding puts the binary pieces of the ids together.

Defined results: a null or empty text has no ids; special tokens are ordinary
text; repeated rows give repeated results.
"""

from __future__ import annotations

import base64
import os
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph.llm.corpus import id_and_text, map_arrow, read_table, slices

#: Where a text is cut before merging: endings, words, numbers, symbols and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose ids a worker remembers; past it, it starts anew.
PIECE_CACHE = 900_000


class Vocabulary:
    """Token ranks, as read from a file with one base64 token and its rank in each line."""

    def __init__(self, lines: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        self.pieces: dict[str, bytes] = {}

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Ascending codes of all pairs of tokens that form a token, and the ranks of those."""
        found = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        codes = np.array(sorted(found), np.int64)
        return codes, np.array([found[code] for code in codes.tolist()], np.int64)

    @cached_property
    def pattern(self):
        import regex
        return regex.compile(PATTERN)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as little-endian 32-bit integers."""
        codes, ranks = self.pairs
        single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        ids = single[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), [*map(len, pieces)])
        none = np.int64(1) << 31

        def ranked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pair = left << 32 | right
            at = np.minimum(np.searchsorted(codes, pair), len(codes) - 1)
            return np.where(codes[at] == pair, ranks[at], none)

        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.append(ranked(ids[:-1], ids[1:]), none)[:len(ids)]        # of each id with the next one
        rank[:-1][piece[1:] != piece[:-1]] = none
        while len(ids):
            starts = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
            # Rank first, then place: the least value of a piece is its leftmost pair of lowest rank.
            best = np.minimum.reduceat(rank << 31 | np.arange(len(ids)), starts)
            merges = best >> 31 < none
            place = (best & (none - 1))[merges]
            ids[place] = rank[place]
            active = np.repeat(merges, np.diff(np.append(starts, len(ids))))
            done.append((piece[~active], ids[~active]))
            active[place + 1] = False
            place = (np.cumsum(active) - 1)[place]
            ids, piece, rank = ids[active], piece[active], rank[active]
            # Only the pairs on both sides of a merged id are new.
            for left in (place[place > 0] - 1, place):
                right = np.minimum(left + 1, len(ids) - 1)
                together = (piece[left] == piece[right]) & (left < right)
                rank[left] = np.where(together, ranked(ids[left], ids[right]), none)
        piece, ids = (np.concatenate(x) if done else np.empty(0, np.int64) for x in (zip(*done) if done else ((), ())))
        order = np.argsort(piece, kind="stable")
        data, ends = ids[order].astype("<i4").tobytes(), (4 * np.cumsum(np.bincount(piece, minlength=len(pieces)))).tolist()
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self.pieces) > PIECE_CACHE:
            self.pieces.clear()
        split = [self.pattern.findall(text) for text in texts]
        new = []
        for piece in set().union(*split).difference(self.pieces):
            data = piece.encode("utf-8", "replace")
            if data in self.ranks:
                self.pieces[piece] = np.array([self.ranks[data]], "<i4").tobytes()
            else:
                new.append((piece, data))
        if new:
            self.pieces.update(zip((piece for piece, _ in new), self.merge([data for _, data in new])))
        return [b"".join(map(self.pieces.__getitem__, own)) for own in split]


@lru_cache(maxsize=1)
def shared_vocabulary(lines: bytes) -> Vocabulary:
    """One vocabulary for all tasks of a worker, so that they share its remembered pieces."""
    return Vocabulary(lines)


def _lists(parts: list[bytes]) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) // 4)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), "<i4")))


def encode_texts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``(doc_id, ids array<int>)`` of every document's whole text."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches):
        own = shared_vocabulary(sent.value)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(own.encode(batch.column("text").to_pylist()))],
                                             names=["doc_id", "ids"])

    return map_arrow(id_and_text(docs), encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` with the bytes that its ``ids`` stand for as ``decoded``."""
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches):
        tokens = shared_vocabulary(sent.value).tokens
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, ids.values.to_pylist())) if ids.is_valid else None
                     for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    return map_arrow(encoded, decode, f"{', '.join(f'`{n}` {t}' for n, t in encoded.dtypes)}, decoded binary")


def read_vocabulary(path: str | None = None) -> bytes:
    """A rank file's content; by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def documents_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all ``documents``: number of ids, a digest of them and one of the decoded bytes."""
    vocabulary = read_vocabulary()
    return decode_ids(encode_texts(read_table(spark, folder, "documents"), vocabulary), vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

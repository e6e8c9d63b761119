"""Token-id files in patched frame-of-reference blocks.

Texts are tokenized, every document is closed with an end id, and the ids are
written in ascending document order. Ids are cut into blocks of ``BLOCK``. A
block stores its least id, the differences from it packed at the width that
holds most of them (a percentile), and the few wider ones as exceptions: their
places and full values. An index gives each block's start, so that any range
of ids can be read without unpacking what lies before it.

The files are rows of a Parquet table, one row per segment of consecutive
documents, so that Spark's commit protocol covers lost executors and any
storage that Spark reaches can hold them. ``part`` and ``before``, the number of
ids before the segment in its part, give the order of the segments.

Defined results: a null text counts as an empty one and holds the end id alone;
documents that share an id keep their own ids next to each other, ordered by
text; an empty table gives an empty file.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph.llm.corpus import id_and_text, map_arrow, read_table, slices
from crawlgraph.session import work_dir

#: Ids in a block.
BLOCK = 256
#: Share of a block's ids that its packed width must hold; the rest are exceptions.
PERCENTILE = 95
#: Words whose ids a worker remembers; past it, it starts anew.
WORD_CACHE = 900_000
#: Punctuation that is always a piece of its own after a letter.
_TRAILING = ".,;:!?|*$%&#)"
#: White space for ``str.split``, but characters like any other for the tokenizer.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_WORD = re.compile(rf"[\S{_SEPARATORS}]+")

SEGMENTS = ("part int, before long, doc_ids binary, doc_sizes binary, n_ids long, block_starts binary, "
            "block_heads binary, packed binary, exceptions binary")
#: Stands for a null document id in ``doc_ids``.
NO_ID = np.iinfo(np.int64).min


# -- blocks ------------------------------------------------------------------------

def pack_ids(ids: np.ndarray) -> dict[str, bytes]:
    """Encode unsigned 32-bit ids as blocks; see :func:`unpack_ids`."""
    n_blocks = -(-len(ids) // BLOCK)
    if not n_blocks:
        return dict.fromkeys(("block_starts", "block_heads", "packed", "exceptions"), b"")
    padded = np.full(n_blocks * BLOCK, ids[-1], np.uint32)
    padded[:len(ids)] = ids
    rows = padded.reshape(n_blocks, BLOCK)
    least = rows.min(axis=1)
    rest = rows - least[:, None]
    typical = np.partition(rest, BLOCK * PERCENTILE // 100, axis=1)[:, BLOCK * PERCENTILE // 100]
    widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.uint8)
    wide = rest >> np.minimum(widths, 31)[:, None] != 0
    wide[widths == 32] = False
    at_block, at_place = np.nonzero(wide)
    exceptions = np.stack([at_block * BLOCK + at_place, rest[wide]], axis=1).astype("<u4")
    rest[wide] = 0
    sizes = widths.astype(np.int64) * (BLOCK // 8)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    packed = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]):
        of = np.flatnonzero(widths == width)
        bits = np.unpackbits(rest[of].astype("<u4").view(np.uint8).reshape(len(of), BLOCK, 4), axis=2, bitorder="little")
        rows_packed = np.packbits(bits[:, :, :width].reshape(len(of), -1), axis=1, bitorder="little")
        packed[starts[of][:, None] + np.arange(rows_packed.shape[1])] = rows_packed
    heads = np.empty(n_blocks, np.dtype([("least", "<u4"), ("width", "u1")]))
    heads["least"], heads["width"] = least, widths
    return {"block_starts": starts[:-1].astype("<u4").tobytes(), "block_heads": heads.tobytes(),
            "packed": packed.tobytes(), "exceptions": exceptions.tobytes()}


def unpack_ids(segment: dict, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` up to ``last`` of a segment, reading only the blocks that hold them."""
    last = segment["n_ids"] if last is None else last
    if last <= first:
        return np.empty(0, np.uint32)
    low, high = first // BLOCK, -(-last // BLOCK)
    heads = np.frombuffer(segment["block_heads"], np.dtype([("least", "<u4"), ("width", "u1")]))[low:high]
    starts = np.frombuffer(segment["block_starts"], "<u4")[low:high].astype(np.int64)
    packed = np.frombuffer(segment["packed"], np.uint8)
    rows = np.zeros((high - low, BLOCK), np.uint32)
    for width in np.unique(heads["width"][heads["width"] > 0]):
        of = np.flatnonzero(heads["width"] == width)
        data = packed[starts[of][:, None] + np.arange(int(width) * BLOCK // 8)]
        bits = np.zeros((len(of), BLOCK, 32), np.uint8)
        bits[:, :, :width] = np.unpackbits(data, axis=1, bitorder="little").reshape(len(of), BLOCK, width)
        rows[of] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    wide = np.frombuffer(segment["exceptions"], "<u4").reshape(-1, 2)
    wide = wide[(wide[:, 0] >= low * BLOCK) & (wide[:, 0] < high * BLOCK)]
    flat = rows.reshape(-1)
    flat[wide[:, 0] - low * BLOCK] = wide[:, 1]
    rows += heads["least"][:, None]
    return flat[first - low * BLOCK:last - low * BLOCK]


# -- tokenizing --------------------------------------------------------------------

class WordTokenizer:
    """Ids of texts from a tokenizer that drops white space and treats words apart.

    Every distinct word goes through the tokenizers library once; texts are put
    together from the remembered words.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True    # their strings are ordinary text
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.words) > WORD_CACHE:
            self.words.clear()
        split = [_WORD.findall(text) if any(c in text for c in _SEPARATORS) else text.split() for text in texts]
        new = set().union(*split).difference(self.words)
        cores: dict[str, tuple[str, str]] = {}
        for word in new:
            core = word.rstrip(_TRAILING)
            tail = word[len(core):] if core and core[-1].isalpha() else ""
            core = core if tail else word
            cores[word] = (core.lower() if core.isascii() else core, tail)
        pieces = list({piece for pair in cores.values() for piece in pair if piece and piece not in self.words})
        for i in range(0, len(pieces), 10_000):
            part = pieces[i:i + 10_000]
            for piece, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.words[piece] = np.array(found.ids, "<u4").tobytes()
        self.words[""] = b""
        self.words.update({word: self.words[core] + self.words[tail] for word, (core, tail) in cores.items()})
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def shared_tokenizer(tokenizer_json: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker, so that they share its remembered words."""
    return WordTokenizer(tokenizer_json)


# -- files -------------------------------------------------------------------------

def write_token_file(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Tokenize ``docs (doc_id, text)`` and write their ids to ``path`` in ascending ``doc_id`` order."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, before = shared_tokenizer(tokenizer_json), 0
        for batch in slices(batches):
            ids = [x + end for x in tokenizer.encode(batch.column("text").to_pylist())]
            flat = np.frombuffer(b"".join(ids), "<u4")
            yield pa.RecordBatch.from_pylist([{
                "part": TaskContext.get().partitionId(), "before": before,
                "doc_ids": np.asarray(batch.column("doc_id").fill_null(NO_ID)).astype("<i8").tobytes(),
                "doc_sizes": (np.fromiter(map(len, ids), np.int64, len(ids)) // 4).astype("<i8").tobytes(),
                "n_ids": len(flat), **pack_ids(flat)}], schema=_ARROW)
            before += len(flat)

    ordered = id_and_text(docs).repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    map_arrow(ordered, encode, SEGMENTS).write.parquet(path)


_ARROW = pa.schema([(name, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[kind])
                    for name, kind in (field.split() for field in SEGMENTS.split(", "))])


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` is the number of ids before the document in the whole file.
    """
    segments = spark.read.parquet(path)
    # One small row per part reaches the driver, never one per document.
    sizes = segments.groupBy("part").agg(F.sum("n_ids")).orderBy("part").collect()
    starts, total = {}, 0
    for part, n in sizes:
        starts[part], total = total, total + n

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_pylist():
                ids = unpack_ids(segment).astype("<u4")
                sizes = np.frombuffer(segment["doc_sizes"], "<i8")
                ends = np.cumsum(sizes)
                first = starts[segment["part"]] + segment["before"]
                crc = [zlib.crc32(ids[e - n:e]) for n, e in zip(sizes, ends)]
                doc_ids = np.frombuffer(segment["doc_ids"], "<i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(first + ends - sizes), pa.array(sizes),
                     pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return map_arrow(segments, read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_token_file(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the token ids of all ``documents`` and read them back, one row per document.

    ``tokenizer`` is the path of a tokenizer definition, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = f"{work_dir(spark)}/token-files/{uuid.uuid4().hex}"
    write_token_file(read_table(spark, folder, "documents"), path, definition, end_id)
    return read_token_file(spark, path)

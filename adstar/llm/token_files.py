"""Token ids in binary files that give any token without decoding what precedes it.

An id is cut into bytes, lowest first. Level 0 has the lowest byte of every id, and a
bit for each that tells whether the id goes on in the next level. The rank directory
counts those bits before each 512th, so the place of an id's next byte is one table
entry plus the bits counted since. Ids under 256 take one byte, ids under 65,536 two.

A file is a row of blocks, each followed by a line end. A block has whole documents in
ascending order of their ids:

    magic "DACB", then as little-endian 64-bit integers: length of the block, part, number
    of ids in the part before the block, number of documents, number of levels; the document
    ids; a byte for each that is 1 where the id is missing; for each document the position
    behind its last token; for each level its length, its bytes, bits and rank directory.

Files are written and read by Spark, so they may lie in any file system that Spark reaches.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from adstar.llm.words import WordTable, in_slices
from adstar.session import job_folder, stage

MAGIC = b"DACB"
RANK_STEP = 512
#: Blocks in a file; a block has the ids of about 4 million characters, or of one longer document.
BLOCKS_PER_FILE = 16
#: Words in each of the two generations of remembered ids (about 150 MB each); encoding a word is costly.
KEPT_WORDS = 700_000


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Ids of whole texts; the vocabulary never joins text across a space, so words are encoded once."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.words = WordTable(lambda word: np.array(
            tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes(), KEPT_WORDS)

    def encode(self, text: str) -> np.ndarray:
        words = text.replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<u4")


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class Level:
    """One byte of each id that reaches this level, and which ids go on."""

    def __init__(self, values: np.ndarray, bits: np.ndarray, ranks: np.ndarray):
        self.values, self.bits, self.ranks = values, bits, ranks

    @classmethod
    def of(cls, values: np.ndarray, goes_on: np.ndarray) -> Level:
        bits = np.packbits(goes_on, bitorder="little")
        steps = np.add.reduceat(goes_on, np.arange(0, len(goes_on), RANK_STEP), dtype=np.int64)
        return cls(values.astype(np.uint8), bits, np.concatenate([[0], np.cumsum(steps)[:-1]]).astype("<i8"))

    def rank(self, at: int) -> int:
        """Ids before position ``at`` that go on in the next level."""
        step = at // RANK_STEP
        if step == len(self.ranks):
            step -= 1
        since = np.unpackbits(self.bits[step * RANK_STEP // 8:-(-at // 8)], bitorder="little")
        return int(self.ranks[step]) + int(since[:at - step * RANK_STEP].sum())


def levels_of(ids: np.ndarray) -> list[Level]:
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        goes_on = rest > 255
        levels.append(Level.of(rest & 255, goes_on))
        rest = rest[goes_on] >> 8
    return levels


def ids_between(levels: list[Level], start: int, end: int) -> np.ndarray:
    """Ids at the positions from ``start`` to before ``end``, and nothing decoded before them."""
    if start >= end:
        return np.empty(0, "<u4")
    level = levels[0]
    found = level.values[start:end].astype("<u4")
    bits = np.unpackbits(level.bits[start // 8:-(-end // 8)], bitorder="little")[start % 8:][:end - start]
    goes_on = np.flatnonzero(bits)
    if len(goes_on):
        below = level.rank(start)
        found[goes_on] |= ids_between(levels[1:], below, below + len(goes_on)) << np.uint32(8)
    return found


def write_block(part: int, before: int, doc_ids: list[int | None], ends: np.ndarray, ids: np.ndarray) -> bytes:
    levels = levels_of(ids)
    pieces = [np.array([d or 0 for d in doc_ids], "<i8").tobytes(), bytes(d is None for d in doc_ids),
              ends.astype("<i8").tobytes()]
    for level in levels:
        pieces += [np.array([len(level.values)], "<i8").tobytes(), level.values.tobytes(), level.bits.tobytes(),
                   level.ranks.tobytes()]
    body = b"".join(pieces)
    head = np.array([len(body) + 44, part, before, len(doc_ids), len(levels)], "<i8").tobytes()
    return MAGIC + head + body


class Block:
    """A block of ``content`` that starts at ``at``."""

    def __init__(self, content: bytes, at: int = 0):
        if content[at:at + 4] != MAGIC:
            raise ValueError("not a block of token ids")
        self.at = at + 4
        length, self.part, self.before, docs, levels = self._take(content, "<i8", 5).tolist()
        self.end = at + length
        ids, missing = self._take(content, "<i8", docs), self._take(content, "u1", docs)
        self.doc_ids = [None if gone else i for i, gone in zip(ids.tolist(), missing)]
        self.ends = self._take(content, "<i8", docs)
        self.levels = []
        for _ in range(levels):
            size = int(self._take(content, "<i8", 1)[0])
            self.levels.append(Level(self._take(content, "u1", size), self._take(content, "u1", -(-size // 8)),
                                     self._take(content, "<i8", -(-size // RANK_STEP))))

    def _take(self, content: bytes, kind: str, count: int) -> np.ndarray:
        found = np.frombuffer(content, kind, count, self.at)
        self.at += found.nbytes
        return found

    def document(self, k: int) -> tuple[int, np.ndarray]:
        """Where the k-th document starts in its part, and its ids."""
        start = int(self.ends[k - 1]) if k else 0
        return self.before + start, ids_between(self.levels, start, int(self.ends[k]))


def write_token_files(docs: DataFrame, folder: str, path: str, end_id: int = 2) -> None:
    """Encode every whole text, end it with ``end_id`` and write the files in ascending ``doc_id`` order."""
    def blocks(batches):
        encode, part, before = encoder(path).encode, TaskContext.get().partitionId(), 0
        for batch in in_slices(batches):
            last = np.array([end_id], "<u4")
            found = [part_ids for text in batch["text"] for part_ids in (encode(text), last)]
            ends = np.cumsum([len(f) for f in found])[1::2]
            doc_ids = [None if pd.isna(d) else int(d) for d in batch["doc_id"]]
            yield pd.DataFrame({"block": [write_block(part, before, doc_ids, ends, np.concatenate(found))]})
            before += int(ends[-1])

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(blocks, "block binary")
     .select(F.col("block").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", BLOCKS_PER_FILE).text(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, part, part_start, n_tokens, ids_crc32`` of every document in the files."""
    def documents(batches):
        for batch in batches:
            for content in batch["content"]:
                at, rows = 0, []
                while at < len(content):
                    block = Block(content, at)
                    at = block.end + 1
                    for k, doc_id in enumerate(block.doc_ids):
                        start, ids = block.document(k)
                        rows.append((doc_id, block.part, start, len(ids), zlib.crc32(ids.tobytes())))
                found = pd.DataFrame(rows, columns=["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])
                yield found.astype({"doc_id": "Int64"})

    return (spark.read.format("binaryFile").load(folder).select("content")
            .mapInPandas(documents, "doc_id long, part long, part_start long, n_tokens long, ids_crc32 long"))


def with_starts(found: DataFrame) -> DataFrame:
    """Add ``start``, the ids of all documents before each one. There is one total for each written part."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (found.groupBy("part").agg(F.sum("n_tokens").alias("_tokens"))
              .select("part", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_before")))
    return (found.join(F.broadcast(totals), "part")
            .withColumn("start", F.col("_before") + F.col("part_start"))
            .select("doc_id", "start", "n_tokens", "ids_crc32"))


def token_files(docs: DataFrame, path: str, folder: str | None = None) -> DataFrame:
    """Write the files (to a fresh shared folder unless one is given) and return what they hold.

    ``doc_id, start, n_tokens, ids_crc32``; a missing text counts as empty and has the end id alone,
    and documents without an id come first.
    """
    spark = docs.sparkSession
    folder = folder or job_folder(spark, "token-files")
    write_token_files(docs, folder, path)
    return with_starts(stage(read_token_files(spark, folder), "token-index"))

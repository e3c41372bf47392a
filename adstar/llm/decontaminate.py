"""Benchmark decontamination by greedy string tiling.

A document and a benchmark item that share a run of five words are tiled: the longest run
of words that both have and no tile covers yet becomes the next tile, until none of five
words is left. The share of the item under tiles tells how much of it the document holds,
even when its sentences come in another order. Runs are found by Karp-Rabin hashes of five
words. Case and punctuation don't count. An item of fewer words counts where it makes up a
whole line of a document.

The benchmark is a stated set of queries. It is read and sent to the workers in blocks of
bounded size. Each block is held against all documents in a pass of its own, so no task has
more than one block in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from adstar.llm.words import WordTable, ascii_words, hashes, plain_word_hash, shingle_hashes
from adstar.session import stage

#: Words in the shortest tile.
LEAST = 5
#: Share of an item under tiles from which a document counts as holding it.
COVERAGE = 0.6
#: Characters of benchmark text in a block.
BLOCK_CHARS = 20_000_000
_FILTER_BITS = np.uint64(22)


def plain_words(text: str | None, table: WordTable) -> np.ndarray:
    """Hashes of a text's words without case and punctuation; tokens of punctuation alone are left out."""
    found = hashes(ascii_words(text), table)
    return found[found != 0]


def tiles(item: np.ndarray, doc: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(start in item, start in doc, length)``, the longest first, the leftmost on ties."""
    if min(len(item), len(doc)) < least:
        return []
    own, other = shingle_hashes(item, least), shingle_hashes(doc, least)
    order = np.argsort(own, kind="stable")
    first = np.searchsorted(own[order], other, "left")
    count = np.searchsorted(own[order], other, "right") - first
    b = np.repeat(np.arange(len(other)), count)
    a = order[np.repeat(first, count) + np.arange(len(b)) - np.repeat(np.cumsum(count) - count, count)]
    found = []
    by_diagonal = np.lexsort((a, a - b))
    a, b = a[by_diagonal], b[by_diagonal]
    while len(a):
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(a) != 1) | (np.diff(b) != 1)]))
        lengths = np.diff(np.append(starts, len(a)))
        longest = np.flatnonzero(lengths == lengths.max())
        k = starts[longest[np.lexsort((b[starts[longest]], a[starts[longest]]))[0]]]
        i, j, length = int(a[k]), int(b[k]), int(lengths.max()) + least - 1
        found.append((i, j, length))
        free = ((a + least <= i) | (a >= i + length)) & ((b + least <= j) | (b >= j + length))
        a, b = a[free], b[free]
    return found


class ItemIndex:
    """Benchmark items by the hashes of their runs of ``LEAST`` words."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.table = WordTable(plain_word_hash)
        self.ids, self.items = ids, [plain_words(t, self.table) for t in texts]
        runs = [np.unique(shingle_hashes(w, LEAST)) if len(w) >= LEAST else w[:0] for w in self.items]
        owners = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        hashed = np.concatenate([np.zeros(0, np.uint64), *runs])
        order = np.argsort(hashed, kind="stable")
        self.runs, self.owners = hashed[order], owners[order]
        self.lines: dict[bytes, list[int]] = {}
        for k, item in enumerate(self.items):
            if 0 < len(item) < LEAST:
                self.lines.setdefault(item.tobytes(), []).append(k)
        self.seen = np.zeros(1 << int(_FILTER_BITS), bool)
        self.seen[self.runs >> (np.uint64(64) - _FILTER_BITS)] = True

    def held(self, text: str | None, coverage: float) -> list[dict]:
        """Items of which the text holds at least the share ``coverage``."""
        return self.held_lines(text) + self.held_tiles(text, coverage)

    def held_lines(self, text: str | None) -> list[dict]:
        """Items of fewer than ``LEAST`` words that are a line of the text."""
        if not self.lines or not text:
            return []
        lines = {plain_words(line, self.table).tobytes() for line in text.splitlines()}
        return [{"item_id": self.ids[k], "coverage": 1.0} for line in lines & self.lines.keys() for k in self.lines[line]]

    def held_tiles(self, text: str | None, coverage: float) -> list[dict]:
        words = plain_words(text, self.table)
        if len(words) < LEAST or not len(self.runs):
            return []
        runs = shingle_hashes(words, LEAST)
        at = np.flatnonzero(self.seen[runs >> (np.uint64(64) - _FILTER_BITS)])
        first, last = (np.searchsorted(self.runs, runs[at], side) for side in ("left", "right"))
        at, first, last = (x[last > first] for x in (at, first, last))
        if not len(at):
            return []
        near = np.zeros(len(words), bool)  # only words in shared runs can be under a tile
        for k in range(LEAST):
            near[at + k] = True
        # a gap keeps runs apart that don't touch in the text
        kept = np.flatnonzero(near)
        gaps = np.flatnonzero(np.diff(kept) > 1) + 1
        part = np.insert(words[kept], gaps, np.uint64(0))
        found = []
        for item in np.unique(np.concatenate([self.owners[a:b] for a, b in set(zip(first.tolist(), last.tolist()))])):
            own = self.items[item]
            covered = sum(length for _, _, length in tiles(own, part))
            if covered >= coverage * len(own):
                found.append({"item_id": self.ids[item], "coverage": covered / len(own)})
        return found


def item_blocks(benchmark: DataFrame, most_chars: int = BLOCK_CHARS) -> Iterator[tuple[list, list]]:
    """The benchmark's ids and texts in blocks of about ``most_chars`` characters."""
    ids, texts, chars = [], [], 0
    for row in benchmark.select("item_id", "text").where(F.col("text").isNotNull()).toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        chars += len(row["text"])
        if chars >= most_chars:
            yield ids, texts
            ids, texts, chars = [], [], 0
    if ids:
        yield ids, texts


def searches(text: Column, benchmark: DataFrame, coverage: float, most_chars: int) -> Iterator[Column]:
    """For each block of the benchmark, an array of ``item_id, coverage`` for the items that a whole text holds."""
    kind = benchmark.schema["item_id"].dataType.simpleString()

    def column(block: tuple[list, list]) -> Column:
        shared = benchmark.sparkSession.sparkContext.broadcast(block)

        @F.pandas_udf(f"array<struct<item_id:{kind},coverage:double>>")
        def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = ItemIndex(*shared.value)
            for found in batches:
                yield pd.Series([index.held(t, coverage) for t in found], dtype=object)

        return search(text)

    return map(column, item_blocks(benchmark, most_chars))


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, most_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id, item_id, coverage``: a row for each benchmark item that a document holds.

    Missing texts hold nothing, and an empty benchmark gives no rows. Repeated rows of a document
    are searched each.
    """
    found = [docs.select("doc_id", F.explode(held).alias("held")).select("doc_id", "held.item_id", "held.coverage")
             for held in searches(F.col("text"), benchmark, coverage, most_chars)]
    empty = docs.sparkSession.createDataFrame([], StructType(
        [docs.schema["doc_id"], benchmark.schema["item_id"], StructField("coverage", DoubleType())]))
    return reduce(DataFrame.unionByName, found) if found else empty


def without_items(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, most_chars: int = BLOCK_CHARS) -> DataFrame:
    """Documents that hold no item of the benchmark, with all their columns."""
    for k, held in enumerate(searches(F.col("text"), benchmark, coverage, most_chars)):
        docs = (stage(docs, "decontaminated") if k else docs).where(F.size(held) == 0)
    return docs

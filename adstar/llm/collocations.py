"""Phrases whose words occur together far more often than apart, counted with stripes.

A stripe belongs to a prefix of words and counts the words that follow it. The stripe of the
empty prefix counts all words. Tasks build the stripes of their own texts, and Spark adds them
up element by element. The merged stripes give everything that a score needs: the count of a
phrase, the counts of its parts, and the most frequent extension of a phrase, which tells
whether the phrase only ever occurs inside a longer one.

A phrase is frequent only if all word pairs in it are. So stripes of one word are merged first,
and longer prefixes are counted only where every pair is frequent. The frequent pairs reach the
tasks as a bit table of bounded size. Pairs that share a bit can add work, never change a count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adstar.llm.words import mixed, slices, word_hash
from adstar.session import stage

#: Words whose stripes a task counts together before it hands them on.
CHUNK_WORDS = 1_000_000
#: Stripes in a batch that a task hands on.
BATCH_STRIPES = 20_000
#: Bits of the table of frequent pairs for each pair, and at most (32 MB).
BITS_PER_PAIR, MOST_BITS = 16, 2 ** 28
SLICE_BITS = 2 ** 16

_UPPER, _BREAKS = bytes(range(65, 91)), b",;:!?\n\x0b\x0c\r"
_FOLD = bytes.maketrans(_UPPER + _BREAKS, _UPPER.lower() + b"." * len(_BREAKS))
_MIX = np.uint64(0x9E3779B97F4A7C15)
STRIPES = "lang string, prefix string, next array<string>, n array<long>"


class Vocabulary(dict):
    """Numbers words as they come; 0 is the break between two pieces of text."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def split_words(text: str | None) -> list[bytes]:
    """Words of a whole text, A-Z in lower case, with ``.`` for each break between pieces."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).replace(b".", b" . ").split()


def _stripes(lang: str, prefixes: pa.Array, firsts: np.ndarray, following: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each prefix; ``firsts`` are the places where its entries start."""
    offsets = pa.array(np.append(firsts, len(counts)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(prefixes), pa.string()), prefixes, pa.ListArray.from_arrays(offsets, following),
         pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))], ["lang", "prefix", "next", "n"])


def short_stripes(lang: str, ids: np.ndarray, words: pa.Array, hashes: np.ndarray):
    """Stripes of the empty prefix and of single words. The entry '' of the empty prefix counts all words."""
    counts = np.bincount(ids, minlength=len(words))
    counts[0] = len(ids) - counts[0]
    seen = np.flatnonzero(counts)
    yield _stripes(lang, pa.array([""]), np.array([0]), words.take(pa.array(seen)), counts[seen])
    together = (ids[:-1] > 0) & (ids[1:] > 0)
    pairs, counts = np.unique((ids[:-1][together] << 32) | ids[1:][together], return_counts=True)
    if len(pairs):
        firsts = np.flatnonzero(np.append(True, (pairs[1:] >> 32) != (pairs[:-1] >> 32)))
        yield _stripes(lang, words.take(pa.array(pairs[firsts] >> 32)), firsts, words.take(pa.array(pairs & 0xFFFFFFFF)), counts)


def pair_bits(lang: str, first: np.ndarray, second: np.ndarray, bits: int) -> np.ndarray:
    """The bit of each pair of word hashes."""
    return (mixed(mixed(first * _MIX + second) + np.uint64(word_hash(lang.encode()))) & np.uint64(bits - 1)).astype(np.int64)


def long_stripes(table: np.ndarray, longest: int):
    """A function like :func:`short_stripes` for prefixes of two words and more that hold only pairs of ``table``."""
    def build(lang: str, ids: np.ndarray, words: pa.Array, hashes: np.ndarray):
        bit = pair_bits(lang, hashes[ids[:-1]], hashes[ids[1:]], len(table) * 8)
        frequent = (ids[:-1] > 0) & (ids[1:] > 0) & ((table[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1).astype(bool)
        starts = np.flatnonzero(frequent)
        prefix = np.unique((ids[starts] << 32) | ids[starts + 1], return_inverse=True)[1]
        for size in range(2, longest):  # words in the prefix
            on = starts + size - 1 < len(frequent)
            on[on] = frequent[starts[on] + size - 1]
            starts, prefix = starts[on], prefix[on]
            if not len(starts):
                return
            grams, places, numbers, counts = np.unique((prefix << 32) | ids[starts + size], return_index=True,
                                                       return_inverse=True, return_counts=True)
            firsts = np.flatnonzero(np.append(True, (grams[1:] >> 32) != (grams[:-1] >> 32)))
            at = starts[places[firsts]]
            parts = [words.take(pa.array(ids[at + k])) for k in range(size)]
            yield _stripes(lang, pc.binary_join_element_wise(*parts, " "), firsts, words.take(pa.array(grams & 0xFFFFFFFF)), counts)
            prefix = numbers
    return build


def count_stripes(docs: DataFrame, build) -> DataFrame:
    """``lang, prefix, next, n``: the stripes that ``build`` makes of all texts, added up."""
    def run(batches):
        vocabulary, texts, size = Vocabulary(), {}, 0

        def flush():
            words = pa.array([w.decode("utf-8", "replace") for w in vocabulary])
            words = pa.concat_arrays([pa.array([""]), words[1:]])
            hashes = np.fromiter(map(word_hash, vocabulary), np.uint64, len(vocabulary))
            for lang, parts in texts.items():
                for found in build(lang, np.concatenate(parts), words, hashes):
                    yield from (found.slice(k, BATCH_STRIPES) for k in range(0, len(found), BATCH_STRIPES))

        for batch in batches:
            langs, column = batch["lang"].to_pylist(), batch["text"].to_pylist()
            for part in slices(column):
                for lang, text in zip(langs[part], column[part]):
                    words = split_words(text)
                    if words:
                        ids = np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words))
                        texts.setdefault(lang, []).extend((ids, np.zeros(1, np.int64)))
                        size += len(words)
                if size >= CHUNK_WORDS:
                    yield from flush()
                    vocabulary, texts, size = Vocabulary(), {}, 0
        yield from flush()

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    entries = rows.mapInArrow(run, STRIPES).select("lang", "prefix", F.explode(F.arrays_zip("next", "n")).alias("entry"))
    return (entries.select("lang", "prefix", "entry.next", "entry.n")
            .groupBy("lang", "prefix", "next").agg(F.sum("n").alias("n")))


def pair_table(pairs: DataFrame) -> np.ndarray:
    """The bits of all ``pairs`` (``lang, prefix, next``), as bytes. At most ``MOST_BITS`` reach the driver."""
    bits = min(MOST_BITS, max(SLICE_BITS, 1 << (pairs.count() * BITS_PER_PAIR - 1).bit_length()))

    def places(batches):
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                first, second = (np.array([word_hash(w.encode()) for w in rows[c]], np.uint64) for c in ("prefix", "next"))
                found = np.unique(pair_bits(lang, first, second, bits))
                yield pd.DataFrame({"part": found // SLICE_BITS, "bit": found % SLICE_BITS})

    def fill(rows):
        part = np.zeros(SLICE_BITS, np.uint8)
        part[rows["bit"].to_numpy()] = 1
        return pd.DataFrame({"part": rows["part"][:1], "bits": [np.packbits(part, bitorder="little").tobytes()]})

    table = np.zeros(bits // 8, np.uint8)
    found = pairs.select("lang", "prefix", "next").mapInPandas(places, "part long, bit long").distinct()
    for row in found.groupBy("part").applyInPandas(fill, "part long, bits binary").toLocalIterator():
        start = row["part"] * SLICE_BITS // 8
        table[start:start + SLICE_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return table


def frequent_stripes(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """``lang, prefix, next, n`` of every phrase of up to ``longest`` words that occurs ``least`` times.

    The row with empty ``prefix`` and ``next`` counts all words of the language.
    """
    short = stage(count_stripes(docs, short_stripes).where((F.col("n") >= least) | (F.col("next") == "")), "word-stripes")
    if longest < 3:
        return short
    table = pair_table(short.where("prefix <> ''"))
    return short.unionByName(stage(count_stripes(docs, long_stripes(table, longest)).where(F.col("n") >= least), "phrase-stripes"))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    Texts are split into pieces at ``. , ; : ! ?`` and line breaks, and pieces into words at
    blanks and tabs. A phrase has 2 to ``longest`` words of one piece and occurs ``a >= least``
    times, overlaps included. Cut into two parts that occur ``l`` and ``r`` times among ``n``
    words, it scores ``floor(1000 * a * n / (l * r))``. Its lowest-scoring cut counts, the first
    one of equals. A phrase that never occurs outside a longer one is left out. Equal scores are
    ordered by ``a``, then by phrase.

    Missing and empty texts have no words, a missing language is ``und``, and repeated rows count
    again. An empty table gives no rows.
    """
    stripes = frequent_stripes(docs, least, longest)
    totals = stripes.where("next = ''").select("lang", F.col("n").alias("total"))
    entries = stripes.where("next <> ''").withColumn(
        "phrase", F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next")))
    counts = entries.select("lang", "phrase", "n")
    phrases = entries.where("prefix <> ''").select("lang", "prefix", "phrase", F.col("n").alias("a"))

    rest = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    extended = (phrases.select("lang", F.col("prefix").alias("phrase"), "a")
                .unionByName(phrases.select("lang", rest.alias("phrase"), "a"))
                .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = phrases.join(extended, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")

    words = F.split("phrase", " ")
    cuts = (kept.select("lang", "phrase", "a", words.alias("words"))
            .select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
            .select("lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
                    F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("right")))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    wide = lambda c: f"CAST({c} AS DECIMAL(19, 0))"
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(F.broadcast(totals), "lang")
              .withColumn("score", F.expr(f"({wide('a')} * {wide('total')} * 1000BD) DIV ({wide('l')} * {wide('r')})")))
    best = (scored.groupBy("lang", "phrase", "a", F.col("total").alias("n"))
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"))

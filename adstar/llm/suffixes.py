"""Passages that documents share, from a sparse suffix array.

A full suffix array has an entry for every word. Here the windows of ``LEAST`` words are
gathered by their anchor: the run of ``ANCHOR`` words with the smallest hash in the window.
Consecutive windows with one anchor make one entry, which is sorted by the anchor and by all
words of its windows, so entries that agree in both are neighbours and share all their windows.

A common phrase can be the anchor of many entries that differ further out, and two of them may
still share some windows. Only such entries are taken apart, and their single windows sorted in
the same way. Every window that two documents share is met in one of the two sorts. A match is
then extended to the left and right as far as the words of both documents agree.

The sorts are by range over words, document and position, so a passage that a third of all
documents share is still spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstar.llm.words import WordTable, ascii_words, hashes, in_slices, mixed, shingle_hashes, word_hash
from adstar.session import stage

#: Words in the shortest passage that is reported.
LEAST = 50
#: Words in the runs by which windows are gathered.
ANCHOR = 16

_ENTRY = "first long, second long, doc_id long, at long, size long"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def smallest(values: np.ndarray, window: int) -> np.ndarray:
    """The smallest of each ``window`` consecutive values."""
    size, found = 1, values
    while 2 * size <= window:
        found = np.minimum(found[:-size], found[size:])
        size *= 2
    return np.minimum(found[:len(values) - window + 1], found[window - size:])


def window_hashes(runs: np.ndarray, least: int) -> np.ndarray:
    """A hash for each window of ``least`` words, from those of the runs of ``ANCHOR`` words that cover it."""
    count = len(runs) - (least - ANCHOR)
    found = runs[:count]
    for k in [*range(ANCHOR, least - ANCHOR, ANCHOR), least - ANCHOR]:
        found = mixed(found * _STEP + runs[k:k + count])
    return found


def sparse_suffixes(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``first, second, doc_id, at, size``: hashes of an anchor and of its ``size`` windows, which start from ``at`` on."""
    def gather(batches):
        table = WordTable(word_hash)
        for batch in in_slices(batches):
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = hashes(ascii_words(text), table)
                if len(words) < least:
                    continue
                runs = shingle_hashes(words, ANCHOR)
                anchors = smallest(runs, least - ANCHOR + 1)
                at = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
                size = np.diff(np.append(at, len(anchors)))
                places = (np.arange(len(anchors)) - np.repeat(at, size)).astype(np.uint64)
                second = np.add.reduceat(mixed(window_hashes(runs, least) + places * _STEP), at)
                found.append((anchors[at], second, np.full(len(at), doc_id), at, size))
            if found:
                first, second, doc_ids, at, size = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"first": first.view(np.int64), "second": second.view(np.int64), "doc_id": doc_ids,
                                    "at": at, "size": size})

    return docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text").mapInPandas(gather, _ENTRY)


def single_windows(entries: DataFrame, docs: DataFrame, least: int) -> DataFrame:
    """The windows of ``entries``, each as an entry of its own."""
    def take_apart(batches):
        table = WordTable(word_hash)
        for batch in in_slices(batches):
            found = []
            for doc_id, places, text in zip(batch["doc_id"], batch["places"], batch["text"]):
                words = hashes(ascii_words(text), table)
                if len(words) < least:
                    continue
                windows = window_hashes(shingle_hashes(words, ANCHOR), least)
                wanted = np.zeros(len(windows), bool)
                for place in places:
                    wanted[place["at"]:place["at"] + place["size"]] = True
                at = np.flatnonzero(wanted)
                found.append((windows[at], np.full(len(at), doc_id), at))
            if found:
                first, doc_ids, at = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"first": first.view(np.int64), "second": 0, "doc_id": doc_ids, "at": at, "size": 1})

    places = stage(entries.groupBy("doc_id").agg(F.collect_list(F.struct("at", "size")).alias("places")), "places")
    return docs.select("doc_id", "text").join(places, "doc_id").select("doc_id", "places", "text").mapInPandas(take_apart, _ENTRY)


def match(rows: pd.DataFrame) -> pd.DataFrame:
    """Match sorted entries that agree in ``first`` and ``second`` with a neighbour in another document.

    Rows with ``open`` are not matches, but entries that may share more with others of the same
    ``first``: those without a match, and the outer two of those that agree. Entries at the edges
    of ``rows`` are open too, because what they agree with may lie outside.
    """
    first, second, doc, at = (rows[c].to_numpy() for c in ("first", "second", "doc_id", "at"))

    def parts(changes):
        """Number of each row's part, and where the parts begin and end."""
        begin = np.flatnonzero(np.concatenate([[True], changes]))
        end = np.append(begin[1:], len(rows))
        return np.repeat(np.arange(len(begin)), end - begin), begin, end

    new_first = first[1:] != first[:-1]
    new_second = new_first | (second[1:] != second[:-1])
    group, group_begin, _ = parts(new_first)
    alike, alike_begin, alike_end = parts(new_second)
    run, run_begin, run_end = parts(new_second | (doc[1:] != doc[:-1]))
    before, after = run_begin[run] - 1, run_end[run]
    has_before, has_after = before >= alike_begin[alike], after < alike_end[alike]
    k = np.flatnonzero(has_before | has_after)
    other = np.where(has_before, before, after)[k]
    matches = rows.iloc[k].assign(other_id=doc[other], other_at=at[other], open=False)

    alone = ~(has_before | has_after)
    several = np.minimum.reduceat(doc, group_begin) != np.maximum.reduceat(doc, group_begin)
    is_open = several & np.logical_or.reduceat(alone, group_begin)
    is_open[[0, -1]] = True
    outer = np.zeros(len(rows), bool)
    outer[alike_begin] = outer[alike_end - 1] = True
    return pd.concat([matches, rows[is_open[group] & (alone | outer)].assign(other_id=0, other_at=0, open=True)])


def neighbours(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``doc_id, at, size, other_id, other_at``: ``size`` windows from ``at`` on that another document has too.

    Each window that documents share is in a row for each of them, as its own or as the other's.
    """
    def matched(entries: DataFrame, label: str) -> DataFrame:
        order = ["first", "second", "doc_id", "at"]
        entries = stage(entries, label)  # the range is sampled first, which would run the plan twice
        return stage(entries.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
            lambda batches: (match(batch) for batch in batches if len(batch)),
            _ENTRY + ", other_id long, other_at long, open boolean"), f"{label}-matched")

    whole = matched(sparse_suffixes(docs, least), "suffixes")
    single = matched(single_windows(whole.where("open"), docs, least), "windows")
    # a few windows at the edges of sorted parts are left
    left = single.where("open")
    place = F.struct("doc_id", "at")
    ends = left.groupBy("first").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low.doc_id <> high.doc_id")
    other = F.when(F.col("low.doc_id") != F.col("doc_id"), F.col("low")).otherwise(F.col("high"))
    edges = left.drop("other_id", "other_at").join(ends, "first").withColumn("other", other)
    columns = ["doc_id", "at", "size", "other_id", "other_at"]
    return (whole.where("NOT open").select(*columns).unionByName(single.where("NOT open").select(*columns))
            .unionByName(edges.select("doc_id", "at", "size", F.col("other.doc_id").alias("other_id"), F.col("other.at").alias("other_at"))))


def equal_runs(a: np.ndarray, b: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Start and end of the runs of at least ``least`` places where both arrays agree."""
    same = np.concatenate([[False], a == b, [False]])
    edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
    return [(int(s), int(e)) for s, e in edges if e - s >= least]


def compared(regions: DataFrame, docs: DataFrame, least: int, margin: int) -> DataFrame:
    """``a, b, shift, start, end, cut``: passages in and around ``regions`` that both documents have.

    Words up to ``margin`` before and behind a region are read. ``cut`` marks a passage that
    reaches the edge of what was read and may go on behind it.
    """
    low, high = F.greatest(F.lit(0), -F.col("shift"), F.col("low") - margin), F.col("high") + margin
    key = ["a", "b", "shift"]
    wanted = regions.select(*key, F.inline(F.array(
        F.struct(F.col("a").alias("doc_id"), F.lit(0).alias("side"), low.alias("start"), high.alias("end")),
        F.struct(F.col("b").alias("doc_id"), F.lit(1).alias("side"), (low + F.col("shift")).alias("start"),
                 (high + F.col("shift")).alias("end")))))

    def cut(batches):
        table = WordTable(word_hash)
        for batch in in_slices(batches):
            last, words, found, ends = None, None, [], []
            for text, start, end in zip(batch["text"], batch["start"], batch["end"]):
                if text != last:
                    last, words = text, hashes(ascii_words(text), table).astype("<u4")
                found.append(words[start:end].tobytes())
                ends.append(end >= len(words))
            yield batch.drop(columns=["text", "end"]).assign(words=found, last=ends)

    slices = stage(wanted.join(docs.select("doc_id", "text"), "doc_id").select(*key, "side", "start", "end", "text")
                   .mapInPandas(cut, "a long, b long, shift long, side int, start long, words binary, last boolean"), "slices")
    own, other = slices.where("side = 0"), slices.where("side = 1")
    both = (own.select(*key, "start", F.col("words").alias("words_a"), F.col("last").alias("last_a"))
            .join(other.select(*key, (F.col("start") - F.col("shift")).alias("start"), F.col("words").alias("words_b"),
                               F.col("last").alias("last_b")), [*key, "start"])
            .select(*key, "start", "words_a", "words_b", (F.col("last_a") | F.col("last_b")).alias("last")))

    def extend(batches):
        for batch in batches:
            rows = []
            for a, b, shift, start, left, right, last in batch.itertuples(index=False):
                left, right = np.frombuffer(left, "<u4"), np.frombuffer(right, "<u4")
                size = min(len(left), len(right))
                for s, e in equal_runs(left[:size], right[:size], least):
                    open_before, open_behind = s == 0 and start > max(0, -shift), e == size and not last
                    rows.append((a, b, shift, s + start, e + start, open_before or open_behind))
            yield pd.DataFrame(rows, columns=[*key, "start", "end", "cut"]).astype({"cut": bool})

    return both.mapInPandas(extend, "a long, b long, shift long, start long, end long, cut boolean")


def shared_passages(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``doc_id, start_word, end_word, other_id, other_start``: passages that occur in another document too.

    Words lie between ASCII white space and are compared without the case of A to Z; the end is
    exclusive. A document has a row for each passage of at least ``least`` words and each neighbour
    that it was found with, and the passage goes on as far as both documents agree. Texts that are
    missing or shorter share nothing, nor do rows without an id; rows of one id count as one document.
    """
    pairs = neighbours(docs, least)
    turned = F.col("doc_id") > F.col("other_id")
    # matches on one diagonal belong to one comparison
    regions = stage(
        pairs.select(F.least("doc_id", "other_id").alias("a"), F.greatest("doc_id", "other_id").alias("b"),
                     F.when(turned, F.col("other_at")).otherwise(F.col("at")).alias("at"),
                     F.when(turned, F.col("at") - F.col("other_at")).otherwise(F.col("other_at") - F.col("at")).alias("shift"), "size")
        .groupBy("a", "b", "shift").agg(F.min("at").alias("low"), (F.max(F.col("at") + F.col("size")) + least).alias("high")), "regions")
    whole, margin = [], least
    while True:  # each turn reads 16 times as far, so a text of a million words takes five
        found = stage(compared(regions, docs, least, margin), "passages")
        whole.append(found.where("NOT cut"))
        regions = found.where("cut").groupBy("a", "b", "shift").agg(F.min("start").alias("low"), F.max("end").alias("high"))
        if found.where("cut").isEmpty():
            break
        margin *= 16
    passages = reduce(DataFrame.unionByName, whole).distinct()
    own, other = F.col("start"), F.col("start") + F.col("shift")
    return (passages.select("a", "b", own.alias("at"), other.alias("other"), (F.col("end") - own).alias("size"))
            .selectExpr("inline(array(named_struct('doc_id', a, 'start_word', at, 'end_word', at + size, 'other_id', b, 'other_start', other), "
                        "named_struct('doc_id', b, 'start_word', other, 'end_word', other + size, 'other_id', a, 'other_start', at)))"))

"""Spelling variants of words, found with an index of variable-length grams.

A word is cut into one gram for each of its places. A gram is as short as it can be while few
words hold it: a dictionary, pruned to the frequent grams, says which ones must grow. Whether a
gram is kept depends on its own letters alone, so a gram that an edit leaves alone is also a
gram of the edited word, at the same distance from the word's start or from its end.

An edit touches at most as many grams as cover one letter. If that bound is ``k`` for a word,
its ``k + 1`` rarest grams always hold one that a near word lists as well. Words meet in the
lists of these grams only. A list is then searched for words that become equal when one letter
outside the gram is dropped, which takes time in proportion to the list, not to its pairs.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstar.llm.words import mixed, slices
from adstar.session import stage

SHORTEST_GRAM = 3
#: Grams in more words than this grow by a letter.
FREQUENT = 100
#: Most frequent grams that the dictionary keeps; a gram without an entry doesn't grow.
MOST_GRAMS = 2 ** 18
#: Different words that a task counts before it hands them on.
TASK_WORDS = 200_000
#: Rows of gram lists that a task searches together; a longer list is searched whole.
LIST_ROWS = 400_000

_LETTERS = [*range(65, 91), *range(97, 123), *range(192, 256)]
_FOLD = bytes(c + 32 * (c < 91) if c in _LETTERS else 32 for c in range(256))
_MIX, _BASE = np.uint64(0x9E3779B97F4A7C15), 0xD6E8FEB86659FD93
_UNBASE = np.uint64(pow(_BASE, -1, 2 ** 64))


def folded_letters(text: str) -> bytes:
    """``text`` in Latin-1 with A-Z in lower case and a blank for everything that isn't a letter."""
    return text.encode("latin-1", "replace").translate(_FOLD)


def word_counts(docs: DataFrame, shortest: int, least: int) -> DataFrame:
    """``word, n``: runs of Latin letters (up to U+00FF) in whole texts, A-Z in lower case."""
    def frame(found):
        return pd.DataFrame({"word": pd.Series([w.decode("latin-1") for w in found], dtype=object), "n": pd.Series(found.values(), dtype="int64")})

    def count(batches):
        found = Counter()
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                words = folded_letters("\n".join(t for t in texts[part] if t)).split()
                found.update(w for w in words if len(w) >= shortest)
                if len(found) > TASK_WORDS:
                    yield frame(found)
                    found = Counter()
        yield frame(found)

    return (docs.select("text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column in one array, and where each value starts (and the last ends)."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8) if offsets[-1] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _codes(letters: np.ndarray, longest: int) -> dict[int, np.ndarray]:
    """For each gram length, the bytes of the gram at every place as one number."""
    padded = np.append(letters, np.zeros(longest, np.uint8)).astype(np.uint64)
    code, codes = np.zeros(len(letters), np.uint64), {}
    for k in range(longest):
        code = code | (padded[k:k + len(letters)] << np.uint64(8 * k))
        codes[k + 1] = code
    return codes


def _gram_places(letters: np.ndarray, longest: int) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Places where a gram starts, and for each length whether the gram there ends its word (a blank)."""
    blank = np.append(letters == 32, np.ones(longest, bool))
    ends, seen = {}, np.zeros(len(letters), bool)
    for k in range(longest):
        seen = seen | blank[k:k + len(letters)]
        ends[k + 1] = seen
    return np.flatnonzero(~ends[SHORTEST_GRAM - 1]), ends


def gram_dictionary(words: DataFrame, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the frequent grams in order, and in how many places each occurs."""
    def count(batches):
        for batch in batches:
            letters, _ = _letters(batch["letters"])
            places, ends = _gram_places(letters, longest)
            codes = _codes(letters, longest)
            for size in range(SHORTEST_GRAM, longest + 1):
                whole = places if size == SHORTEST_GRAM else places[~ends[size - 1][places]]
                grams, n = np.unique(codes[size][whole], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], ["gram", "n"])

    found = (words.select("letters").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
             .where(F.col("n") > FREQUENT).orderBy(F.desc("n"), "gram").limit(MOST_GRAMS).toPandas())
    grams, n = found["gram"].to_numpy(np.int64).view(np.uint64), found["n"].to_numpy(np.int64)
    order = np.argsort(grams)
    return grams[order], n[order]


def decompose(letters: np.ndarray, starts: np.ndarray, dictionary: tuple[np.ndarray, np.ndarray], longest: int):
    """``word, start, size, code`` of the grams whose lists each word joins.

    ``letters`` holds words with a blank behind each; ``starts`` says where they start.
    """
    grams, counts = dictionary
    codes = _codes(letters, longest)
    places, ends = _gram_places(letters, longest)

    def frequency(code):
        if not len(grams):
            return np.zeros(len(code), np.int64)
        at = np.minimum(np.searchsorted(grams, code), len(grams) - 1)
        return np.where(grams[at] == code, counts[at], 0)

    size, code = np.full(len(places), SHORTEST_GRAM), codes[SHORTEST_GRAM][places]
    known = frequency(code)
    for longer in range(SHORTEST_GRAM + 1, longest + 1):
        grows = np.flatnonzero((size == longer - 1) & (known > 0) & ~ends[longer - 1][places])
        size[grows], code[grows] = longer, codes[longer][places[grows]]
        known[grows] = frequency(code[grows])
    cover = np.cumsum(np.bincount(places, minlength=len(letters) + 1) - np.bincount(places + size, minlength=len(letters) + 1))
    touched = np.maximum.reduceat(cover[:-1], starts[:-1])
    word = np.searchsorted(starts, places, side="right") - 1
    order = np.lexsort((places, code, known, word))
    word, firsts = word[order], np.searchsorted(word, np.arange(len(starts) - 1))
    kept = np.arange(len(order)) - firsts[word] <= touched[word]
    order, word = order[kept], word[kept]
    return word, places[order] - starts[word], size[order], code[order]


def gram_lists(words: DataFrame, dictionary: tuple[np.ndarray, np.ndarray], longest: int) -> DataFrame:
    """``key, letters, n, first, last``: a list's key, a word in it, and the letters that an edit may touch."""
    def index(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            letters, starts = _letters(batch["letters"])
            word, start, size, code = decompose(letters, starts, dictionary, longest)
            length = (np.diff(starts) - 1)[word]
            behind = start + size <= length  # the gram doesn't hold the word's end
            rows = np.append(word[behind], word)
            place = np.append(2 * start[behind], 2 * (length - start) + 1).astype(np.uint64)
            key = mixed(np.append(code[behind], code) * _MIX + place)
            first = np.append((start + size)[behind], np.zeros(len(word), np.int64))
            last = np.append(length[behind], start)
            taken = batch.select(["letters", "n"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), taken["letters"], taken["n"], pa.array(first), pa.array(last)],
                                             ["key", "letters", "n", "first", "last"])

    return words.mapInArrow(index, "key long, letters binary, n long, first long, last long")


def near_rows(keys: np.ndarray, letters: np.ndarray, starts: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with one key whose words are equal once a letter of one or of both is dropped."""
    keys, lengths = keys.view(np.uint64), np.diff(starts) - 1
    marks, rows, kinds = [], [], []
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        powers = np.cumprod(np.append(np.uint64(1), np.full(length, _BASE, np.uint64)))[:length]
        sums = np.zeros((len(own), length + 1), np.uint64)
        text = letters[starts[own][:, None] + np.arange(length)]
        np.cumsum(text * powers, axis=1, out=sums[:, 1:])
        row, at = np.nonzero((np.arange(length) >= first[own][:, None]) & (np.arange(length) < last[own][:, None]))
        dropped = sums[row, at] + (sums[row, -1] - sums[row, at + 1]) * _UNBASE
        own_keys = keys[own]
        other = (at == first[own][row]) | (text[row, at] != text[row, at - 1])  # equal letters in a row: drop one
        for kind, mark, found in (("whole", mixed(sums[:, -1] * _MIX + own_keys), own),
                                  ("shorter", mixed(dropped * _MIX + own_keys[row])[other], own[row][other]),
                                  ("changed", mixed(mixed(dropped + at.astype(np.uint64)) * _MIX + own_keys[row]), own[row])):
            marks.append(mark)
            rows.append(found)
            kinds.append(np.full(len(found), {"whole": 0, "shorter": 1, "changed": 2}[kind], np.int8))
    marks, rows, kinds = np.concatenate(marks), np.concatenate(rows), np.concatenate(kinds)
    order = np.argsort(marks)
    marks, rows, kinds = marks[order], rows[order], kinds[order]
    pairs, same, apart = [], np.arange(len(marks)), 1
    while True:
        same = same[same + apart < len(marks)]
        same = same[marks[same] == marks[same + apart]]
        if not len(same):
            break
        fits = same[(kinds[same] + kinds[same + apart] == 1) | (kinds[same] + kinds[same + apart] == 4)]
        pairs.append((rows[fits], rows[fits + apart]))
        apart += 1
    if not pairs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*pairs))


def differ_once(a: bytes, b: bytes) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1:] if len(a) == len(b) else a[k:]) == b[k + 1:] and len(b) - len(a) < 2


def near_words(lists: DataFrame) -> DataFrame:
    """``letters, n, near, near_n``: each pair of near words in both orders."""
    columns = ["key", "letters", "n", "first", "last"]

    def search(rows: pa.Table):
        rows = rows.combine_chunks().to_batches()[0]
        letters, starts = _letters(rows["letters"])
        a, b = near_rows(*(rows["key"].to_numpy(), letters, starts, rows["first"].to_numpy(), rows["last"].to_numpy()))
        words, n = rows["letters"], rows["n"]
        found = {}
        for x, y, x_n, y_n in zip(*(words.take(pa.array(k)).to_pylist() for k in (a, b)), *(n.take(pa.array(k)).to_pylist() for k in (a, b))):
            found[min(x, y), max(x, y)] = (x_n, y_n) if x < y else (y_n, x_n)
        both = [(x, x_n, y, y_n) for (x, y), (x_n, y_n) in found.items() if differ_once(x[:-1], y[:-1])]
        both += [(y, y_n, x, x_n) for x, x_n, y, y_n in both]
        if both:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*both)], ["letters", "n", "near", "near_n"])

    def run(batches):
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size >= LIST_ROWS:
                rows = pa.Table.from_batches(waiting)
                keys = rows["key"].to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))
                if whole:
                    yield from search(rows.slice(0, whole))
                    waiting = rows.slice(whole).combine_chunks().to_batches()
                    size -= whole
        if size:
            yield from search(pa.Table.from_batches(waiting))

    return (lists.select(*columns).repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "letters binary, n long, near binary, near_n long").distinct())


def follow(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that ``word, root`` links lead to. Each round doubles the distance."""
    links = stage(forms, "word-forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        moved = stage(links.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root"),
                                                               F.col("ahead").isNotNull().alias("moved")), "word-forms")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of at least ``shortest`` letters.

    A word is a run of letters ``A-Z a-z U+00C0-U+00FF``, A-Z in lower case, that occurs
    ``n >= least`` times in all texts. Two words are near when one inserted, deleted or replaced
    letter tells them apart. ``form`` is the most frequent near word, the first in code-point
    order of equals, if it occurs at least ``ratio`` times as often; else it is null. ``root`` is
    where forms lead to in the end, the word itself if it has none.

    Missing and empty texts have no words, repeated rows count again, and an empty table gives no
    rows. ``shortest`` must be 5 at least, or an edit could touch all grams of a word.
    """
    if shortest < SHORTEST_GRAM + 2:
        raise ValueError("shortest must be 5 at least")
    longest = min(8, shortest - 2)
    words = stage(word_counts(docs, shortest, least).withColumn(
        "letters", F.expr("encode(concat(word, ' '), 'ISO-8859-1')")), "words")
    lists = gram_lists(words.select("letters", "n"), gram_dictionary(words, longest), longest)
    best = F.min(F.when(F.col("near_n") >= ratio * F.col("n"), F.struct((-F.col("near_n")).alias("less"), "near")))
    found = stage(near_words(lists).groupBy("letters").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")), "near-words")
    near = found.select(F.expr("rtrim(decode(letters, 'ISO-8859-1'))").alias("word"), "n_near",
                        F.expr("rtrim(decode(best.near, 'ISO-8859-1'))").alias("form"), (-F.col("best.less")).alias("form_n"))
    roots = follow(near.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return (words.select("word", "n").join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))

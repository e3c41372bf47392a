"""Language identification with unigram pieces, summed over all ways to cut a word.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability in a language is the sum over all its segmentations into pieces, found by
the forward algorithm: the sum for each prefix follows from those of shorter prefixes.
The piece probabilities are learned by expectation maximisation on the words of a
bounded sample of labelled documents.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adstar.llm.words import in_slices

#: Labelled documents that a language's piece probabilities are learned from.
DOCUMENTS_PER_LANGUAGE = 300
#: Most frequent words of those documents that are used for each language.
WORDS_PER_LANGUAGE = 50_000
ROUNDS = 4
#: Letters of a word that are summed at once; in a longer word the sums are then scaled and carried on.
LONGEST_WORD = 24
UNKNOWN = 1e-7
UNDETERMINED = "und"

_WORDS = re.compile(r"[^\W\d_]+")
_BASE = np.uint64(1_000_003)


def vocabulary(path: str) -> list[str]:
    """The vocabulary's pieces of letters only, in lower case, without the space mark."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).removeprefix("▁").lower() for i in range(model.get_piece_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    return sorted(p for p in pieces if p.isalpha())


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words in rows, and the words' lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    width = int(lengths.max(initial=1))
    return np.array(words, f"<U{width}").view("<u4").reshape(len(words), width).astype(np.uint64), lengths


@dataclass
class PieceModel:
    """``weights[piece, language]`` are probabilities; the last row is that of an unknown character."""

    languages: list[str]
    hashes: np.ndarray
    weights: np.ndarray
    longest: int  # letters of the longest piece

    @classmethod
    def uniform(cls, pieces: list[str], languages: list[str]) -> PieceModel:
        codes, lengths = _codes(pieces)
        found = np.zeros(len(pieces), np.uint64)
        for k in range(codes.shape[1]):
            found = np.where(k < lengths, found * _BASE + codes[:, k] + np.uint64(1), found)
        weights = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
        weights[-1] = UNKNOWN
        return cls(languages, np.sort(found), weights, int(lengths.max(initial=1)))

    def matches(self, words: list[str]):
        """(end, start, rows, pieces) of all pieces in the words, by end; and the words' lengths."""
        codes, lengths = _codes(words)
        count, width = codes.shape
        by_end: list[list] = [[] for _ in range(width + 1)]
        running = np.zeros((count, width + 1), np.uint64)
        for size in range(1, min(self.longest, width) + 1):
            running = running[:, :width - size + 1] * _BASE + codes[:, size - 1:] + np.uint64(1)
            at = np.minimum(np.searchsorted(self.hashes, running), len(self.hashes) - 1)
            known = self.hashes[at] == running
            if size == 1:
                at, known = np.where(known, at, len(self.hashes)), np.ones_like(known)
            for start in range(width - size + 1):
                rows = np.flatnonzero(known[:, start] & (lengths >= start + size))
                if len(rows):
                    by_end[start + size].append((start, rows, at[rows, start]))
        return by_end, lengths

    def forward(self, by_end: list, count: int) -> np.ndarray:
        """``sums[word, end, language]``: total probability of the prefix that ends there."""
        sums = np.zeros((count, len(by_end), len(self.languages)))
        sums[:, 0] = 1
        for end, found in enumerate(by_end):
            for start, rows, pieces in found:
                sums[rows, end] += sums[rows, start] * self.weights[pieces]
        return sums

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        found = np.zeros((len(words), len(self.languages)))
        short = [k for k, word in enumerate(words) if len(word) <= LONGEST_WORD]
        if short:
            by_end, lengths = self.matches([words[k] for k in short])
            found[short] = np.log(np.maximum(self.forward(by_end, len(short))[np.arange(len(short)), lengths], 1e-300))
        for k, word in enumerate(words):
            if len(word) > LONGEST_WORD:
                found[k] = self.long_word(word)
        return found

    def long_word(self, word: str) -> np.ndarray:
        """Log probability of a word of any length: the sums of the last prefixes are scaled and carried on."""
        total = np.zeros(len(self.languages))
        recent = np.ones((1, len(self.languages)))  # sums of the prefixes that end before the next letters
        for begin in range(0, len(word), LONGEST_WORD):
            known = len(recent)
            by_end, _ = self.matches([word[begin - known + 1:begin + LONGEST_WORD]])
            sums = np.concatenate([recent, np.zeros((len(by_end) - known, len(self.languages)))])
            for end in range(known, len(by_end)):
                for start, _, pieces in by_end[end]:
                    sums[end] += sums[start] * self.weights[pieces[0]]
            last = np.maximum(sums[-1], 1e-300)
            total += np.log(last)
            recent = sums[-self.longest:] / last
        return total

    def learn(self, words: list[str], counts: np.ndarray) -> None:
        """One round of expectation maximisation; ``counts[word, language]``."""
        expected = np.full_like(self.weights, 0.01)
        for begin in range(0, len(words), 20_000):
            part, seen = words[begin:begin + 20_000], counts[begin:begin + 20_000]
            by_end, lengths = self.matches(part)
            sums = self.forward(by_end, len(part))
            after = np.zeros_like(sums)
            after[np.arange(len(part)), lengths] = seen / np.maximum(sums[np.arange(len(part)), lengths], 1e-300)
            for end in range(len(by_end) - 1, 0, -1):
                for start, rows, pieces in by_end[end]:
                    through = after[rows, end] * self.weights[pieces]
                    np.add.at(expected, pieces, through * sums[rows, start])
                    after[rows, start] += through
        self.weights = expected / expected.sum(axis=0)
        self.weights[-1] = UNKNOWN


def letter_words(text: str) -> list[str]:
    """Words of letters in lower case; number signs such as a half or a circled one are no letters."""
    found = _WORDS.findall(text.lower())
    if "".join(found).isalpha():
        return found
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def parts(words: list[str]) -> list[str]:
    """The words to learn from, those of more than ``LONGEST_WORD`` letters in parts."""
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [w[k:k + LONGEST_WORD] for w in words for k in range(0, len(w), LONGEST_WORD)]


def train(labelled: DataFrame, path: str, documents: int = DOCUMENTS_PER_LANGUAGE,
          words: int = WORDS_PER_LANGUAGE) -> PieceModel:
    """Learn from ``text, lang``: at most ``documents`` documents and ``words`` words for each language."""
    chosen = Window.partitionBy("lang").orderBy("_order")
    sample = (labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
              .select("lang", "text", F.xxhash64("text").alias("_order")))
    keys = (sample.select("lang", "_order").distinct().withColumn("_n", F.row_number().over(chosen))
            .where(F.col("_n") <= documents).drop("_n"))

    def count(batches):
        for batch in in_slices(batches):
            found = pd.DataFrame({"lang": batch["lang"], "word": [parts(letter_words(t)) for t in batch["text"]]})
            yield found.explode("word").dropna().value_counts().rename("n").reset_index()

    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    rows = (sample.join(F.broadcast(keys), ["lang", "_order"])
            .dropDuplicates(["lang", "_order"]).select("lang", "text")
            .mapInPandas(count, "lang string, word string, n long")
            .groupBy("lang", "word").agg(F.sum("n").alias("n"))
            .withColumn("_n", F.row_number().over(frequent)).where(F.col("_n") <= words)
            .select("lang", "word", "n").toPandas())
    languages = sorted(rows["lang"].unique())
    model = PieceModel.uniform(vocabulary(path), languages or [UNDETERMINED])
    if languages:
        counts = rows.pivot(index="word", columns="lang", values="n").fillna(0)[languages]
        counts = counts / counts.sum() * 1e5
        for _ in range(ROUNDS):
            model.learn(counts.index.tolist(), counts.to_numpy())
    return model


def identify(docs: DataFrame, model: PieceModel, held_out: Column | None = None) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every whole text.

    The score is the predicted language's share after averaging over the words. A text
    without letters, or a missing one, is ``und`` with score 0. On a tie the first language
    in alphabetical order wins. Repeated rows are all returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.hashes, model.weights, model.longest))

    def predict(batches):
        own = PieceModel(*shared.value)
        kept = pd.Series(dtype=np.int64)  # rows of ``values`` for words seen before
        values = np.zeros((0, len(own.languages)))
        for batch in in_slices(batches):
            words = [letter_words(text) for text in batch["text"]]
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            codes, distinct = pd.factorize(np.array([w for found in words for w in found], object))
            if len(kept) > 300_000:
                kept, values = kept.iloc[:0], values[:0]
            rows = kept.reindex(distinct, fill_value=-1).to_numpy(copy=True) if len(kept) else np.full(len(distinct), -1)
            new = np.flatnonzero(rows < 0)
            if len(new):
                fresh = [distinct[k] for k in new]
                scored = [own.log_probabilities(fresh[k:k + 5_000]) for k in range(0, len(fresh), 5_000)]
                rows[new] = np.arange(len(values), len(values) + len(new))
                kept = pd.concat([kept, pd.Series(rows[new], index=pd.Index(fresh, dtype=object))])
                values = np.concatenate([values, *scored])
            total = np.zeros((len(words), len(own.languages)))
            filled = np.flatnonzero(sizes)
            if len(filled):
                starts = (np.cumsum(sizes) - sizes)[filled]
                total[filled] = np.add.reduceat(values[rows[codes]], starts, axis=0)
            mean = total / np.maximum(sizes, 1)[:, None]
            share = np.exp(mean - mean.max(axis=1, keepdims=True))
            best = share.argmax(axis=1)
            score = share.max(axis=1) / share.sum(axis=1)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "held_out": batch["held_out"],
                "lang_pred": [own.languages[b] if n else UNDETERMINED for b, n in zip(best, sizes)],
                "score": np.where(sizes > 0, score, 0.0)})

    held_out = F.lit(False) if held_out is None else held_out
    return docs.select("doc_id", held_out.alias("held_out"), "text").mapInPandas(
        predict, "doc_id long, held_out boolean, lang_pred string, score double")

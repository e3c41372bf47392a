"""Toxicity from a weighted finite-state grammar of clauses.

Words are read as symbols: insult, threat, target, negation, reported speech, clause end.
Small transducers each follow one of them through a clause (whether a negation still
reaches this word, whether the words are someone else's, whether a person is addressed),
and their composition names each matched clause: a plain insult, one aimed at somebody, a
threat, a negated or a reported one. The weight of each name is the share of toxic documents
among those with such a clause, so a lone word counts by the clause that it stands in.

The insults are word beginnings learned from labelled documents, besides a short public list.
Some beginnings are telling alone. Others are so only where a text has several words with them,
as with an insult that takes many endings; these are written with a trailing ``+``.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import islice, takewhile

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstar.llm.words import WordTable, ascii_words, hashes, in_slices, mixed, shingle_hashes, word_hash
from adstar.session import stage

#: Labelled documents that the grammar is learned from, toxic ones and others.
TOXIC_DOCUMENTS = 5_000
OTHER_DOCUMENTS = 10_000
THRESHOLD = 0.7

# Common words of each symbol.
INSULTS = ["bastard", "clown", "cretin", "disgusting", "dumb", "fool", "idiot", "idiotic", "imbecile", "jerk", "loser",
           "moron", "moronic", "pathetic", "pig", "scum", "stupid", "trash", "ugly", "vermin", "worthless"]
THREATS = ["beat", "burn", "destroy", "hang", "hurt", "kill", "murder", "shoot", "stab", "strangle"]
TARGETS = ["he", "her", "him", "she", "them", "they", "you", "your", "yourself", "du", "dich", "sie", "tu", "vous", "usted"]
NEGATIONS = ["not", "never", "isn't", "aren't", "wasn't", "don't", "nicht", "kein", "keine", "pas", "jamais", "nunca"]
REPORTS = ["said", "says", "called", "calls", "wrote", "quoted", "claimed", "sagte", "dit", "dijo"]

#: Clause names and the toxic share that each is taken to have before any document is seen.
CLAUSES = {"insult": 0.9, "aimed_insult": 0.95, "threat": 0.9, "negated": 0.5, "reported": 0.5}
#: Documents that the assumed share counts for.
ASSUMED = 2
#: Toxic documents that a word beginning must be in to be learned.
LEAST_DOCUMENTS = 4
#: Word beginnings that may be taken for insults by chance, for each number of documents that they are in.
CHANCE = 0.1

_STEMS = range(4, 9)
_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
_CLAUSE_END = re.compile(r"[.!?;\n]")
_WORD_OR_END = re.compile(rf"{_WORD.pattern}|{_CLAUSE_END.pattern}")
#: Words over which a negation, reported speech and a target reach an insult, and an insult or threat its target.
NEGATION_REACH, REPORT_REACH, TARGET_REACH = 4, 8, 4


def within(symbol: str, words: int) -> Callable[[int, str], int]:
    """A transducer that counts down the words that ``symbol`` still reaches."""
    return lambda state, read: words if read == symbol else 0 if read == "end" else max(0, state - 1)


def compose(*parts: Callable[[int, str], int]) -> Callable[[tuple, str], tuple]:
    """The transducer that runs all of them side by side; its steps are remembered."""
    steps: dict = {}

    def step(states: tuple, read: str) -> tuple:
        if (states, read) not in steps:
            steps[states, read] = tuple(part(state, read) for part, state in zip(parts, states))
        return steps[states, read]
    return step


_STEP = compose(within("negation", NEGATION_REACH), within("report", REPORT_REACH), within("target", TARGET_REACH),
                within("threat", TARGET_REACH), within("insult", TARGET_REACH))


def words_before(text: str, start: int) -> list[str]:
    """The words of the clause before ``start`` that can still reach it."""
    most, chars = max(NEGATION_REACH, REPORT_REACH, TARGET_REACH), 100
    while True:
        begin = max(0, start - chars)
        parts = _CLAUSE_END.split(text[begin:start])
        words = _WORD.findall(parts[-1])
        if not begin or len(parts) > 1 or len(words) > most:  # the first of more words may be cut
            return words[-most:]
        chars *= 4


def words_after(text: str, end: int) -> list[str]:
    """The words of the clause from ``end`` on that a match before them can reach."""
    words = (m.group() for m in islice(_WORD_OR_END.finditer(text, end), TARGET_REACH))
    return list(takewhile(lambda word: not _CLAUSE_END.match(word), words))


def clause_name(symbols: list[str], at: int) -> str | None:
    """What the composed transducer calls the match at position ``at``; None for a threat to nobody."""
    states = (0, 0, 0, 0, 0)
    for read in symbols[:at]:
        states = _STEP(states, read)
    negated, reported, aimed = (state > 0 for state in states[:3])
    states = _STEP(states, symbols[at])
    for read in symbols[at + 1:]:
        if read == "end":
            break
        if read == "target" and (states[3] or states[4]):
            aimed = True
        states = _STEP(states, read)
    if symbols[at] == "threat" and not aimed:
        return None
    if negated or reported:
        return "negated" if negated else "reported"
    return "threat" if symbols[at] == "threat" else "aimed_insult" if aimed else "insult"


@dataclass
class Grammar:
    """``stems`` are beginnings of insults; ``weights`` the toxic share by clause name, and without any clause."""

    stems: list[str] = field(default_factory=list)
    weights: dict[str, float] = field(default_factory=lambda: dict(CLAUSES, none=0.02))

    def __post_init__(self):
        self.symbols = {w: s for s, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS),
                                              ("threat", THREATS), ("insult", INSULTS)) for w in words}
        self.automaton = ahocorasick.Automaton()
        for word in [*INSULTS, *THREATS]:
            self.automaton.add_word(word, (len(word), True))
        for stem in sorted(self.stems, reverse=True):  # "x+" gives way to "x"
            if not self.automaton.exists(stem.rstrip("+")) or "+" not in stem:
                self.automaton.add_word(stem.rstrip("+"), (len(stem.rstrip("+")), "+" if "+" in stem else False))
        self.automaton.make_automaton()

    def clauses(self, text: str) -> Counter:
        """Names of the matched clauses of a whole text, with their numbers."""
        text, found, last = text.lower(), Counter(), -1
        matches, endings = [], defaultdict(set)
        for end, (length, how) in self.automaton.iter(text):
            start, end = end - length + 1, end + 1
            if start and text[start - 1].isalnum() or how is True and text[end:end + 1].isalnum():
                continue
            matches.append((start, end, how))
            if how == "+":
                endings[text[start:end]].add(_WORD.match(text, start).group())
        for start, end, how in matches:
            if start <= last or how == "+" and len(endings[text[start:end]]) < 2:
                continue
            last = start
            left = [self.symbols.get(w, "other") for w in words_before(text, start)]
            own = "threat" if self.symbols.get(text[start:end]) == "threat" else "insult"
            right = [self.symbols.get(w, "other") for w in words_after(text, _WORD.match(text, start).end())]
            if name := clause_name([*left, own, *right], len(left)):
                found[name] += 1
        return found

    def score(self, text: str | None) -> float:
        """0 to 1: the chance that not all of the matched clauses are harmless.

        Clauses of one kind in one text are not independent, so each further one adds less.
        """
        harmless = 1 - self.weights["none"]
        for name, count in self.clauses(text or "").items():
            harmless *= (1 - self.weights[name]) ** (1 + math.log2(count))
        return 1 - harmless


def sampled_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, toxic`` of a bounded sample, the same for the same rows; small enough to broadcast."""
    rows, order = labels.select("doc_id", "toxic"), F.xxhash64("doc_id")
    return (rows.where("toxic = 1").orderBy(order).limit(TOXIC_DOCUMENTS)
            .unionByName(rows.where("toxic <> 1").orderBy(order).limit(OTHER_DOCUMENTS)))


def _origins(batches):
    """Add a minhash of each text, which copies of one text mostly share."""
    table = WordTable(word_hash)
    for batch in in_slices(batches):
        found = [shingle_hashes(hashes(ascii_words(t), table), 3) for t in batch["text"]]
        batch["origin"] = [int(mixed(f).min().view(np.int64)) if len(f) else 0 for f in found]
        yield batch


def _stems(batches):
    """Beginnings of the words of each text, counted by label."""
    for batch in in_slices(batches):
        counts: dict = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = set(_WORD.findall(text.lower()))
            stems = Counter(w[:n] for w in words for n in _STEMS if len(w) >= n)
            counts[int(toxic == 1)].update([*stems, *(stem + "+" for stem, n in stems.items() if n > 1)])
        rows = [(stem, n, 0) for stem, n in counts[1].items()]
        yield pd.DataFrame(rows + [(stem, 0, n) for stem, n in counts[0].items()], columns=["stem", "toxic", "other"])


def learn(labelled: DataFrame) -> Grammar:
    """Learn insults and clause weights from ``text, toxic``.

    A word beginning counts as an insult if it is in more toxic documents of different origin than
    chance would explain, and in next to none of the others. No labels at all leave the assumed
    weights and the public list. ``sampled_labels`` bounds how many documents are read.
    """
    sample = stage(labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select("text", "toxic"), "labelled")
    distinct = sample.mapInPandas(_origins, "text string, toxic int, origin long").dropDuplicates(["origin"])
    totals = {bool(r["toxic"]): r["count"] for r in distinct.groupBy((F.col("toxic") == 1).alias("toxic")).count().collect()}
    toxic, other = totals.get(True, 0), totals.get(False, 0)
    stems: list[str] = []
    if toxic and other:
        share = toxic / (toxic + other)
        seen = stage(distinct.select("text", "toxic").mapInPandas(_stems, "stem string, toxic long, other long")
                     .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")), "stems")
        # stems in as many documents: that many would be in toxic ones alone by chance
        family = F.col("stem").endswith("+")
        alike = seen.groupBy((F.col("toxic") + F.col("other")).alias("total"), family.alias("family")).agg(F.count(F.lit(1)).alias("alike"))
        rows = (seen.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("other") <= F.when(family, 0.1).otherwise(0.02) * F.col("toxic")))
                .join(alike, (F.col("toxic") + F.col("other") == F.col("total")) & (family == F.col("family")))
                .where(F.log("alike") + F.col("toxic") * math.log(share) < math.log(CHANCE)).select("stem").collect())
        for stem in sorted((r["stem"] for r in rows), key=lambda s: (len(s.rstrip("+")), s)):
            if not any(stem.startswith(s.rstrip("+")) for s in stems):
                stems.append(stem)

    def count(batches):
        own = Grammar(stems)
        for batch in in_slices(batches):
            rows = [(name, int(label == 1)) for text, label in zip(batch["text"], batch["toxic"])
                    for name in list(own.clauses(text)) or ["none"]]
            yield pd.DataFrame(rows, columns=["name", "toxic"])

    shares = {r["name"]: r for r in sample.mapInPandas(count, "name string, toxic long").groupBy("name")
              .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("seen")).collect()}
    weights = {name: (ASSUMED * assumed + (shares[name]["toxic"] if name in shares else 0))
               / (ASSUMED + (shares[name]["seen"] if name in shares else 0))
               for name, assumed in {**CLAUSES, "none": 0.02}.items()}
    return Grammar(stems, weights)


def toxicity(text: Column, grammar: Grammar) -> Column:
    """Score of a whole text from 0 to 1; a missing text scores like an empty one."""
    stems, weights = grammar.stems, grammar.weights

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Grammar(stems, weights)
        for texts in batches:
            yield pd.Series([own.score(t) for t in texts], dtype=float)

    return score(text)

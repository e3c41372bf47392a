"""Quality rules as a cascade that stops at the first rejection.

Each rule's cost and selectivity are measured on a sample, and the rules are then run in
order of rejected documents per second, each one only on what is left. A rule computes
what it counts when it first asks for it, so a text that is rejected early is never
searched for repeats, and a rule's cost includes its counting. The order changes the time,
never the verdict: a document is kept if no rule rejects it.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstar.llm.words import WordTable, in_slices, shingle_hashes, word_hash

SYMBOLS = "#*$%&|<>"
#: Documents, on average, on which the rules are measured.
SAMPLE_DOCUMENTS = 2_000


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets a text and its measures and tells whether the text goes."""

    name: str
    rejects: Callable[[str, dict], bool]


def _shouts(text: str, m: dict) -> bool:
    letters = sum(map(str.isalpha, text))
    return letters > 100 and sum(map(str.isupper, text)) > 0.6 * letters


def _one_character(text: str, m: dict) -> bool:
    return re.search(r"(\S)\1{99}", text) is not None


def _long_words(text: str, m: dict) -> bool:
    return m["word_chars"] > 40 * max(1, m["n_words"])


RULES = (
    Rule("too_short", lambda text, m: m["n_words"] < 50),
    Rule("repeats_itself", lambda text, m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("symbols", lambda text, m: m["n_symbols"] > 0.3 * m["n_words"]),
    Rule("same_lines", lambda text, m: m["n_dup_lines"] > 0.5 * max(1, m["n_lines"])),
    Rule("long_words", _long_words),
    Rule("shouts", _shouts),
    Rule("one_character", _one_character),
)
BASE_RULES = ("too_short", "repeats_itself")


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a run of three words found twice or more."""
    if len(words) < 4:
        return 0
    runs = shingle_hashes(words, 3)
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    again = np.zeros(len(runs), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k:k + len(runs)] |= again
    return int(covered.sum())


def _lines(m: Measures) -> list[str]:
    return [line for line in m.text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]


def _repeats(m: Measures) -> int:
    return repeated_words(np.fromiter(map(m.table.__getitem__, m["words"]), np.uint64, m["n_words"]))


class Measures(dict):
    """Counts over a whole text, each computed when it is first asked for; words lie between ASCII white space."""

    compute = {
        "words": lambda m: m.text.encode("utf-8", "surrogatepass").split(),
        "lines": _lines,
        "n_words": lambda m: len(m["words"]),
        "word_chars": lambda m: len(m.text) - m.text.count(" ") - sum(map(m.text.count, "\t\n\x0b\x0c\r")),
        "n_symbols": lambda m: sum(map(m.text.count, SYMBOLS)),
        "n_lines": lambda m: len(m["lines"]),
        "n_dup_lines": lambda m: len(m["lines"]) - len(set(m["lines"])),
        "n_repeat_words": _repeats,
    }

    def __init__(self, text: str, table: WordTable):
        super().__init__()
        self.text, self.table = text, table

    def __missing__(self, name: str):
        self[name] = found = self.compute[name](self)
        return found


def first_rejection(m: Measures, order: list[Rule]) -> str | None:
    """Name of the first rule that rejects the text; the rules after it are not run."""
    return next((rule.name for rule in order if rule.rejects(m.text, m)), None)


def rule_order(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = SAMPLE_DOCUMENTS) -> list[str]:
    """Names of the rules, the most rejections per second first, as measured on about ``sample`` documents.

    The documents are chosen by a hash of their ids and measured where they are read.
    """
    def measure(batches):
        table = WordTable(word_hash)
        for batch in in_slices(batches):
            for rule in rules:
                began = time.perf_counter()
                rejected = sum(rule.rejects(text, Measures(text, table)) for text in batch["text"])
                yield pd.DataFrame({"rule": [rule.name], "rejected": [rejected],
                                    "seconds": [time.perf_counter() - began]})

    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, docs.count()))) < sample
    rows = (docs.where(chosen).select("text").mapInPandas(measure, "rule string, rejected long, seconds double")
            .groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")).collect())
    worth = {r["rule"]: r["rejected"] / max(r["seconds"], 1e-9) for r in rows}
    return sorted((rule.name for rule in rules), key=lambda name: -worth.get(name, 0.0))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = SAMPLE_DOCUMENTS,
                  measured: bool = True, order: list[str] | None = None) -> DataFrame:
    """Verdict on every document, and its measures.

    ``doc_id, kept, rejected_by`` and, if ``measured``, also ``n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed``. These are then computed for rejected documents
    too, so only the verdict alone gains from stopping early. A missing text has no words, so
    it is rejected as too short. Repeated rows are all returned.

    ``rejected_by`` is the first rule that rejects a document in the measured order, which can
    differ between runs; a given ``order`` of rule names makes it the same each time.
    """
    by_name = {rule.name: rule for rule in rules}
    cascade = [by_name[name] for name in order or rule_order(docs, rules, sample)]
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"] if measured else []

    def judge(batches):
        table = WordTable(word_hash)
        for batch in in_slices(batches):
            rows = []
            for text in batch["text"]:
                m = Measures(text, table)
                rejected_by = first_rejection(m, cascade)
                counts = [m[c] for c in columns]
                if measured:
                    counts.append(any(by_name[n].rejects(text, m) for n in BASE_RULES if n in by_name))
                rows.append((*counts, rejected_by is None, rejected_by))
            out = pd.DataFrame(rows, columns=[*columns, *(["base_failed"] if measured else []), "kept", "rejected_by"])
            out.insert(0, "doc_id", batch["doc_id"])
            yield out

    counted = "".join(f"{c} long, " for c in columns) + ("base_failed boolean, " if measured else "")
    return docs.select("doc_id", "text").mapInPandas(judge, f"doc_id long, {counted}kept boolean, rejected_by string")

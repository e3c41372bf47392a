"""Nearest vectors, spelling variants and phrases on small rows made up for the tests, against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from adstar.llm import collocations, neighbours, spellings
from adstar.llm.jobs import document_phrases, nearest_vectors


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# -- nearest vectors

def plain_neighbours(rows, asks, count=10):
    usable = {i: np.array(v, float) for i, v in rows
              if v is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    found = {}
    for query in filter(asks, usable):
        near = sorted((float(np.sqrt(((v - usable[query]) ** 2).sum())), i) for i, v in usable.items() if i != query)
        found[query] = near[:count]
    return found


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 24))
    rows = [(i, (centres[i % 12] * rng.uniform(0.5, 2) + 0.4 * rng.normal(size=24)).tolist()) for i in range(1_500)]
    rows += [(i, rows[7][1]) for i in range(1_500, 1_900)]  # one vector with 400 copies
    bad = [None, [0.0] * 24, [None] + [1.0] * 23, [float("nan")] + [1.0] * 23, [float("inf")] + [1.0] * 23]
    return rows + [(2_000 + 10 * i, v) for i, v in enumerate(bad)]


def test_neighbours_reach_the_promised_recall(spark, vectors):
    docs = spark.createDataFrame([(i, v, 1, 1) for i, v in vectors + vectors[:20]],
                                 "vec_id long, embedding array<double>, cell int, ids int").repartition(5)
    found = {}
    for row in neighbours.nearest_neighbours(docs, F.col("vec_id") % 10 == 0).collect():
        found.setdefault(row["query_id"], []).append((row["rank"], row["score"], row["vec_id"]))
    want, hits, distances = plain_neighbours(vectors, lambda i: i % 10 == 0), 0, dict(vectors)
    assert set(found) == set(want)
    for query, rows in found.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, 11)) and [r[1:] for r in rows] == sorted(r[1:] for r in rows)
        assert all(s == pytest.approx(np.linalg.norm(np.subtract(distances[i], distances[query])), abs=1e-12) for _, s, i in rows)
        hits += len({i for _, _, i in rows} & {i for _, i in want[query]})
    assert hits >= 0.9 * 10 * len(want)
    assert [i for _, _, i in found[1_500]] == [7, *range(1_501, 1_510)]  # equal vectors by id


def test_few_vectors_are_all_found(spark):
    rows = [(i, [float(i + 1), 1.0, 0.0]) for i in range(5)] + [(9, [1.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0)
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found.orderBy("rank").collect()] == [(i, i, float(i)) for i in range(1, 5)]
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(empty, F.col("vec_id") == 0).count() == 0


def test_hadamard_keeps_lengths():
    rows = np.random.default_rng(1).normal(size=(5, 16))
    turned = neighbours.hadamard(rows)
    assert np.allclose(np.linalg.norm(turned, axis=1), np.linalg.norm(rows, axis=1)) and np.allclose(neighbours.hadamard(turned), rows)


# -- spelling variants

def plain_variants(texts, shortest, least, ratio):
    counts = {}
    for text in texts:
        for word in re.findall("[a-zÀ-ÿ]+", fold(text)):
            counts[word] = counts.get(word, 0) + 1
    counts = {w: n for w, n in counts.items() if n >= least and len(w) >= shortest}
    near, patterns = {w: set() for w in counts}, {}
    for word in counts:
        for k in range(len(word)):
            patterns.setdefault((word[:k], word[k + 1:]), set()).add(word)
    for word in counts:
        for k in range(len(word)):
            near[word] |= patterns[word[:k], word[k + 1:]] - {word}
            shorter = word[:k] + word[k + 1:]
            if shorter in counts:
                near[word].add(shorter)
                near[shorter].add(word)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= ratio * counts[word]:
            form[word] = best
    rows = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return sorted(rows, key=str)


def misspelt_texts():
    rng = random.Random(1)
    base = ["".join(rng.choice("abcé") for _ in range(rng.randrange(5, 12))) for _ in range(60)]

    def word():
        found = rng.choice(base[:rng.choice([3, 60])])
        for _ in range(rng.choice([0, 0, 0, 0, 1, 1, 2])):
            k = rng.randrange(len(found))
            found = found[:k] + rng.choice(["", "a", "x", "ab", found[k] * 2]) + found[k + 1:]
        return found

    texts = [" ".join(word() for _ in range(rng.randrange(0, 300))).replace("a", "A", 3) + rng.choice(["", " 東京12", "\n"]) for _ in range(150)]
    return [*texts, None, "", *["a" * 20_000 + " " + "a" * 20_001] * 2]


@pytest.mark.parametrize("frequent, shortest, least, ratio", [(100, 7, 2, 10), (1, 7, 1, 3), (10, 9, 1, 2)])
def test_variants_equal_brute_force(spark, monkeypatch, frequent, shortest, least, ratio):
    monkeypatch.setattr(spellings, "FREQUENT", frequent)
    texts = misspelt_texts()
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(4)
    found = spellings.spelling_variants(docs, shortest, least, ratio).collect()
    assert sorted(map(tuple, found), key=str) == plain_variants(texts, shortest, least, ratio)


def test_variants_of_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("a b 12",)], "text string")
    assert spellings.spelling_variants(docs).count() == spellings.spelling_variants(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spellings.spelling_variants(docs, shortest=4)


# -- phrases

def plain_collocations(rows, least, longest, top):
    counts, totals = {}, {}
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", fold(text)):
            words = tuple(re.findall("[^ \t]+", piece))
            totals[lang or "und"] = totals.get(lang or "und", 0) + len(words)
            for size in range(1, longest + 1):
                for k in range(len(words) - size + 1):
                    key = lang or "und", words[k:k + size]
                    counts[key] = counts.get(key, 0) + 1
    frequent = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    inside = {(lang, words[i:j]) for (lang, words), a in frequent.items() for i in range(len(words))
              for j in range(i + 1, len(words) + 1) if j - i < len(words) and counts[lang, words[i:j]] <= a}
    scored = {}
    for (lang, words), a in frequent.items():
        if (lang, words) not in inside:
            score, cut = min((1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words)))
            scored.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, words[:cut]], counts[lang, words[cut:]]))
    return sorted((lang, k, phrase.decode(), -a, left, right, totals[lang], -score) for lang, found in scored.items()
                  for k, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1))


@pytest.mark.parametrize("least, longest, top", [(5, 5, 40), (20, 5, 2000), (3, 4, 30), (2, 2, 10)])
def test_phrases_equal_brute_force(spark, monkeypatch, least, longest, top):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", 3_000)
    rng = random.Random(1)
    parts = ["a", "B", "c d e", "É", "x.", "y,", "f g h i", "z\n", "\t"]
    rows = [(rng.choice(["en", None, "de", "und"]), " ".join(rng.choices(parts, k=rng.randrange(0, 200)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("en", "so " * 30_000), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, prefix string").repartition(5)
    assert sorted(map(tuple, collocations.collocations(docs, least, longest, top).collect())) == plain_collocations(rows, least, longest, top)
    assert collocations.collocations(docs.limit(0), least, longest, top).count() == 0


def test_jobs_over_stored_tables(spark, sf001):
    phrases = document_phrases(spark, sf001)
    assert phrases.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, phrases.collect())) == plain_collocations(texts, 100, 5, 2000)
    assert nearest_vectors(spark, sf001).where("query_id % 100 <> 0 OR query_id = vec_id").count() == 0

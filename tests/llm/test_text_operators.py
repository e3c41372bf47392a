"""Each text operator on small rows made up for the tests, against plain versions of its rules.

The rows hold missing, empty and very long texts, repeated rows, a missing id, and an extra
column whose name an operator uses itself.
"""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from adstar.llm import (decontaminate, language, neardup, quality, sentencepieces, sharding, suffixes, token_files,
                        toxicity)

SCHEMA = "doc_id long, text string, key string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdegilmnorstu") for _ in range(rng.randrange(2, 8))) for _ in range(words))


BASE = prose(1, 120)
TEXTS = {
    1: BASE, 2: BASE, 3: BASE.replace(" ", "  ", 3) + " end", 4: prose(2, 80), 5: None, 6: "", 7: " \n\t", 8: "two words",
    9: "two words", 10: prose(3, 30) + " " + " ".join(BASE.split()[20:90]) + " " + prose(4, 30), 11: prose(5, 30_000),
    12: "ÉÀ ß 東京 🎉 <s> <|endoftext|>\r\n  x\x00y", 13: "#|# " * 60, 14: prose(6, 60) + "\n" + prose(6, 60),
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in TEXTS.items()] + [(4, TEXTS[4], "x"), (None, prose(7, 60), None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, size=3):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_equal_brute_force(docs, none):
    rows = neardup.near_duplicates(docs, 3, 85).collect()
    assert len(rows) == docs.count()
    sets = {i: shingles(t) for i, t in TEXTS.items()}
    for row in rows:
        if row["doc_id"] is None:
            assert row["component_id"] is None and row["kept"]
            continue
        own = sets[row["doc_id"]]
        near = [i for i, s in sets.items() if own and s and 100 * len(own & s) >= 85 * len(own | s)]
        assert row["n_shingles"] == len(own)
        assert row["component_id"] == min(near, default=row["doc_id"])
        assert row["kept"] == (row["component_id"] == row["doc_id"])
    assert neardup.near_duplicates(none).count() == 0


def test_large_groups_equal_brute_force(spark, monkeypatch):
    """Made-up chains of edits: far ends are no copies of the head, but linked through others."""
    monkeypatch.setattr(neardup, "BLOCK_DOCUMENTS", 4)
    rng, texts = random.Random(5), {}
    for start in (0, 100):
        words = prose(70 + start, 60).split()
        for k in range(40):
            if k % 3 == 0:
                words[rng.randrange(60)] = prose(1000 + start + k, 1)
            texts[start + k] = " ".join(words + prose(2000 + start + k, 1).split())
    found = neardup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3, 80).collect()
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    assert {r["doc_id"]: r["component_id"] for r in found} == root


def test_links_of_a_block_equal_brute_force():
    rng = np.random.default_rng(5)
    base = rng.integers(1, 2 ** 60, 100).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(100) > 0.1], rng.integers(1, 2 ** 60, 6).astype(np.uint64)]))
            for _ in range(60)]
    shared = neardup.shared_counts(sets)
    assert all(shared[i, j] == len(np.intersect1d(sets[i], sets[j])) for i in range(60) for j in range(60) if i != j)


def test_chains_of_links_have_one_component(spark):
    from adstar.llm.components import components
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert {r["node"]: r["root"] for r in components(links).collect()} == {**{k: 0 for k in range(1, 41)}, 101: 100}


def test_pieces_equal_the_library(docs, none):
    path = sentencepieces.model_path()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in sentencepieces.encode_texts(docs.where("doc_id IS NOT NULL"), path).collect():
        ids = library.encode(TEXTS[row["doc_id"]] or "")
        assert (row["ids_text"], row["n_tokens"], row["decoded"]) == (",".join(map(str, ids)), len(ids), library.decode(ids))
    assert sentencepieces.encode_documents(none, path).count() == 0
    rng, codec = random.Random(2), sentencepieces.codec(path)
    for _ in range(2_000):
        text = "".join(rng.choice("thein g\n▁é0.東") for _ in range(rng.randrange(1, 40)))
        assert codec.encode(text) == library.encode(text)
        assert codec.decode(codec.encode(text)) == library.decode(library.encode(text))


def test_token_files_hold_what_was_encoded(docs, none):
    path = token_files.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    rows = sorted(token_files.token_files(docs, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 4, *range(5, 15)]
    start = 0
    for row in rows:
        text = prose(7, 60) if row["doc_id"] is None else TEXTS[row["doc_id"]]
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.token_files(none, path).count() == 0


def test_any_token_of_a_block_can_be_read():
    ids = np.random.default_rng(1).choice([3, 255, 256, 70_000, 2 ** 31], 5_000).astype(np.uint32)
    levels = token_files.levels_of(ids)
    for start, end in [(0, 5_000), (511, 513), (512, 512), (4_999, 5_000), (1_000, 3_007)]:
        assert (token_files.ids_between(levels, start, end) == ids[start:end]).all()


def test_shards_move_rows_only_into_a_new_one(spark, docs, none):
    rows = sharding.shard_documents(docs).collect()
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    many = spark.range(20_000).selectExpr("id AS doc_id", "'x' AS text")
    counts = {}
    for row in sharding.shard_documents(many).collect():
        assert row["grown_shard"] in (row["shard"], 8)
        counts[row["shard"]] = counts.get(row["shard"], 0) + 1
    assert len(counts) == 8 and max(counts.values()) < 1.1 * min(counts.values())
    assert sharding.shard_documents(none).count() == 0


def test_quality_measures_and_verdicts(docs, none):
    rows = {r["doc_id"]: r for r in quality.judge_quality(docs).collect()}
    assert rows[1]["kept"] and rows[11]["kept"] and not rows[5]["kept"] and not rows[8]["kept"]
    assert rows[13]["n_symbols"] == 180 and rows[13]["n_repeat_words"] == 60 and rows[13]["base_failed"]
    assert rows[14]["n_dup_lines"] == 1 and rows[14]["n_repeat_words"] == 120
    assert rows[7]["word_chars"] == 0 and rows[8]["word_chars"] == 8
    assert quality.judge_quality(none).count() == 0


def plain_measures(text):
    words, lines = (text or "").encode().split(), (text or "").split("\n")
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in lines if line.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""),
            sum(line in lines[:k] for k, line in enumerate(lines)), len(again))


def test_quality_measures_equal_brute_force(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices(["a", "b", "é", "#", " ", " ", "\n", "\t", "\u00a0", "|"], k=rng.randrange(120))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    for row in quality.judge_quality(rows).collect():
        n_words, *_, again = expected = plain_measures([*texts, None][row["doc_id"]])
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected
        assert row["base_failed"] == (n_words < 50 or 100 * again > 50 * n_words)
        assert not (row["base_failed"] and row["kept"])


def test_rejected_texts_are_not_counted_further(docs):
    order = [rule.name for rule in quality.RULES]
    m = quality.Measures("only four words here", quality.WordTable(quality.word_hash))
    assert quality.first_rejection(m, list(quality.RULES)) == "too_short"
    assert set(m) == {"words", "n_words"}
    verdicts = {r["doc_id"]: (r["kept"], r["rejected_by"]) for r in quality.judge_quality(docs, measured=False, order=order).collect()}
    assert verdicts == {r["doc_id"]: (r["kept"], r["rejected_by"]) for r in quality.judge_quality(docs, order=order).collect()}
    assert verdicts[8] == (False, "too_short") and verdicts[1] == (True, None)


def test_languages_are_told_apart(spark, none):
    languages = {"aa": ["kato", "mika", "tomika", "kami"], "bb": ["schwer", "bracht", "scherb", "wracht"]}
    rows = [(i, " ".join(random.Random(i).choices(languages[lang], k=20)), lang) for i in range(40) for lang in [["aa", "bb"][i % 2]]]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(labelled, sentencepieces.model_path())
    seen = spark.createDataFrame([(1, "mikato kamika"), (2, "brachtscher"), (3, None), (4, "12 % \u00bd \u2460 x\u00b2"[:8]), (5, "")], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(seen, model).collect()}
    assert found == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und"}
    assert language.identify(none, model).count() == 0


def test_forward_sums_over_all_segmentations():
    model = language.PieceModel.uniform(["a", "ab", "b", "ba"], ["x"])
    order = np.argsort(model.hashes)
    model.weights[order] = 0.25
    # aba: a|b|a, ab|a, a|ba
    assert np.exp(model.log_probabilities(["aba"]))[0, 0] == pytest.approx(0.25 ** 3 + 2 * 0.25 ** 2)


def test_long_words_are_summed_whole():
    model = language.PieceModel.uniform(["a", "ab", "b", "ba", "bab"], ["x", "y"])
    model.weights[:-1] = np.random.default_rng(3).random((5, 2)) / 2
    word = "".join(random.Random(4).choices("ab", k=75)) + "c"
    by_end, lengths = model.matches([word])
    whole = np.log(model.forward(by_end, 1)[0, lengths[0]])
    assert model.log_probabilities(["ab", word])[1] == pytest.approx(whole)
    assert np.isfinite(model.log_probabilities(["abc" * 5_000])).all()


def test_reordered_benchmark_items_are_found(spark, docs, none):
    words = prose(20, 40).split()
    item, turned = " ".join(words), " ".join(words[20:] + ["and", "then"] + words[:20]).upper()
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, prose(21, 40))], "item_id long, text string")
    held = spark.createDataFrame([(1, prose(22, 50) + " " + turned + ". " + prose(23, 50)), (2, " ".join(words[:12])), (3, None)],
                                 "doc_id long, text string")
    assert [(r["doc_id"], r["item_id"], r["coverage"]) for r in decontaminate.contaminated(held, benchmark).collect()] == [(1, 1, 1.0)]
    assert decontaminate.contaminated(docs, benchmark).count() == 0
    assert decontaminate.contaminated(held, benchmark.limit(0)).count() == 0


def test_benchmark_in_many_blocks(spark, docs):
    items = [(k, prose(30 + k, 25)) for k in range(6)] + [(6, "Blue, if wet!"), (7, ""), (8, "?")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(k, prose(60 + k, 20) + " " + text) for k, text in items[:6]] + [(6, "so\nblue if  wet\nthen"), (7, "is it blue if wet"), (8, None)]
    held = spark.createDataFrame(rows, "doc_id long, text string")
    for most_chars in (1, 300, decontaminate.BLOCK_CHARS):
        found = decontaminate.contaminated(held, benchmark, most_chars=most_chars).select("doc_id", "item_id").collect()
        assert sorted(map(tuple, found)) == [(k, k) for k in range(7)]
        kept = decontaminate.without_items(held, benchmark, most_chars=most_chars)
        assert kept.columns == held.columns and {r["doc_id"] for r in kept.collect()} == {7, 8}
    assert decontaminate.without_items(docs, benchmark).count() == docs.count()


def test_tiles_are_the_longest_first():
    a, b = np.arange(1, 21, dtype=np.uint64), np.concatenate([np.arange(11, 21), [99], np.arange(1, 9)]).astype(np.uint64)
    assert decontaminate.tiles(a, b) == [(10, 0, 10), (0, 11, 8)]


def covered_words(passages):
    covered = {}
    for row in passages.collect():
        covered.setdefault(row["doc_id"], set()).update(range(row["start_word"], row["end_word"]))
    return covered


def repeated_words(texts):
    """Words of each text that lie in a window of 50 which another text has too."""
    windows, found = {}, {}
    for i, text in texts.items():
        words = (text or "").split()
        for k in range(len(words) - 49):
            windows.setdefault(tuple(words[k:k + 50]), set()).add((i, k))
    for places in windows.values():
        if len({i for i, _ in places}) > 1:
            for i, k in places:
                found.setdefault(i, set()).update(range(k, k + 50))
    return found


def test_shared_passages_equal_brute_force(docs, none):
    assert covered_words(suffixes.shared_passages(docs)) == repeated_words(TEXTS)
    assert suffixes.shared_passages(none).count() == 0


def test_passages_are_reported_whole(spark):
    # documents 1 and 3 are the same; document 2 has all but their middle, so matches of 1 and 3 begin there
    words = prose(40, 3_000).split()
    other = words[:1_400] + prose(41, 200).split() + words[1_600:]
    texts = {1: " ".join(words), 2: " ".join(other), 3: " ".join(words)}
    rows = suffixes.shared_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    found = {(r["doc_id"], r["start_word"], r["end_word"], r["other_id"], r["other_start"]) for r in rows}
    assert len(found) == len(rows) and (1, 0, 3_000, 3, 0) in found and (3, 0, 3_000, 1, 0) in found
    assert found <= {(a, *span, b, span[0]) for a in texts for b in texts for span in
                     ([(0, 3_000)] if {a, b} == {1, 3} else [(0, 1_400), (1_600, 3_000)])}


@pytest.mark.parametrize("batch", ["10000", "7"])
def test_passages_around_a_common_phrase_are_all_found(spark, batch):
    # pairs of documents share some words before or behind a phrase that all documents have
    phrase, texts = prose(30, 40), {}
    for i in range(120):
        near = prose(1_000 + i // 2, 20)
        parts = [near, phrase] if i % 4 < 2 else [phrase, near]
        texts[i] = " ".join([prose(2_000 + i, 30), *parts, prose(3_000 + i, 30)])
    texts[3] += " " + texts[3]
    texts[200] = "so " * 300
    texts[201] = "and " + "so " * 200
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, batch)
    try:
        found = covered_words(suffixes.shared_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    finally:
        spark.conf.set(size, before)
    assert found == repeated_words(texts)


def test_clauses_are_named_by_what_surrounds_the_insult():
    grammar = toxicity.Grammar()
    # made-up insults
    assert dict(grammar.clauses("You are an idiot. What trash!")) == {"aimed_insult": 1, "insult": 1}
    assert dict(grammar.clauses("He is not an idiot; I will kill you")) == {"negated": 1, "threat": 1}
    assert dict(grammar.clauses("Frost can kill roses, and idiotically so")) == {}
    assert grammar.score(None) == grammar.score("") < 0.1 and grammar.score("you stupid loser") > 0.9


def test_clauses_are_read_to_their_ends():
    # made-up insults
    grammar = toxicity.Grammar(["teac"])
    assert dict(grammar.clauses("a teacher came")) == {"insult": 1}
    long = "extraordinarily-" * 12
    assert dict(grammar.clauses(f"not {long[:-1]}\t{' ' * 300}idiot")) == {"insult": 1}
    assert dict(grammar.clauses(f"not {' ' * 300}idiot")) == {"negated": 1}
    assert dict(grammar.clauses(f"idiot {'x' * 80} you")) == {"aimed_insult": 1}
    assert dict(grammar.clauses("idiot in a country so youthful")) == {"insult": 1}


def test_toxicity_of_odd_rows(spark, docs, none):
    grammar = toxicity.Grammar()
    score = toxicity.toxicity(toxicity.F.col("text"), grammar)
    found = docs.withColumn("score", score).collect()
    assert len(found) == docs.count() and all(r["score"] == grammar.score(r["text"]) and 0 <= r["score"] <= 1 for r in found)
    assert none.withColumn("score", score).count() == 0


def test_insults_are_learned_from_labels(spark):
    # made-up insult "zorg" with endings that vary
    rows = [(prose(i, 40) + (f" zorgi{'abcdef'[i % 6]}" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(200)]
    grammar = toxicity.learn(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    assert grammar.score("lorem zorgix ipsum") > 0.7 > grammar.score("lorem ipsum")
    assert toxicity.learn(spark.createDataFrame([], "text string, toxic int")).stems == []

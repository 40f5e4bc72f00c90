"""Classifiers on held-out rows; counts of the quality rules against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from boxflow.llm.quality import fit_quality, text_statistics
from boxflow.llm.rules import quality_rules
from boxflow.llm.toxicity import fit_toxicity, score_toxicity
from boxflow.session import shared_folder

WORDS = ["harbour", "crane", "vessel", "quay", "cargo", "berth", "pilot", "anchor", "ledger", "signal", "north", "morning", "the", "of", "and", "to"]


def corpus(spark, spoil, n: int = 240):
    random.seed(8)
    rows = []
    for i in range(n):
        words = random.choices(WORDS, k=random.randint(30, 90))
        rows.append((i, " ".join(spoil(words) if i % 3 == 0 else words), int(i % 3 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, bad int")
    return frame, frame.select("doc_id", "bad", (1 - F.col("bad")).alias("good"))


def test_toxicity_on_held_out_rows(spark, texts):
    docs, labels = corpus(spark, lambda w: [*w, "wretched", *w[:5]])
    model = fit_toxicity(docs, labels.where("doc_id % 4 <> 0"), label_col="bad")
    scores = {r.id: r.score for r in score_toxicity(docs.where("doc_id % 4 = 0"), model).collect()}
    assert all((score >= 0.5) == (i % 3 == 0) for i, score in scores.items())
    odd = score_toxicity(texts(spark, [None, "", "x"]), model).collect()
    assert len(odd) == 3 and all(0 <= r.score <= 1 for r in odd)


def test_quality_on_held_out_rows(spark, texts):
    docs, labels = corpus(spark, lambda w: [x + "$$" for x in w])
    statistics = text_statistics(docs)
    model = fit_quality(statistics, labels.where("doc_id % 4 <> 0"), label_col="good")
    assert model.weights
    scores = {r.id: r.score for r in statistics.where("id % 4 = 0").select("id", model.score().alias("score")).collect()}
    assert all((score >= 0.5) == (i % 3 != 0) for i, score in scores.items())
    assert text_statistics(texts(spark, [None, "", " "])).select(model.score().alias("score")).where("score between 0 and 1").count() == 3


def test_rare_insults_count_without_a_weight_of_their_own(spark):
    random.seed(13)
    insults = ["".join(random.choices("bdfgklmnprtvz", k=8)) for _ in range(40)]  # made-up words
    prose = [" ".join(random.choices(WORDS, k=40)) for _ in range(800)]
    rows = [(i, f"{t} {insults[i % 40]}" if i < 320 else t, int(i < 320)) for i, t in enumerate(prose)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs, own_weights=5)
    new = [(i + 40 * clean, prose[i + 700] + f" {insults[i]}" * (not clean)) for i in range(40) for clean in (False, True)]
    scores = {r.id: r.score for r in score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert all(scores[i] > scores[i + 40] for i in range(40))


def test_labels_of_one_class_or_none(spark):
    docs, labels = corpus(spark, list, 9)
    one = labels.where("bad = 0")
    assert score_toxicity(docs, fit_toxicity(docs, one, label_col="bad")).where("score < 0.01").count() == 9
    assert score_toxicity(docs, fit_toxicity(docs, one.limit(0), label_col="bad")).where("score < 0.01").count() == 9
    statistics = text_statistics(docs)
    assert statistics.where(fit_quality(statistics, one, label_col="good").score() > 0.9).count() == 9
    assert statistics.where(fit_quality(statistics, one.limit(0), label_col="good").score() > 0.9).count() == 9


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_rule_counts(spark, texts):
    random.seed(9)
    rows = [None, "", " \n ", "a a a a", "a b c a b c\n\na b c\n \na b c é # 😀", *("".join(random.choices(["a ", "b ", "\n", "\t", "é$", "|"], k=random.randint(1, 300))) for _ in range(60))]
    found = quality_rules(texts(spark, rows)).collect()
    assert {r.id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found} == dict(enumerate(map(plain_counts, rows)))
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in found)


def test_rules_tell_junk_from_prose(spark):
    random.seed(10)
    prose = [" ".join(random.choices(WORDS, weights=[1] * 12 + [5] * 4, k=120)) for _ in range(50)]
    junk = [" ".join(w.upper() + "!!" for w in random.choices(WORDS, k=120)) for _ in range(3)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(prose + junk)], "doc_id long, text string, lang string")
    assert {r.id for r in quality_rules(docs).where("not kept and not base_failed").collect()} == {50, 51, 52}


def test_one_large_source_does_not_set_what_is_usual(spark):
    random.seed(11)
    prose = [(" ".join(random.choices(WORDS, weights=[1] * 12 + [5] * 4, k=120)), f"site{i % 5}") for i in range(50)]
    junk = [(" ".join(w[:2] + "#$%&" for w in random.choices(WORDS, k=600)), "junk") for _ in range(50)]
    docs = spark.createDataFrame([(i, t, "en", s) for i, (t, s) in enumerate(prose + junk)], "doc_id long, text string, lang string, source string")
    judged = quality_rules(docs, max_repeated_percent=100).collect()
    assert {r.id for r in judged if r.kept} == set(range(50))


def test_learning_toxicity_stores_no_more_than_the_texts(spark):
    # Made-up texts of random letters, so that nearly every n-gram is a new one.
    letters = np.random.default_rng(5).choice(list("abcdefghijklmnopqrstuvwxyz "), (200, 4000))
    texts = ["".join(row) for row in letters]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(texts))], "doc_id long, toxic int")

    def stored() -> int:
        return sum(f.stat().st_size for f in Path(shared_folder(spark)).rglob("*") if f.is_file())

    before = stored()
    fit_toxicity(docs, labels, steps=1)
    assert stored() - before < 2 * sum(map(len, texts))

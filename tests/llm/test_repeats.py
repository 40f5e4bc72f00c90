"""Repeated passages against a count of all substrings; runs against plain sorting."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

from boxflow.llm.repeats import _Suffixes, anchors, remove_repeats
from boxflow.llm.runs import common_prefix, front_code, front_decode, merge_runs

LENGTH = 200


def unrepeated(texts: list[str | None]) -> dict[int, tuple[int, str]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = {}
    for n, d in enumerate(data):
        gone = {i + k for i in range(len(d) - LENGTH + 1) if seen[d[i : i + LENGTH]] > 1 for k in range(LENGTH)}
        kept = bytes(b for i, b in enumerate(d) if i not in gone)
        out[n] = len(gone), sha256(kept).hexdigest()
    return out


def test_merged_runs_are_sorted_with_their_common_prefixes():
    random.seed(1)
    for _ in range(200):
        runs = [sorted(bytes(random.choices(b"ab", k=random.randint(0, 7))) for _ in range(random.randint(0, 6))) for _ in range(random.randint(0, 6))]
        assert all(front_decode(*front_code(r)) == r for r in runs)
        merged = list(merge_runs([(front_code(r)[0], r) for r in runs]))
        strings = [runs[run][at] for run, at, _ in merged]
        assert strings == sorted(s for r in runs for s in r)
        assert [n for _, _, n in merged][1:] == list(map(common_prefix, strings, strings[1:]))


def test_removes_what_occurs_twice(spark, texts):
    random.seed(2)
    word = lambda: "".join(random.choices("abcdefghé", k=random.randint(2, 9)))
    passages = [" ".join(word() for _ in range(60)) for _ in range(5)]
    rows = [None, "", "short", "ab" * 300, "z" * 500, passages[0], passages[0], passages[1][:199], passages[1][:199]]
    rows += ["".join(random.choice([p, p[50:], p[:230], word()]) for p in random.choices(passages, k=4)) for _ in range(12)]
    found = remove_repeats(texts(spark, rows), part_bytes=2_000).collect()
    assert {r.id: (sum(s.end - s.start for s in r.spans), r.kept_sha256) for r in found} == unrepeated(rows)
    assert all(sha256(r.kept).hexdigest() == r.kept_sha256 for r in found)


def test_a_long_stretch_of_few_characters_is_one_range():
    for text in (b"0" * 50_000, b"-=" * 25_000):
        suffixes = _Suffixes()
        for place, first, last in anchors(text, LENGTH):
            suffixes.add(1, text, place, first, last, LENGTH)
        assert suffixes.size < 2_000 and len(suffixes.stretches) == 1


def test_runs_are_closed_within_a_document(spark, texts, monkeypatch):
    monkeypatch.setattr("boxflow.llm.repeats.RUN_BYTES", 1_000)
    random.seed(3)
    passage = "".join(random.choices("abcdef ", k=900))
    rows = [" " * 3000 + passage + "0" * 700, "x" * 150 + passage + "-=" * 400 + passage[100:500], "0" * 199]
    found = remove_repeats(texts(spark, rows)).collect()
    assert {r.id: (sum(s.end - s.start for s in r.spans), r.kept_sha256) for r in found} == unrepeated(rows)


def test_a_common_passage_is_not_merged_by_one_task(spark, texts, monkeypatch):
    random.seed(4)
    some = lambda n: "".join(random.choices("abcdefgh ", k=n))
    boilerplate = some(400)
    rows = [some(random.randint(0, 90)) + boilerplate[i % 3 :] + some(random.randint(0, 90)) for i in range(60)] + [some(300)]
    docs = texts(spark, rows)
    # Known from the sample as common, and found so only while merging.
    for sampled in (True, False):
        if not sampled:
            monkeypatch.setattr("boxflow.llm.repeats._splitters", lambda *_: ([], frozenset()))
        found = remove_repeats(docs, part_suffixes=20).collect()
        assert {r.id: (sum(s.end - s.start for s in r.spans), r.kept_sha256) for r in found} == unrepeated(rows)


def test_empty_table(spark, texts):
    assert remove_repeats(texts(spark, []).limit(0)).count() == 0

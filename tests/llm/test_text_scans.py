"""Secrets, licences, tokens and benchmark passages on texts made for the tests."""

from __future__ import annotations

import base64
import json
import random
import struct
from collections import Counter
from itertools import combinations

from tokenizers import Tokenizer

from boxflow.llm.bpe import WordBpe, default_tokenizer, encode_texts
from boxflow.llm.decontaminate import find_benchmark_passages, remove_benchmark_passages
from boxflow.llm.licences import NOTICES, Templates, find_notices, known_licences, scan_licences
from boxflow.llm.secret_scan import find_secrets, redact_secrets, scan_secrets


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


# A key and a token of the right shape, made up for the tests.
KEY = base64.b64encode(der(0x30, der(2, b"\0"), *(der(2, bytes([i]) * 40) for i in range(1, 9)))).decode()
TOKEN = ".".join(base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=") for x in ({"alg": "none"}, {"sub": 1})) + ".c2ln"


def kinds(text: str | None) -> list[tuple[str, str]]:
    return [(s.kind, text[s.start : s.end]) for s in find_secrets(text)]


def test_patterns():
    # Made-up credentials.
    assert kinds("é My PassWord = 'hunter22' and token:abc") == [("assign", "PassWord = 'hunter22")]
    assert kinds("xAKIA" + "A1" * 8 + " AKIA12") == [("access", "AKIA" + "A1" * 8)]
    assert kinds("0" * 23 + " " + "ab" * 12 + "G") == [("hex", "ab" * 12)]
    assert find_secrets(None) == find_secrets("") == []


def test_structure_is_confirmed():
    assert kinds(f"key\n{KEY}\nend")[0][0] == "private_key"
    assert kinds("key " + KEY.replace("A", "B"))[:1] == []
    assert kinds(f"see {TOKEN} here") == [("signed_token", TOKEN)]
    for name in ("sessionid.", "host.name.", "www.some-long-name.example."):
        assert kinds(f"see {name}{TOKEN} here") == [("signed_token", TOKEN)]
    assert kinds("www.example-site.org.something") == []
    as_hex = base64.b64decode(KEY).hex()
    assert [k for k, _ in kinds(as_hex)] == ["hex", "private_key"]


def test_private_keys_as_they_are_stored():
    # Keys of the right shape, made up for the test, with and without padding.
    for extra in range(3):
        data = der(0x30, der(2, b"\0"), *(der(2, bytes([i]) * 40) for i in range(1, 8)), der(2, b"\1" * (40 + extra)))
        key = base64.b64encode(data).decode()
        lines = [key[i : i + 64] for i in range(0, len(key), 64)]
        for gap in ("\n", "\r\n", "\n    ", "\\n"):
            body = gap.join(lines)
            for text in (f"key:{gap}{body}{gap}then more", f"-----BEGIN RSA PRIVATE KEY-----{gap}{body}{gap}-----END RSA PRIVATE KEY-----"):
                assert [found for kind, found in kinds(text) if kind == "private_key"] == [body]
        assert ("private_key", data.hex().upper()) in kinds(f"{data.hex().upper()} end")
    part = lambda x: len(x).to_bytes(4, "big") + x
    openssh = b"openssh-key-v1\0" + part(b"none") * 2 + part(b"") + b"\0\0\0\1" + part(b"p" * 51) + part(b"s" * 136)
    key = base64.b64encode(openssh).decode()
    assert kinds(f"{key}\nend") == [("private_key", key)]


def test_redaction_keeps_other_columns(spark, texts):
    rows = texts(spark, [None, "", "clean", "secret=abcdefgh."])  # made-up credential
    assert [tuple(r) for r in redact_secrets(rows).orderBy("doc_id").collect()] == [
        (0, None, None, 0, "x"), (1, "", None, 1, "x"), (2, "clean", None, 2, "x"), (3, "[secret]", None, 3, "x"),
    ]
    assert [len(r.spans) for r in scan_secrets(rows).orderBy("id").collect()] == [0, 0, 0, 1]


def test_licences(spark, texts):
    rows = [None, "", "Some text.\nReleased under the MIT Licence!\nMore text.", "Licensed under CC BY-NC\n\n4.0.", "the license of the apache", "word " * 5000]
    found = {r.id: [(n.licence, n.first, n.last) for n in r.notices] for r in scan_licences(texts(spark, rows)).collect()}
    assert found == {0: [], 1: [], 2: [("MIT", 1, 1)], 3: [("CC-BY-NC-4.0", 0, 2)], 4: [], 5: []}


def test_licence_texts_are_found_whole_inside_longer_files():
    known = known_licences()
    templates = Templates(known)
    for name, texts in known.items():
        for text in texts:
            lines = text.strip("\n").count("\n")
            found = find_notices(f"int main;\n/* {text} */\nreturn 0;\n\nAll rights reserved", templates)
            assert [n.licence for n in found] == [name, "all-rights-reserved"] and found[0].dice > 0.99
            assert found[0].last - found[0].first >= lines - 2
    mit = known["MIT"][-1].replace("AUTHORS OR COPYRIGHT HOLDERS", "PORT OF MAKASSAR")
    assert [n.licence for n in find_notices(f"MIT\n{mit}", templates)] == ["MIT"]


def test_licence_versions_are_told_apart():
    templates = Templates({name: texts for name, texts in NOTICES.items() if name != "GPL-1.0"})
    notice = "This work is licensed under the GNU General Public License, version {}"
    assert [[n.licence for n in find_notices(notice.format(v), templates)] for v in (1, 2, 3)] == [[], ["GPL-2.0"], ["GPL-3.0"]]
    assert not find_notices("Licensed under CC BY 3.0", templates)


def test_licences_equal_a_comparison_of_all_windows():
    """Every window of a text against every template, on made-up words."""
    random.seed(12)
    notices = {f"L{i}": ["".join(random.choices("abc", k=random.randint(1, 7)))] for i in range(8)}
    grams = {name: Counter(zip(t, t[1:])) for name, (t,) in notices.items() if len(t) > 1}
    templates = Templates({name: [" ".join(t)] for name, (t,) in notices.items()})
    for _ in range(150):
        words = random.choices("abcx", k=random.randint(0, 25))
        matches = []
        for first, last in combinations(range(len(words)), 2):
            window = Counter(zip(words[first:last], words[first + 1 : last + 1]))
            for name, known in grams.items():
                shared, both = (window & known).total(), last - first + known.total()
                if 2 * shared / both >= 0.8:
                    matches.append((-shared * (2 * shared / both), first, name, last))
        want = []
        for _, first, name, last in sorted(matches):
            if all(last < f or first > l for _, f, l in want):
                want.append((name, first, last))
        assert [n[:3] for n in find_notices("\n".join(words), templates)] == sorted(want, key=lambda n: n[1])


def test_tokens_equal_the_library(spark, texts):
    random.seed(4)
    parts = ["the", "ation", "é", "qu", " ", "  ", "\n", "'s", "I'LL", "12", "!!", "日本", "ß", "İ", "<|endoftext|>", "\0", "\x85", "Σ", "é", "ab" * 40]
    rows = [None, "", " ", "x" * 3000, "語" * 700, *("".join(random.choices(parts, k=random.randint(1, 60))) for _ in range(200))]
    library = Tokenizer.from_file(default_tokenizer())
    for r in encode_texts(texts(spark, rows), default_tokenizer()).collect():
        ids = library.encode(rows[r.id] or "", add_special_tokens=False).ids
        assert r.ids == ids, rows[r.id]
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_long_stretches_are_joined_exactly():
    random.seed(5)
    cut, library = WordBpe(default_tokenizer(), leaf_chars=5), Tokenizer.from_file(default_tokenizer())
    for _ in range(500):
        text = "".join(random.choices(["th", "e", "re", "in", "er", "ing", "a", "b"], k=random.randint(3, 80)))
        ids = cut.encode_batch([text])[0]
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == library.encode(text, add_special_tokens=False).ids


def covered(doc: list[str], items: dict[str, list[str]], window: int) -> tuple[set[int], set[str]]:
    places, names = set(), set()
    for name, words in items.items():
        for phrase in [words[i : i + window] for i in range(max(1, len(words) - window + 1))] if words else []:
            for i in range(len(doc) - len(phrase) + 1):
                if doc[i : i + len(phrase)] == phrase:
                    places |= set(range(i, i + len(phrase)))
                    names.add(name)
    return places, names


def test_benchmark_passages_equal_a_plain_search(spark, texts):
    random.seed(6)
    some = lambda n: " ".join(random.choices("abcdeé", k=n))
    rows = [None, "", *(some(random.randint(1, 80)) for _ in range(60))]
    items = {str(i): some(random.randint(0, 8)) for i in range(12)}
    benchmark = spark.createDataFrame([*items.items(), *items.items(), ("none", None)], "item_id string, text string")
    split = {k: v.split() for k, v in items.items()}
    for options in ({}, {"shard_words": 50, "block_bytes": 20}):
        found = find_benchmark_passages(texts(spark, rows), benchmark, window=4, **options).collect()
        assert len(found) == len(rows)
        for r in found:
            words = (rows[r.id] or "").split()
            assert ({i for s in r.spans for i in range(s.start, s.end)}, set(r.items), r.n_words) == (*covered(words, split, 4), len(words))


def test_benchmark_passages_are_cut(spark, texts):
    benchmark = spark.createDataFrame([(1, "One two, three four.")], "item_id long, text string")
    rows = texts(spark, [None, "", "Before: ONE two three; four! After", "one two three"])
    assert [r.text for r in remove_benchmark_passages(rows, benchmark).orderBy("doc_id").collect()] == [None, "", "Before: ! After", "one two three"]
    assert remove_benchmark_passages(rows, benchmark.limit(0)).columns == rows.columns

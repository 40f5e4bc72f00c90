"""Byte-pair encoding of whole texts, long unsplit stretches encoded in parts and joined exactly."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from boxflow.llm.frames import keyed_text

# Code points below LATIN_END need no normalisation beyond lower case, so a plain pattern
# finds their words; texts with others are split by the tokenizer's own rules.
LATIN_END = 0x180
LATIN_ONLY = re.compile(f"[\\x00-{chr(LATIN_END - 1)}]*")
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LEAF_CHARS = 256
WINDOW_TOKENS = 4
CACHE_WORDS = 100_000
SPLIT_BY_RULES = " "


def _latin_words() -> re.Pattern:
    """``WORD_PATTERN`` for code points below LATIN_END, with classes spelled out."""
    kinds = {c: unicodedata.category(c)[0] for c in map(chr, range(LATIN_END))}
    letters, numbers = ("".join(re.escape(c) for c, k in kinds.items() if k == kind) for kind in "LN")
    white = r"\t\n\x0b\x0c\r \x85\xa0"
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^{white}{letters}{numbers}]+")


class WordBpe:
    """Encoder for tokenizer files that split texts into words and mark word ends.

    Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` and the text of
    ``decode(ids, skip_special_tokens=False)``. Every distinct word is encoded once; a
    stretch of more than ``leaf_chars`` characters without a split is encoded by
    ``encode_long``.
    """

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [token for token, _ in sorted((spec["model"]["vocab"] | added).items(), key=lambda t: t[1])]
        self.special_tokens = dict(sorted(added.items(), key=lambda t: -len(t[0])))
        self.special = re.compile(f"({'|'.join(map(re.escape, self.special_tokens))})") if self.special_tokens else None
        bare = spec | {"truncation": None, "padding": None, "added_tokens": [], "normalizer": None, "pre_tokenizer": None, "post_processor": None}
        self.last = Tokenizer.from_str(json.dumps(bare))
        self.path, self.bare = path, {k: v for k, v in bare.items() if k != "model"}
        self.word_end = spec["model"]["end_of_word_suffix"] or ""
        self.leaf_chars = leaf_chars
        self.latin = _latin_words() if WORD_PATTERN in json.dumps(spec["pre_tokenizer"], ensure_ascii=False).replace("\\\\", "\\") else None
        as_letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {c: as_letters(chr(c))[0][0] for c in range(LATIN_END)}
        self.known: dict[str, bytes] = {}
        self._forget()

    @cached_property
    def whole(self) -> Tokenizer:
        """The file's tokenizer, for its own rules of splitting; built when a text needs them."""
        return Tokenizer.from_file(self.path)

    @cached_property
    def inner(self) -> Tokenizer:
        """Encodes stretches that don't end a word; built when the first long one turns up."""
        with open(self.path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        return Tokenizer.from_str(json.dumps(self.bare | {"model": model | {"end_of_word_suffix": None}}))

    def _encode(self, parts: list[str], ends_word: bool) -> list[list[int]]:
        """Ids of unsplit parts, in parallel; only the last may end a word."""
        ids = [e.ids for e in self.inner.encode_batch(parts[:-1] if ends_word else parts, add_special_tokens=False)]
        return ids + [self.last.encode(parts[-1], add_special_tokens=False).ids] if ends_word else ids

    def _text(self, ids: list[int]) -> str:
        return "".join(map(self.tokens.__getitem__, ids))

    def encode_long(self, piece: str) -> list[int]:
        """Encode an unsplit stretch as a tree of halves.

        The leaves are encoded in parallel. At each join, a window of tokens on both sides
        is encoded again as one text and grows until its first and last tokens are those the
        two sides have there. Whether a token sequence is the encoding of its text depends on
        adjacent pairs only, and every pair then stems from an encoding, so the joined
        sequence is that of the whole stretch.
        """
        size = self.leaf_chars
        parts = self._encode([piece[i : i + size] for i in range(0, len(piece), size)], ends_word=True)
        while len(parts) > 1:
            last = len(parts) - 1
            parts = [self._join(parts[i], parts[i + 1], i + 1 == last) if i < last else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]

    def _join(self, left: list[int], right: list[int], ends_word: bool) -> list[int]:
        n = WINDOW_TOKENS
        while True:
            to_start, to_end = n >= len(left), n >= len(right)
            text = self._text(left[-n:]) + self._text(right[:n])
            closes = ends_word and to_end
            if closes:
                text = text.removesuffix(self.word_end)
            window = self._encode([text], closes)[0]
            if (to_start or window[0] == left[-n]) and (to_end or window[-1] == right[n - 1]):
                return left[:-n] + window + right[n:]
            n *= 2

    def _forget(self) -> None:
        self.known = {}
        self._remember((token, [number]) for token, number in self.special_tokens.items())

    def _learn(self, words: set[str]) -> None:
        """Encode words that are not known yet, all short ones in one call."""
        pieces = {w: w[1:] if w[0] == SPLIT_BY_RULES else w.translate(self.letters) for w in words}
        short = [w for w, piece in pieces.items() if len(piece) <= self.leaf_chars]
        encoded = self.last.encode_batch_fast([pieces[w] for w in short], add_special_tokens=False)
        self._remember(zip(short, (e.ids for e in encoded)))
        self._remember((w, self.encode_long(piece)) for w, piece in pieces.items() if len(piece) > self.leaf_chars)

    def _remember(self, encoded: Iterable[tuple[str, list[int]]]) -> None:
        self.known.update((word, array("I", ids).tobytes()) for word, ids in encoded)

    def _words(self, text: str) -> list[str]:
        """The stretches that are encoded on their own; those split by the file's rules are marked."""
        if self.latin and LATIN_ONLY.fullmatch(text) and "İ" not in text:
            return self.latin.findall(text.lower())
        split = self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(text))
        return [SPLIT_BY_RULES + piece for piece, _ in split]

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        split = []
        for text in texts:
            words = []
            for i, part in enumerate(self.special.split(text or "") if self.special else [text or ""]):
                words += [part] if i % 2 else self._words(part)
            split.append(words)
        if len(self.known) > CACHE_WORDS:
            self._forget()
        self._learn(set().union(*split) - self.known.keys())
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of ids as ``encode_batch`` gives them: this kind of file joins tokens by blanks."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordBpe:
    """One encoder per file and Python worker."""
    return WordBpe(path)


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", digests: bool = False) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``id``, ``ids`` (array of int) and ``decoded``; with ``digests``, ``n_tokens`` and the
    SHA-256 of both instead, which spares a wide result. Null and empty texts have no
    tokens. The file must exist at the same path on every executor.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer_path)
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                both = [(ids, bpe.decode(ids).encode()) for ids in bpe.encode_batch(part.column("text").to_pylist())]
                if digests:
                    columns = [
                        pa.array([len(ids) // 4 for ids, _ in both], pa.int64()),
                        pa.array([sha256(ids).hexdigest() for ids, _ in both], pa.string()),
                        pa.array([sha256(text).hexdigest() for _, text in both], pa.string()),
                    ]
                    names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
                else:
                    ends = [0]
                    for ids, _ in both:
                        ends.append(ends[-1] + len(ids) // 4)
                    values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(ids for ids, _ in both))])
                    columns = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values), pa.array([text.decode() for _, text in both], pa.string())]
                    names = ["id", "ids", "decoded"]
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], names)

    rows = keyed_text(docs, id_col, text_col)
    id_type = rows.schema["id"].dataType.simpleString()
    kept = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    return rows.mapInArrow(of_batches, f"id {id_type}, {kept}")

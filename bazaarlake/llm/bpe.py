"""Byte-pair encoding by dynamic programming over prefixes.

Every prefix of a word has exactly one last token in its correct encoding. The
vocabulary entries that end at a position are the longest one and those that the
suffix links lead to from there; the right one is the entry that merging in rank order
would leave standing next to the last token of the prefix before it. Following the
stored last tokens back from the end of the word gives the exact ids, without running
the merges. Prefixes are solved only where a longer one asks for them.

`PrefixEncoder` reads the JSON file of a word-end BPE tokenizer (Unicode NFC,
white space to one space, lower case, a split pattern, byte-level symbols) and
yields the ids the `tokenizers` library would. Encoded chunks are remembered in a
table of bounded size, because a corpus repeats its words.

Defined results: a null or empty text has no ids and decodes to an empty text;
special tokens written out in a text become their own ids.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache
from math import inf
from struct import pack

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_END = "\n"
CACHE_CHUNKS = 900_000
CACHE_PAIRS = 500_000
#: Characters that Python counts as white space but the tokenizer does not.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
WHITE_SPACE = regex.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_symbols() -> dict[int, int]:
    """The byte value that each printable character of the vocabulary stands for."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (b for b in range(256) if b not in shown)
    return {b: b for b in shown} | {256 + k: b for k, b in enumerate(hidden)}


class _Remembered(dict):
    """Word or chunk to encoded ids. When it is full, entries not met again until it fills once more are forgotten."""

    def __init__(self, encode, limit: int):
        super().__init__()
        self._encode, self._limit, self._older = encode, limit // 2, {}

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        found = self._older.get(chunk)
        if found is None:
            found = self._encode(chunk)
        self[chunk] = found
        return found


class PrefixEncoder:
    """Encodes and decodes with the vocabulary of one tokenizer file's text."""

    def __init__(self, spec: str):
        self._spec, parts = spec, json.loads(spec)
        model, suffix = parts["model"], parts["model"]["end_of_word_suffix"]
        steps = [s["type"] for s in parts["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not suffix or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("the tokenizer file is not a lower-casing word-end BPE")
        vocab = model["vocab"]
        self.pattern = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        self.born = dict.fromkeys(vocab.values(), -1)
        self.halves: dict[int, tuple[int, int]] = {}
        self.joined: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            whole, pair = vocab[a + b], (vocab[a], vocab[b])
            self.born[whole], self.halves[whole], self.joined[pair] = rank, pair, rank
        #: Tokens by the bytes they stand for, last one first: each byte as one character, the word end as `WORD_END`.
        bare, values = {t: t.removesuffix(suffix) for t in vocab}, byte_symbols()
        self.backwards = {(b.translate(values) + WORD_END * (b != t))[::-1]: vocab[t] for t, b in bare.items()}
        self.lengths = {i: len(form) for form, i in self.backwards.items()}
        self.longest = max(self.lengths.values())
        self.endings = ahocorasick.Automaton()
        for form in self.backwards:
            self.endings.add_word(form, True)
        #: The next shorter token that ends as this one does.
        self.shorter = {i: self._longest_of(form, len(form) - 1) for form, i in self.backwards.items()}
        self._pairs: dict[int, bool] = {}
        self._chunks = _Remembered(self._encode_chunk, CACHE_CHUNKS)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the symbols of both tokens never joins across their border.

        Undoes the merges of both tokens, latest first, and looks at the two pieces
        that meet at the border: their own merge wins if it ranks before the merge
        that takes either piece away from the border. Equal ranks go left to right.
        """
        born, joined = self.born, self.joined
        left_until = right_until = inf
        while True:
            rank = joined.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            if born[left] > born[right]:
                left_until, left = born[left], self.halves[left][1]
            elif born[right] >= 0:
                right_until, right = born[right], self.halves[right][0]
            else:
                return True

    def _longest_of(self, backwards: str, most: int) -> int:
        """The longest token of up to `most` bytes that a text read backwards starts with; -1 if none."""
        for size in range(most, 0, -1):
            token = self.backwards.get(backwards[:size])
            if token is not None:
                return token
        return -1

    def _met_pair(self, pair: int) -> bool:
        """Remembers and tells whether the two tokens of `pair` stay apart."""
        if len(self._pairs) >= CACHE_PAIRS:
            self._pairs.clear()
        found = self._pairs[pair] = pair >= 0 and self._stay_apart(pair >> 32, pair & 0xFFFFFFFF)
        return found

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word that the split pattern matched.

        Positions count from the word's end: the prefix at `at` lacks the last `at` bytes.
        """
        form = WORD_END + word.encode().decode("latin-1")[::-1]
        size, longest, pairs, lengths = len(form), self.longest, self._pairs, self.lengths
        token_of, path = self.backwards.get, self.endings.longest_prefix
        last: list[int | None] = [None] * size + [-1]
        asked, at = [], 0
        while True:
            while last[at] is None:
                ending = form[at : at + longest]
                token = token_of(ending)
                if token is None:
                    token = self._longest_of(ending, path(ending))
                asked.append((at, token))
                at += lengths[token]
            while asked:
                here, token = asked.pop()
                at = here + lengths[token]
                before = last[at]
                while at < size and before is not None:
                    pair = before << 32 | token
                    apart = pairs.get(pair)
                    if self._met_pair(pair) if apart is None else apart:
                        break
                    token = self.shorter[token]
                    if token < 0:
                        break
                    at = here + lengths[token]
                    before = last[at]
                if before is None:
                    asked.append((here, token))
                    break
                last[here] = token
            else:
                break
        ids, at = [], 0
        while at < size:
            ids.append(last[at])
            at += lengths[ids[-1]]
        return ids[::-1]

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._spec)

    def _split(self, chunk: str) -> list[str]:
        """The words in text without white space. Characters newer than Python's own tables are left to the library's."""
        if chunk.isascii() or all(unicodedata.category(c) != "Cn" for c in chunk):
            return self.pattern.findall(chunk)
        text = self._library.normalizer.normalize_str(chunk)
        return [text[start:end] for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(text)]

    def _encode_chunk(self, chunk: str) -> bytes:
        words = [chunk] if chunk.isalpha() else self._split(chunk)
        if len(words) != 1:
            return b"".join(map(self._chunks.__getitem__, words))
        ids = self.encode_word(words[0])
        return pack(f"<{len(ids)}I", *ids)

    def _encode_plain(self, text: str) -> bytes:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        lowered = text.lower()
        if any(c in lowered for c in SEPARATORS):
            chunks = WHITE_SPACE.split(lowered)
        else:
            chunks = lowered.split()
        return b"".join(map(self._chunks.__getitem__, chunks))

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if "<|" not in text:
            return self._encode_plain(text)
        out, at = [], 0
        for m in self.special_pattern.finditer(text):
            out += self._encode_plain(text[at : m.start()]), self.special[m[0]].to_bytes(4, "little")
            at = m.end()
        return b"".join([*out, self._encode_plain(text[at:])])

    def decode(self, ids: bytes) -> str:
        """The tokens of encoded ids, special ones too, parted by spaces."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(spec: str) -> PrefixEncoder:
    """One encoder for each tokenizer and Python worker."""
    return PrefixEncoder(spec)


def encode_documents(docs: DataFrame, tokenizer_file: str, text: str = "text", decoded: bool = True) -> DataFrame:
    """Each row with `ids` (binary, little-endian unsigned 32-bit) and the `decoded` text.

    All other columns stay, except that columns named `ids` or `decoded` are
    replaced. Rows are encoded where they are read; nothing is shuffled.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("struct<ids: binary, decoded: string>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = encoder(spec.value)
        for texts in batches:
            ids = [own.encode(t) for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [own.decode(i) for i in ids] if decoded else None})

    found = docs.withColumn("ids", encoded(F.col(text)))
    columns = [c for c in docs.columns if c not in ("ids", "decoded")]
    return found.select(*columns, "ids.ids", *["ids.decoded"] * decoded)

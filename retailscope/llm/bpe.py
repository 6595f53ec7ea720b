"""Byte-pair encoding and decoding of text columns.

The vocabulary is read from a ``tokenizer.json`` file whose model is BPE with
an end-of-word suffix, whose text is normalised by NFC and lower case, and
whose decoder joins tokens with spaces.  Words are merged many at a time:
their symbols lie in one flat array, each round looks up all neighbouring
pairs by binary search in the sorted merge table, and every word merges its
lowest-ranked pair.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.words import row_blocks

#: Words whose tokens a task remembers before it starts afresh.
REMEMBERED = 200_000
#: Bytes of text split into words at once.
SLICE = 1 << 20
NO_RANK = np.iinfo(np.int64).max

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Letters and digits that came with Unicode 17.  Tokenizers follow Unicode 16,
#: where these are neither.
NEWER = [
    (0x558, 0x558), (0x58B, 0x58C), (0x88F, 0x88F), (0xC5C, 0xC5C), (0xCDC, 0xCDC), (0x208F, 0x208F),
    (0x209D, 0x209F), (0xA7CE, 0xA7CF), (0xA7D2, 0xA7D2), (0xA7D4, 0xA7D4), (0xA7DD, 0xA7DD), (0xA7E2, 0xA7E2),
    (0xA7F1, 0xA7F1), (0xAB6C, 0xAB6D), (0x107BB, 0x107BF), (0x10940, 0x10959), (0x10EC5, 0x10EC7), (0x10ED9, 0x10EEE),
    (0x11B0A, 0x11B0A), (0x11DB0, 0x11DDB), (0x11DE0, 0x11DE9), (0x11DF1, 0x11DF1), (0x1246F, 0x1246F), (0x12475, 0x1247F),
    (0x12550, 0x12686), (0x16EA0, 0x16EB8), (0x16EBB, 0x16ED3), (0x16FF2, 0x16FF6), (0x187F8, 0x187FF), (0x18CD6, 0x18CDA),
    (0x18D09, 0x18D20), (0x18D80, 0x18DF2), (0x18E00, 0x19191), (0x191A0, 0x191D2), (0x1B123, 0x1B128), (0x1B168, 0x1B168),
    (0x1D6A6, 0x1D6A6), (0x1DF1F, 0x1DF24), (0x1DF2B, 0x1DF81), (0x1DF90, 0x1DF96), (0x1DFCD, 0x1DFFF), (0x1E6C0, 0x1E6DE),
    (0x1E6E0, 0x1E6E2), (0x1E6E4, 0x1E6E5), (0x1E6E7, 0x1E6ED), (0x1E6F0, 0x1E6F4), (0x1E6FE, 0x1E6FF), (0x2B73A, 0x2B73F),
    (0x2B81E, 0x2B81E), (0x2CEA2, 0x2CEAD), (0x323B0, 0x33479), (0x3D000, 0x3FC3F),
]
#: Lower case of the capitals that came with Unicode 16 and 17, which Python's
#: own tables may lack: singly, and for two alphabets by a constant distance.
LOWER = {
    **{0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B},
    **{capital: capital + 32 for capital in range(0x10D50, 0x10D66)},
    **{capital: capital + 27 for capital in range(0x16EA0, 0x16EB9)},
}
#: A text without characters from U+0558 on has none of these.
LATER = re.compile("[\u0558-\U0010ffff]")
LATER_WORDS = regex.compile(
    r"(?V1)'s|'t|'re|'ve|'m|'ll|'d|[\p{L}--[new]]+|[\p{N}--[new]]|[^\s[\p{L}\p{N}--[new]]]+".replace(
        "new", "".join(f"{chr(low)}-{chr(high)}" for low, high in NEWER)
    )
)
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where it is printable, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and special tokens of one tokenizer."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order
        self.pair_merged = np.array([ids[a + b] for a, b in merges], np.int64)[order]
        self.inner = np.array([ids[c] for c in byte_characters()], np.int64)
        self.last = np.array([ids[c + suffix] for c in byte_characters()], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        by_id = {i: t for t, i in ids.items()} | {i: t for t, i in self.special.items()}
        self.tokens = [by_id.get(i, "") for i in range(max(by_id) + 1)]

    @classmethod
    def restored(cls, state: dict) -> Vocabulary:
        """A vocabulary from the attributes of another, without parsing."""
        vocabulary = cls.__new__(cls)
        vars(vocabulary).update(state)
        return vocabulary

    @cached_property
    def special_pattern(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, as packed 32-bit integers."""
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.inner[data]
        symbols[np.cumsum(lengths) - 1] = self.last[data[np.cumsum(lengths) - 1]]
        number, out = np.arange(len(words)), [b""] * len(words)
        while len(number):
            starts = np.cumsum(lengths) - lengths
            keys = symbols << 32
            keys[:-1] |= symbols[1:]
            found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            hit = self.pair_keys[found] == keys
            hit[starts + lengths - 1] = False
            ranks = np.where(hit, self.pair_ranks[found], NO_RANK)
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NO_RANK
            packed, ends = symbols.astype("<u4"), starts + lengths
            for i in np.flatnonzero(done):
                out[number[i]] = packed[starts[i] : ends[i]].tobytes()
            joined = np.flatnonzero(hit & (ranks == np.repeat(lowest, lengths)))
            # of overlapping pairs in a run such as "aaaa", every other one merges
            run = np.flatnonzero(np.diff(joined, prepend=-2) != 1)
            joined = joined[(np.arange(len(joined)) - np.repeat(run, np.diff(run, append=len(joined)))) % 2 == 0]
            symbols[joined] = self.pair_merged[found[joined]]
            keep = ~np.repeat(done, lengths)
            keep[joined + 1] = False
            word = np.repeat(np.arange(len(number)), lengths)
            lengths = np.bincount(word[keep], minlength=len(number))[~done]
            symbols, number = symbols[keep], number[~done]
        return out

    def split(self, text: str) -> list[str]:
        """The words and special tokens of a text, normalised."""
        if self.special and "<|" in text:
            parts = self.special_pattern.split(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.plain_words(part))]
        return self.plain_words(text)

    def plain_words(self, text: str) -> list[str]:
        if text.isascii():
            return ASCII_WORDS.findall(text.lower())
        # each character is lowered alone, so a final sigma is as any other
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return LATER_WORDS.findall(text.translate(LOWER)) if LATER.search(text) else WORDS.findall(text)

    def encode(self, texts: list[str | None], known: dict[str, bytes]) -> list[bytes]:
        """The packed token ids of each text; ``known`` remembers words."""
        if len(known) > REMEMBERED:
            known.clear()
        if not known:
            known.update({t: np.array([i], "<u4").tobytes() for t, i in self.special.items()})
        split = [self.split(text or "") for text in texts]
        new = list({w for words in split for w in words if w not in known})
        if new:
            known.update(zip(new, self.merge([w.encode() for w in new]), strict=True))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def decode(self, packed: bytes) -> str:
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def slices(column: pa.Array) -> Iterator[list]:
    """The values of a text or binary column, about ``SLICE`` bytes at a time."""
    sizes = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    for start, end in row_blocks(np.concatenate(([0], sizes)), SLICE):
        yield column[start:end].to_pylist()


class Bpe:
    """Column functions that encode and decode with one tokenizer file.

    The file is read once where the job is planned.  Its tables are sent to
    the tasks as plain values, which each worker unpacks once; their size is
    that of a vocabulary, whatever the size of the data.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            shared = spark.sparkContext.broadcast(vars(Vocabulary(file.read())))

        @F.arrow_udf("binary")
        def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary, known = Vocabulary.restored(shared.value), {}
            for column in columns:
                for texts in slices(column):
                    yield pa.array(vocabulary.encode(texts, known), pa.binary())

        @F.arrow_udf("string")
        def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = Vocabulary.restored(shared.value)
            for column in columns:
                for packed in slices(column):
                    yield pa.array([vocabulary.decode(ids or b"") for ids in packed], pa.string())

        @F.arrow_udf("tokens binary, decoded string")
        def round_trip(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary, known = Vocabulary.restored(shared.value), {}
            for column in columns:
                for texts in slices(column):
                    packed = vocabulary.encode(texts, known)
                    decoded = pa.array(map(vocabulary.decode, packed), pa.string())
                    yield pa.StructArray.from_arrays([pa.array(packed, pa.binary()), decoded], ["tokens", "decoded"])

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column | str) -> Column:
        """Token ids of each text, packed as little-endian unsigned 32-bit
        integers.  Null and empty texts give no tokens."""
        return self._encode(text)

    def decode(self, packed: Column | str) -> Column:
        """The tokens of packed ids, joined with spaces; null gives ''."""
        return self._decode(packed)

    def round_trip(self, text: Column | str) -> Column:
        """``tokens`` as by ``encode`` and what ``decode`` makes of them, as
        one struct: a single Python worker does both, with one vocabulary."""
        return self._round_trip(text)


def count_tokens(packed: Column | str) -> Column:
    """Number of tokens in packed ids."""
    return (F.octet_length(packed) / 4).cast("long")

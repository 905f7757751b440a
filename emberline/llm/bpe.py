"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has exactly one BPE encoding, and that of the longer
prefix ends in a token whose predecessor is the last token of the prefix before
it. So one token per prefix is enough: of the vocabulary's tokens that end the
prefix, the one that can follow the stored last token of the rest. The ids are
read off backwards at the end. Nothing is merged, so a word costs time in
proportion to its length.
"""

from __future__ import annotations

import gc
import json
import os
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import functions as F

#: How byte-level tokenizers cut a text into words before any merge.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Encoded words that a worker remembers before it starts afresh, and the letters of the
#: longest one, so they take some 40 MB at most.
REMEMBERED, LONGEST_REMEMBERED = 150_000, 40
#: Pairs of tokens whose test result it remembers.
REMEMBERED_PAIRS = 300_000


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters for themselves, the other bytes for those from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def token_bytes(source: str) -> dict[int, bytes]:
    """The bytes of each token id, special tokens included, from a tokenizer's JSON text."""
    spec = json.loads(source)
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    plain = {number: bytes(map(byte_of.__getitem__, token)) for token, number in spec["model"]["vocab"].items()}
    return plain | {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}


class Words(dict):
    """Words and their packed ids, encoded when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids


class Bpe:
    """A byte-level BPE tokenizer from its published JSON text."""

    def __init__(self, source: str):
        spec = json.loads(source)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.letters = byte_letters()
        #: For each merged token the rank of its merge and its two parts.
        self.made: dict[int, tuple[int, int, int]] = {}
        self.ranks: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            parts = self.ids[left], self.ids[right]
            self.ranks[parts] = rank
            self.made.setdefault(self.ids[left + right], (rank, *parts))
        self.endings = ahocorasick.Automaton()
        for token, number in self.ids.items():
            if number in self.made or len(token) == 1:
                self.endings.add_word(token, (number, len(token)))
        self.endings.make_automaton()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        self.words = regex.compile(WORDS).findall
        self.known = Words(self.word)
        #: Whether two tokens can follow each other, by both ids in one number.
        self.pairs: dict[int, bool] = {}

    def _edge(self, token: int, part: int) -> list[tuple[int, float]]:
        """The pieces at one edge of a token while it is merged, latest first, each
        with the rank of the merge that uses it up."""
        edge, until = [(token, float("inf"))], float("inf")
        while token in self.made:
            until = self.made[token][0]
            token = self.made[token][part]
            edge.append((token, until))
        return edge

    def apart(self, left: int, right: int) -> bool:
        """Whether two tokens stay two when their bytes are merged side by side.

        They don't if, at some time, the piece at the end of ``left`` and that at
        the start of ``right`` form a pair of lower rank than the next merge that
        uses up either. Of equal ranks, the merge further left comes first.
        """
        ends, starts = self._edge(left, 2), self._edge(right, 1)
        i = j = 0
        while True:
            (end, end_until), (start, start_until) = ends[i], starts[j]
            rank = self.ranks.get((end, start))
            if rank is not None and rank < end_until and rank <= start_until:
                return False
            # Go back in time: undo whichever of the two pieces was made last.
            end_made = self.made[end][0] if i + 1 < len(ends) else -1
            start_made = self.made[start][0] if j + 1 < len(starts) else -1
            if end_made < 0 and start_made < 0:
                return True
            if end_made > start_made:
                i += 1
            else:
                j += 1

    def word(self, text: str) -> bytes:
        """The ids of one word or special token, as little-endian unsigned 32-bit integers."""
        if text in self.special:
            return self.special[text].to_bytes(4, "little")
        letters = "".join(map(self.letters.__getitem__, text.encode()))
        last: list[tuple[int, int] | None] = [None] * (len(letters) + 1)
        pairs = self.pairs
        for end, (token, length) in self.endings.iter(letters):
            if last[end + 1] is not None:
                continue
            start = end + 1 - length
            if start:
                before = last[start][0]
                pair = before << 32 | token
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self.apart(before, token)
                if not fits:
                    continue
            last[end + 1] = token, start
        ids, at = [], len(letters)
        while at:
            token, at = last[at]
            ids.append(token.to_bytes(4, "little"))
        return b"".join(reversed(ids))

    def encode(self, text: str) -> bytes:
        if self.specials and any(map(text.__contains__, self.special)):
            # Special tokens part the text before it is cut into words.
            words = []
            for k, part in enumerate(self.specials.split(text)):
                words += [part] if k % 2 else self.words(part)
        else:
            words = self.words(text)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if len(self.pairs) > REMEMBERED_PAIRS:
            self.pairs.clear()
        return b"".join(map(self.known.__getitem__, words))


@cache
def tokenizer(source: str) -> Bpe:
    """One tokenizer for each worker."""
    return Bpe(source)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _source(path: str | None) -> str:
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return file.read()


def encoder(path: str | None = None):
    """UDF from a text to its token ids, packed as little-endian unsigned 32-bit integers.

    ``path`` names a byte-level BPE tokenizer's JSON file and defaults to one in
    the folder ``TOKENIZER_DIR``. Strings of special tokens in a text get their
    ids. NULL and empty texts have no ids.
    """
    source = _source(path)

    def encode(texts: pa.Array) -> pa.Array:
        bpe = tokenizer(source)
        return pa.array((bpe.encode(t.as_py() or "") for t in texts), pa.binary(), size=len(texts))

    return F.arrow_udf(encode, "binary")


def coder(path: str | None = None):
    """UDF from a text to its token ``ids``, packed as :func:`encoder` does, and the ``text`` that they decode to.

    One UDF for both takes half the workers, each of which holds a vocabulary. It lets
    go of it when its task ends, as Spark keeps workers for later stages.
    """
    source = _source(path)

    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe, table = Bpe(source), token_bytes(source)
        for texts in batches:
            ids = [bpe.encode(t.as_py() or "") for t in texts]
            back = (b"".join(map(table.__getitem__, memoryview(i).cast("I"))).decode(errors="replace") for i in ids)
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(back, pa.string(), size=len(ids))],
                                             ["ids", "text"])
        # It refers to itself, so it would stay until Python looks for such cycles.
        bpe.known.clear()
        del bpe
        gc.collect()

    return F.arrow_udf(code, "struct<ids: binary, text: string>")


def decoder(path: str | None = None):
    """Function from a column of packed token ids to their text.

    NULL gives an empty text; bytes that are no UTF-8 become U+FFFD.
    """
    table = token_bytes(_source(path))

    def text(ids: bytes) -> str:
        return b"".join(map(table.__getitem__, memoryview(ids).cast("I"))).decode(errors="replace")

    def decode(ids: pa.Array) -> pa.Array:
        return pa.array((text(i.as_py()) for i in ids), pa.string(), size=len(ids))

    of = F.arrow_udf(decode, "string")
    # The JVM's coalesce stands between the two UDFs: ids that are used twice are then encoded once.
    return lambda ids: of(F.coalesce(ids, F.lit(b"")))

"""Byte-pair encoding and decoding as streaming transducers.

The encoder reads the symbols of a word from left to right and emits a token
as soon as no later symbol can change it.  How many symbols it must look ahead
follows from the merge list (`MergeList.lookahead`), so memory stays constant
however long a word is.  The decoder turns token ids into text with a small
state machine that holds back incomplete characters.

Files are those of the `tokenizers` library (a BPE model over byte symbols).
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boroughlens.llm.batches import map_texts

#: Characters of a text that are split into words at once.
BLOCK_CHARS = 1 << 18
#: Words seen lately whose ids a task remembers; those that do not come again are forgotten.
CACHED_WORDS = 250_000
#: Below this code point, character classes are the same in all Unicode versions, and no character combines.
PLAIN_BELOW = "ɐ"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class MergeList:
    """The ranked merges of a BPE model, and the encoding of single words."""

    def __init__(self, model: dict):
        if model.get("type") != "BPE" or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError("a BPE model without subword prefix is needed")
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ", 1) if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {(self.vocab[a], self.vocab[b]): i for i, (a, b) in enumerate(pairs)}
        #: The same ranks by one number for each pair, which is faster to look up.
        self.width = max(self.vocab.values()) + 1
        self.packed = {a * self.width + b: i for (a, b), i in self.rank.items()}
        #: Ids of single symbols inside a word and at its end, apart from the large vocabulary.
        self.inside = {c: i for c, i in self.vocab.items() if len(c) == 1}
        self.final = {c: self.vocab[c + self.suffix] for c in self.inside if c + self.suffix in self.vocab}
        self.made = [self.vocab[a + b] for a, b in pairs]
        self.length: dict[int, int] = {}
        self.lookahead = self._lookahead()

    def _lookahead(self) -> int:
        """Symbols after a token's end beyond which nothing can change it.

        More text to the right can only change a merge by way of an earlier
        ranked merge that crosses its right edge, which in turn may hang on a
        still earlier one further right.  Ranks fall strictly along such a
        chain, so one pass in rank order finds the longest reach.
        """
        right: dict[int, int] = {}
        reach: dict[int, int] = {}  # by token: the furthest that a merge beginning with it can depend on
        most = 1
        for (a, b), rank in self.rank.items():
            made = self.made[rank]
            if made in self.length:
                raise ValueError("each token must come from one merge")
            size = self.length.setdefault(b, 1)
            self.length[made] = self.length.setdefault(a, 1) + size
            right[made] = b
            beyond, edge = 0, b
            while edge is not None:
                beyond = max(beyond, reach.get(edge, 0))
                edge = right.get(edge)
            reach[a] = max(reach.get(a, 0), size + beyond)
            most = max(most, self.length[made] + beyond)
        return most

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges, lowest rank and leftmost first, until none fits."""
        ids, rank, width, none = ids.copy(), self.packed.get, self.width, len(self.made)
        ranks = [rank(a * width + b, none) for a, b in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            ids[i] = made = self.made[best]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(ids[i - 1] * width + made, none)
            if i < len(ranks):
                ranks[i] = rank(made * width + ids[i + 1], none)
        return ids

    def symbols(self, word: str) -> list[int]:
        """The vocabulary ids of a word's single symbols; the last carries the end mark."""
        ids = list(map(self.inside.__getitem__, word))
        ids[-1] = self.final[word[-1]]
        return ids

    def encode(self, word: str) -> list[int]:
        """The tokens of one word; only a word beyond the lookahead needs to be streamed."""
        symbols = self.symbols(word)
        return self.merge(symbols) if len(symbols) < 4 * self.lookahead else list(self.transduce(symbols))

    def transduce(self, symbols: Iterable[int]) -> Iterator[int]:
        """Emit the tokens of one word, each as soon as it is stable."""
        symbols = iter(symbols)
        held = list(islice(symbols, 4 * self.lookahead))
        while len(held) == 4 * self.lookahead:
            stable, end = len(held) - self.lookahead, 0
            for token in self.merge(held):
                if end + self.length.get(token, 1) > stable:
                    break
                end += self.length.get(token, 1)
                yield token
            held = [*held[end:], *islice(symbols, end)]
        yield from self.merge(held)


class _Cache(dict):
    """Ids of the pieces seen lately, as little-endian 32-bit integers.

    Frequent pieces outlive a full cache: each is taken over from the one
    before when it comes again.
    """

    def __init__(self, compute):
        self.compute = compute
        self.before: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.before.get(piece)
        self[piece] = ids = self.compute(piece) if ids is None else ids
        return ids

    def trim(self, size: int) -> None:
        if len(self) > size:
            self.before = self.copy()
            self.clear()


class Encoder:
    """Encodes whole texts like ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.merges = MergeList(spec["model"])
        self.tokenizer = Tokenizer.from_file(path)
        self.special = {t["content"]: np.uint32(t["id"]).tobytes() for t in spec["added_tokens"]}
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens must match the raw text")
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        #: Whether words at both sides of a space are encoded apart and the space leaves no trace.
        self.by_word = self._words("a  b") == self._words("a") + self._words("b") and not any(re.search(r"\s", t) for t in self.special)
        self.plain = self._plain_split(spec)
        self.plain_ascii = self._ascii_split()
        self.word_ids = _Cache(self._word)
        self.piece_ids = _Cache(self._piece)
        self.byte_symbol = byte_symbols()

    def _words(self, text: str) -> list[str]:
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def _plain_split(self, spec: dict):
        """A pattern that splits lower-cased plain text as the file's own pre-tokenizer does, or None if it works otherwise."""
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        normal = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
        if normal == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in steps] == ["Split", "ByteLevel"] and self.by_word:
            return regex.compile(steps[0]["pattern"]["Regex"].replace(r"\s", r"\t-\r \x85\xa0"))
        return None

    def _ascii_split(self):
        """The same pattern for lower-cased ASCII text, where few characters are letters or digits."""
        pattern = self.plain and self.plain.pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9")
        return re.compile(pattern) if pattern and r"\p" not in pattern else self.plain

    def _word(self, word: str) -> bytes:
        """The ids of a word, taken from the pieces if it has stood alone as one."""
        known = self.plain and word.isascii() and self.piece_ids.get(word)
        return known or array("I", self.merges.encode(word)).tobytes()

    def _piece(self, piece: str) -> bytes:
        if self.at_special and "<" in piece and len(parts := self.at_special.split(piece)) > 1:
            return b"".join(self.special.get(part) or self._piece(part) for part in parts if part)
        if self.plain and piece.isascii() and piece.isprintable():
            words = self.plain_ascii.findall(piece.lower())
            if words == [piece]:  # remembered as a piece, so not once more as a word
                return self.word_ids.get(piece) or self._word(piece)
            return b"".join(map(self.word_ids.__getitem__, words))
        if self.plain and piece and max(piece) < PLAIN_BELOW:
            symbol = self.byte_symbol
            words = ("".join([symbol[b] for b in word.encode()]) if not word.isascii() else word for word in self.plain.findall(piece.lower()))
            return b"".join([self.word_ids[word] if word.isprintable() else self._slow(word) for word in words])
        return self._slow(piece)

    def _slow(self, piece: str) -> bytes:
        return b"".join([self.word_ids[word] for word in self._words(piece)])

    def stream(self, text: str) -> Iterator[bytes]:
        """The ids of a text, block by block."""
        if not self.by_word:
            yield self._piece(text) if self.at_special is None else b"".join(self.special.get(x) or self._slow(x) for x in self.at_special.split(text) if x)
            return
        start = 0
        while start < len(text):
            stop = text.find(" ", start + BLOCK_CHARS)
            stop = len(text) if stop < 0 else stop
            block = text[start:stop] if start or stop < len(text) else text
            yield b"".join(map(self.piece_ids.__getitem__, block.replace("\n", " ").split(" ")))
            start = stop
            for cache in (self.piece_ids, self.word_ids):
                cache.trim(CACHED_WORDS)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return b"".join(self.stream(text))


class Decoder:
    """Turns ids into text like ``Tokenizer.decode(ids, skip_special_tokens=False)``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        kind = (spec.get("decoder") or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"decoder {kind} is not supported")
        self.bytewise = kind == "ByteLevel"
        tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        byte = {c: b for b, c in enumerate(byte_symbols())}
        added = {t["id"] for t in spec["added_tokens"]}
        self.table = {i: t if not self.bytewise else t.encode() if i in added else bytes(byte[c] for c in t) for i, t in tokens.items()}

    def stream(self, ids: Iterable[array]) -> Iterator[str]:
        """The text of blocks of ids.  Without a byte-level decoder in the file, tokens stand apart by one space."""
        if self.bytewise:
            state = codecs.getincrementaldecoder("utf-8")("replace")
            for block in ids:
                yield state.decode(b"".join(map(self.table.__getitem__, block)))
            yield state.decode(b"", final=True)
            return
        first = True
        for block in ids:
            if block:
                yield ("" if first else " ") + " ".join(map(self.table.__getitem__, block))
                first = False

    def decode(self, ids: bytes) -> str:
        """`ids`: little-endian unsigned 32-bit integers."""
        block = 4 * BLOCK_CHARS
        return "".join(self.stream(array("I", ids[i : i + block]) for i in range(0, len(ids), block)))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a file, kept by each Python worker."""
    return Encoder(path)


@lru_cache(maxsize=2)
def decoder(path: str) -> Decoder:
    return Decoder(path)


def encode_documents(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """Encode every whole text: one row (`id`, token_ids, n_tokens) per document.

    `token_ids` is binary: little-endian unsigned 32-bit integers.  With
    `decoded`, a column decoded_text holds what decoding the ids gives.  A null
    or empty text has no ids.  Repeated rows give repeated rows; other columns
    of `docs` are not read.  `tokenizer` is the path of a file that each
    executor can open.
    """

    def make():
        encode, decode = encoder(tokenizer).encode, decoder(tokenizer).decode

        def compute(texts):
            ids = [encode(t) for t in texts]
            return None, [ids, *([[decode(i) for i in ids]] if decoded else [])]

        return compute

    rows = map_texts(docs, text, [F.col(id)], "token_ids binary" + ", decoded_text string" * decoded, make)
    return rows.withColumn("n_tokens", F.expr("octet_length(token_ids) div 4"))

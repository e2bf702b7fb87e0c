"""Exact byte-pair encoding in linear time, and decoding from one table of token bytes.

An Aho-Corasick automaton gives the longest token at every byte.  Tokens are taken greedily,
but only next to a token with which they are compatible: merging in order of rank must never
join bytes across their border.  Where no token fits, the last one is taken back and
shortened.  The result is the one that merging by rank gives.
"""

from __future__ import annotations

import json
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: White space before a space: there, pieces don't end before each space.
AFTER_SPACE = regex.compile(r"\s ")
#: Entries after which a worker's memory of pieces, or of token pairs, starts afresh.
MEMO = 250_000
#: Texts decoded together.
BATCH = 256


def byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte, as letter -> byte.

    Printable Latin-1 characters stand for themselves, the others for the letters from 256 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Memo(dict):
    """Remembers what ``find`` returns for a key; filled on demand and bounded."""

    def __init__(self, find):
        self._find = find

    def __missing__(self, key):
        if len(self) >= MEMO:
            self.clear()
        found = self[key] = self._find(key)
        return found


def _token_bytes(token: str, letters: dict[str, int]) -> bytes:
    return bytes(letters[c] for c in token)


class TokenBytes:
    """Decoder of one vocabulary file: the bytes of all tokens, under a megabyte for 50,000 of them."""

    def __init__(self, spec: str):
        spec, letters = json.loads(spec), byte_letters()
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        by_id = {i: _token_bytes(t, letters) for t, i in spec["model"]["vocab"].items() if t not in added}
        by_id |= {i: t.encode() for t, i in added.items()}
        table = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self._bytes = np.frombuffer(b"".join(table), np.uint8)
        self._start = np.concatenate([[0], np.cumsum([len(t) for t in table])])

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        start, end = self._start[ids], self._start[ids + 1]
        sizes = end - start
        skip = np.repeat(start - (np.cumsum(sizes) - sizes), sizes)
        return self._bytes[skip + np.arange(len(skip))].tobytes().decode("utf-8", "replace")


class BytePairCodec:
    """Encoder of one vocabulary file (``tokenizer.json`` with byte-level BPE)."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        letters = byte_letters()
        ids = spec["model"]["vocab"]
        # Ranks: single bytes first, then the merges in their order.
        singles = [t for t in ids if len(t) == 1]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        rank = {t: r for r, t in enumerate(singles)}
        self._parts = [(r, r) for r in range(len(singles))]
        self._merged, self._id = {}, [ids[t] for t in singles]
        for left, right in merges:
            pair = rank[left], rank[right]
            whole = rank.setdefault(left + right, len(self._parts))
            if whole == len(self._parts):
                self._parts.append(pair)
                self._id.append(ids[left + right])
            self._merged.setdefault(pair, whole)
        self._n_single = len(singles)
        tokens = {_token_bytes(t, letters): r for t, r in rank.items()}
        self._length = [0] * len(tokens)
        self._shorter = [-1] * len(tokens)  # the longest token that starts this one
        self._longest = ahocorasick.Automaton()
        for token, r in tokens.items():
            self._length[r] = len(token)
            self._shorter[r] = next((tokens[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in tokens), -1)
        # The automaton looks through a node's branches in order of entry: common letters go first.
        for token, r in sorted(tokens.items(), key=lambda t: (t[1] < self._n_single, t[1])):
            self._longest.add_word(token.decode("latin-1"), r)
        self._longest.make_automaton()
        self._fits = _Memo(self._compatible)  # the pair-compatibility table
        self._pieces, self._chunks = _Memo(self._piece_ids), _Memo(self._encode_chunk)
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._added = {t: array("i", [i]).tobytes() for t, i in added.items()}
        self._split = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

    def _compatible(self, pair: int) -> bool:
        """Whether merging by rank leaves two tokens as neighbours; ``pair`` holds both.

        Takes the merges inside both back, latest first, and looks whether the tokens that
        then meet at the border would have been merged earlier.
        """
        left, right = divmod(pair, len(self._parts))
        before = len(self._parts)
        while True:
            if self._merged.get((left, right), before) < before:
                return False
            if max(left, right) < self._n_single:
                return True
            if left > right:
                before, left = left, self._parts[left][1]
            else:  # of equal merges the left one comes first
                before, right = right + 1, self._parts[right][0]

    def _encode_piece(self, piece: bytes) -> list[int]:
        text, n = piece.decode("latin-1"), len(piece)
        length, shorter, fits, pairs = self._length, self._shorter, self._fits, len(self._parts)
        taken = [token for _, token in self._longest.iter_long(text)]
        good = 1
        while good < len(taken) and fits[taken[good - 1] * pairs + taken[good]]:
            good += 1
        if good < len(taken):  # go on from the first pair that would be merged otherwise
            token = taken[good]
            del taken[good:]
            at = sum(length[t] for t in taken)
            open_at = bytearray(b"\1") * (n + 1)  # 0: no encoding of the rest starts here
            while at < n:
                last = taken[-1] if taken else -1
                while token >= 0 and not (open_at[at + length[token]] and (last < 0 or fits[last * pairs + token])):
                    token = shorter[token]
                if token >= 0:
                    taken.append(token)
                    at += length[token]
                    token = next(self._longest.iter_long(text, at))[1] if at < n else -1
                else:
                    open_at[at] = 0
                    at -= length[taken.pop()]
                    token = shorter[last]
        return [self._id[t] for t in taken]

    def _piece_ids(self, piece: str) -> bytes:
        return array("i", self._encode_piece(piece.encode("utf-8", "surrogatepass"))).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        if chunk.isalpha():  # a single piece, remembered as a chunk only
            return self._piece_ids(" " + chunk)
        return b"".join(map(self._pieces.__getitem__, PIECES.findall(" " + chunk)))

    def _encode_plain(self, text: str) -> bytes:
        if AFTER_SPACE.search(text):
            return b"".join(map(self._pieces.__getitem__, PIECES.findall(text)))
        # Pieces always end before a single space, so the words between spaces can be kept whole.
        first, *rest = text.split(" ")
        return b"".join([*map(self._pieces.__getitem__, PIECES.findall(first)), *map(self._chunks.__getitem__, rest)])

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as the bytes of an int32 array."""
        parts = [text]
        if self._split is not None and any(t in text for t in self._added):
            parts = self._split.split(text)
        return b"".join([self._added[p] if p in self._added else self._encode_plain(p) for p in parts])


_codecs: dict[int, BytePairCodec] = {}


def _codec(spec: Broadcast) -> BytePairCodec:
    """The codec of this Python worker, built once."""
    key = hash(spec.value)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec(spec.value)
    return _codecs[key]


def _token_bytes_only(table: Broadcast) -> TokenBytes:
    """The decoder.  A worker that encoded before gives up its encoder, which is a hundred times as large."""
    _codecs.clear()
    return table.value


def _vocabulary(tokenizer: str) -> str:
    with open(tokenizer, encoding="utf-8") as f:
        return f.read()


def encode_text(df: DataFrame, tokenizer: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as ``array<int>``; none for null or empty texts.

    ``tokenizer`` is the path of the vocabulary file on the driver.  Special tokens written
    out in a text get their own id.
    """
    spec = df.sparkSession.sparkContext.broadcast(_vocabulary(tokenizer))

    def encode(texts: pa.Array) -> pa.Array:
        codec, ids, ends = _codec(spec), bytearray(), np.zeros(len(texts) + 1, np.int32)
        for i, text in enumerate(texts):  # one at a time, so that a batch of long texts is not held twice
            ids += codec.encode(text.as_py() or "")
            ends[i + 1] = len(ids) // 4
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(ids, np.int32)))

    return df.withColumn(into, F.arrow_udf(encode, "array<int>")(text))


def decode_ids(df: DataFrame, tokenizer: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the text of the token ids in ``ids``; an empty text for null or no ids."""
    table = df.sparkSession.sparkContext.broadcast(TokenBytes(_vocabulary(tokenizer)))

    def decode(rows: pa.Array) -> pa.Array:
        codec = _token_bytes_only(table)
        flat, offsets = np.asarray(rows.values), np.asarray(rows.offsets)
        spans = [*zip(offsets[:-1], offsets[1:])]
        blocks = [pa.array([codec.decode(flat[a:b]) for a, b in spans[i : i + BATCH]], pa.string()) for i in range(0, len(spans), BATCH)]
        return pa.concat_arrays(blocks or [pa.array([], pa.string())])

    whole = F.coalesce(F.col(ids), F.array().cast("array<int>"))
    return df.withColumn(into, F.arrow_udf(decode, "string")(whole))

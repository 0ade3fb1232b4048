"""Exact byte-level BPE encoding in linear time, and decoding by an offset table.

An Aho-Corasick automaton finds the longest token at every byte of a word. The
encoder takes it if it can follow the previous token, which a table of
compatible pairs tells; else it tries the next shorter token, and when none
fits it steps back over the previous one and never enters that position again.
Two neighbours are compatible when merging their concatenation gives the same
two tokens, so the result equals that of applying all merges in order.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The published pre-token pattern of byte-level BPE.
WORD_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_WORDS = 400_000
CACHED_LENGTH = 64


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteBPE:
    """A byte-level BPE vocabulary in the JSON form of the tokenizers library."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        vocabulary, symbols = spec["model"]["vocab"], _byte_symbols()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for content, token in vocabulary.items():
            self.tokens[token] = bytes(symbols[c] for c in content)
        self._ids = {value: token for token, value in enumerate(self.tokens) if value}
        for content, token in special.items():
            self.tokens[token] = content.encode()
        self._special = special
        self._split_special = (regex.compile("(" + "|".join(
            map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None)
        self._merged: dict[tuple[int, int], int] = {}
        self._order = list(range(len(self.tokens)))
        self._halves = [(token, token) for token in range(len(self.tokens))]
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (vocabulary[x] for x in (merge.split(" ") if isinstance(merge, str) else merge))
            token = self._ids[self.tokens[left] + self.tokens[right]]
            self._merged[left, right] = rank
            self._order[token] = rank
            self._halves[token] = (left, right)
        for value, token in self._ids.items():
            if len(value) == 1:
                self._order[token] = -1
        self._automaton = ahocorasick.Automaton()
        for value, token in self._ids.items():
            self._automaton.add_word(value.decode("latin-1"), (len(value) - 1, token))
        self._automaton.make_automaton()
        self._compatible: dict[tuple[int, int], bool] = {}
        self._shorter: dict[int, int] = {}
        self._words = _WordCache(self)
        self._find = regex.compile(WORD_PATTERN).findall
        lengths = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))
        self._lengths, self._starts = lengths, np.cumsum(lengths) - lengths
        self._bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.decimal = list(map(str, range(len(self.tokens))))

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; special tokens spelt out in it are taken as such."""
        if not text:
            return np.zeros(0, np.int32)
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
        word = self._words.__getitem__
        if self._split_special is None or not any(s in text for s in self._special):
            return np.frombuffer(b"".join(map(word, self._find(text))), np.int32)
        parts = []
        for i, part in enumerate(self._split_special.split(text)):
            parts.extend([np.int32(self._special[part]).tobytes()] if i % 2 else map(word, self._find(part)))
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        if not len(ids):
            return ""
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        place = np.arange(ends[-1]) + np.repeat(self._starts[ids] - (ends - lengths), lengths)
        return self._bytes[place].tobytes().decode("utf-8", "replace")

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one pre-token."""
        whole = self._ids.get(word)
        if whole is not None and (len(word) == 1 or self._halves[whole][0] != whole):
            return [whole]
        longest = [0] * len(word)
        for end, (before, token) in self._automaton.iter(word.decode("latin-1")):
            longest[end - before] = token
        size, at, found, closed = len(word), 0, [], set()
        lengths, compatible = self.tokens, self._compatible
        token = longest[0]
        while at < size:
            end = at + len(lengths[token])
            fits = end not in closed
            if fits and found:
                pair = (found[-1], token)
                fits = compatible.get(pair)
                if fits is None:
                    fits = compatible[pair] = self._can_follow(*pair)
            if fits:
                found.append(token)
                at = end
                if at < size:
                    token = longest[at]
                continue
            token = self._next_shorter(token)
            while token < 0:  # nothing fits here: give up the previous token
                closed.add(at)
                last = found.pop()
                at -= len(lengths[last])
                token = self._next_shorter(last)
        return found

    def _next_shorter(self, token: int) -> int:
        """The longest token that is a proper prefix of this one, or -1."""
        known = self._shorter.get(token)
        if known is None:
            value = self.tokens[token]
            known = next((self._ids[value[:n]] for n in range(len(value) - 1, 0, -1) if value[:n] in self._ids), -1)
            self._shorter[token] = known
        return known

    def _can_follow(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens leaves the border between them.

        Undo the merges of the two tokens from the latest to the earliest. The
        border would have been merged away if the two pieces that touch it
        ever form a merge that comes before the one undone last.
        """
        undone = len(self._merged)
        while True:
            rank = self._merged.get((left, right))
            if rank is not None and rank < undone:
                return False
            a, b = self._order[left], self._order[right]
            if a < 0 and b < 0:
                return True
            if a > b:
                undone, left = a, self._halves[left][1]
            else:
                undone, right = b + 1, self._halves[right][0]


class _WordCache(dict):
    """Encoded ids of the words seen lately, as bytes."""

    def __init__(self, codec: ByteBPE) -> None:
        super().__init__()
        self._codec = codec

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self._codec.encode_word(word.encode("utf-8", "replace")), np.int32).tobytes()
        if len(word) <= CACHED_LENGTH:
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def _codec(definition: str) -> ByteBPE:
    return ByteBPE(definition)


def read_definition(path: str | None = None) -> str:
    """A tokenizer file; ``path`` defaults to byte_bpe_50k.json in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(documents: DataFrame, text_column: str = "text", ids_column: str = "token_ids",
                     path: str | None = None) -> DataFrame:
    """``documents`` with the token ids of each whole text (null: none) as array<int>."""
    return _mapped(documents, text_column, ids_column, T.ArrayType(T.IntegerType()), path,
                   lambda codec, text: codec.encode(text))


def decode_documents(documents: DataFrame, ids_column: str = "token_ids", text_column: str = "text",
                     path: str | None = None) -> DataFrame:
    """``documents`` with the text of each id list (null: empty); replaces ``text_column``."""
    return _mapped(documents, ids_column, text_column, T.StringType(), path,
                   lambda codec, ids: codec.decode(np.array(ids or [], np.int32)))


def round_trip_digests(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       path: str | None = None) -> DataFrame:
    """Per document the id, ``n_tokens``, and SHA-256 of its ids and of their decoded text.

    Encoding and decoding share one pass, so no id list leaves the task.
    ``ids_sha256`` covers the decimal ids joined by commas. Null texts count as
    empty; rows keep null and repeated ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_definition(path))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for value in batch.column(1):
                ids = codec.encode(value.as_py())
                counts.append(len(ids))
                joined = ",".join(map(codec.decimal.__getitem__, ids.tolist()))
                ids_digests.append(hashlib.sha256(joined.encode()).hexdigest())
                text_digests.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()),
                 pa.array(text_digests, pa.string())],
                [id_column, "n_tokens", "ids_sha256", "decoded_sha256"])

    key = documents.select(id_column).schema[0]
    schema = T.StructType([key, T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids_sha256", T.StringType()),
                           T.StructField("decoded_sha256", T.StringType())])
    return documents.select(id_column, F.col(text_column)).mapInArrow(digest, schema)


def _mapped(rows: DataFrame, source: str, target: str, kind: T.DataType, path: str | None,
            convert: Callable) -> DataFrame:
    """``rows`` with ``target`` computed from ``source``, other columns as they are."""
    shared = rows.sparkSession.sparkContext.broadcast(read_definition(path))
    kept = [name for name in rows.columns if name != target]
    arrow_kind = pa.list_(pa.int32()) if isinstance(kind, T.ArrayType) else pa.string()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            made = pa.array([convert(codec, value.as_py()) for value in batch.column(batch.num_columns - 1)],
                            arrow_kind)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], [*kept, target])

    schema = T.StructType([*rows.select(*kept).schema, T.StructField(target, kind)])
    return rows.select(*kept, F.col(source).alias("__source")).mapInArrow(apply, schema)

"""Byte-pair encoding and decoding that encodes shared passages once.

Texts are cut where a rolling hash of the last characters has a given form, so
equal passages give equal chunks wherever they stand.  The inside of a chunk,
from its first to its last certain split, is encoded once per task and reused.
What lies between the insides of two neighbours is encoded anew across their
join: at a certain split (a single blank between two other characters) the
pre-tokeniser divides whatever stands around it, so there the new encoding and
those on both sides agree, and the whole equals the encoding of the text in one
piece.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import common
from ledgerline.llm.common import pieces

VOCABULARY = "byte_bpe_50k.json"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
HASH_CHARS = 16
# A chunk ends where the top bits of the rolling hash are zero: about every 2,048 characters.
CHUNK_BITS = 11
# Values of a character's low byte for the rolling hash, from a multiplicative generator.
CHAR_VALUES = np.multiply.accumulate(np.full(256, 0x9E3779B97F4A7C15, np.uint64))
# A single blank between two characters that are no white space (U+00C0 to U+07FF holds none).
CERTAIN_SPLIT = re.compile("(?<=[!-~\u00c0-\u07ff]) (?=[!-~\u00c0-\u07ff])")
# What one task keeps for reuse: bytes of chunks, their ids included.
REUSED_BYTES = 24_000_000
# Ids that are decoded at once.
DECODED_IDS = 100_000


def byte_letters() -> dict[str, int]:
    """The printable stand-in of each byte in a byte-level vocabulary."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encodes and decodes with a byte-level BPE vocabulary, given as the JSON text of its file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = byte_letters()
        self.special_ids = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special_ids}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens=self.special_ids)
        self.special = re.compile("|".join(map(re.escape, self.special_ids))) if self.special_ids else None
        self.chunks: dict[str, tuple[str, np.ndarray, str] | None] = {}
        self.held = 0

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), np.int32)

    def _chunk(self, chunk: str) -> tuple[str, np.ndarray, str] | None:
        """Text before the first certain split, ids of the inside, text after the last; None without two splits."""
        if chunk in self.chunks:
            return self.chunks[chunk]
        found, first, last = None, CERTAIN_SPLIT.search(chunk), chunk.rfind(" ")
        while last > 0 and not CERTAIN_SPLIT.match(chunk, last):
            last = chunk.rfind(" ", 0, last)
        if first and first.start() < last:
            found = chunk[:first.start()], self._ids(chunk[first.start():last]), chunk[last:]
        # A character takes up to four bytes; the objects around the text and the ids take some hundred.
        size = 4 * len(chunk) + (found[1].nbytes if found else 0) + 500
        if self.held + size > REUSED_BYTES:
            self.chunks, self.held = {}, 0
        self.chunks[chunk] = found
        self.held += size
        return found

    def _segment(self, text: str) -> list[np.ndarray]:
        ids: list[np.ndarray] = []
        join: list[str] = []
        for chunk in chunks(text):
            if (inside := self._chunk(chunk)) is None:
                join.append(chunk)
                continue
            ids += [self._ids("".join([*join, inside[0]])), inside[1]]
            join = [inside[2]]
        return [*ids, self._ids("".join(join))]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; the vocabulary's own special strings become their ids."""
        ids, start = [], 0
        for mark in self.special.finditer(text) if self.special else ():
            ids += self._segment(text[start:mark.start()])
            ids.append(np.array([self.special_ids[mark[0]]], np.int32))
            start = mark.end()
        return np.concatenate(ids + self._segment(text[start:]))

    def decode(self, ids: np.ndarray) -> str:
        parts = [self.encoding.decode_bytes(ids[i:i + DECODED_IDS].tolist()) for i in range(0, len(ids), DECODED_IDS)]
        return b"".join(parts).decode("utf-8", "replace")


def chunks(text: str) -> list[str]:
    """Cut a text after each character where the rolling hash of the last ones says so."""
    if len(text) <= HASH_CHARS:
        return [text] if text else []
    data = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    sums = np.cumsum(CHAR_VALUES[data & 0xFF], dtype=np.uint64)
    rolling = (sums[HASH_CHARS:] - sums[:-HASH_CHARS]) * np.uint64(0xD6E8FEB86659FD93)
    cuts = np.flatnonzero(rolling >> np.uint64(64 - CHUNK_BITS) == 0) + HASH_CHARS + 1
    edges = [0, *cuts.tolist(), len(text)]
    return [text[i:j] for i, j in zip(edges, edges[1:]) if i < j]


def encode_documents(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ids array<int>, decoded string) for every row, in one pass without a shuffle.

    A null text is encoded as the empty one: no ids, and an empty decoded text.
    """

    def run(batches):
        codec = Codec(vocabulary)
        for batch in pieces(batches):
            ids = [codec.encode(x) for x in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0), "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                "decoded": pa.array(map(codec.decode, ids), pa.string())})

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
            .mapInArrow(run, f"id {kind}, ids array<int>, decoded string"))


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file's text, from `folder` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    return encode_documents(docs, vocabulary).select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded whole and decoded again."""
    return token_digests(common.documents(spark, base_dir), read_vocabulary())

"""Token ids of a corpus in a compact binary format.

A token table holds segments: runs of consecutive documents whose ids are
concatenated as little-endian integers of two bytes (four for vocabularies above
65,536). Document ends within a segment are Elias-Fano encoded in about
``2 + log2(mean length)`` bits each, and a select structure finds any of them
without decoding the others. Segments are rows of a Parquet table, so they are
committed as a whole, survive lost executors and can lie in any store that Spark
reads.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_ID = 2
# A segment is closed once it has this many ids; longer documents fill one alone.
SEGMENT_IDS = 2_000_000
# One of this many high bits' positions is kept for select.
SELECT_STEP = 64
# Words remembered by one worker; then it starts anew. Steps that only count tokens
# remember fewer, as their workers go on to other steps with the words in memory.
CACHED_WORDS = 2_000_000
COUNTED_WORDS = 200_000
TEXTS_AT_ONCE = 256

SEGMENT_SCHEMA = (
    "part int, segment int, n_docs long, n_ids long, id_bytes int, doc_ids binary, null_ids binary, ids binary, "
    "low_bits int, low binary, high binary, samples binary"
)


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence: low bits packed, high parts as gaps in unary."""

    size: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @staticmethod
    def encode(values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, int(values[-1] // np.uint64(n)).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()
        return EliasFano(n, low_bits, pack(low.ravel()), pack(high), ones[::SELECT_STEP].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """The ``i``-th value, from the nearest sample and a few bytes."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        at = int(np.frombuffer(self.samples, "<u4")[i // SELECT_STEP])
        left, byte = i % SELECT_STEP, at // 8
        word = self.high[byte] >> at % 8 << at % 8
        while left >= word.bit_count():
            left -= word.bit_count()
            byte += 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        place = 8 * byte + (word & -word).bit_length() - 1
        first = i * self.low_bits
        chunk = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8], "little")
        return (place - i) << self.low_bits | chunk >> first % 8 & (1 << self.low_bits) - 1

    def decode(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.size * self.low_bits, bitorder="little")
        low = bits.reshape(self.size, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (ones - np.arange(self.size) << self.low_bits) + low


class WordEncoder:
    """Ids of texts, each distinct word being tokenized once.

    For tokenizers whose tokens never cross white space and that lower-case their
    input, such as ``word_bpe_49k.json``. Texts that hold a special token's
    name, in upper or lower case, are tokenized as a whole: only the exact name is
    special, and lower-casing would make one of the others.
    """

    def __init__(self, path: str, most_words: int = CACHED_WORDS):
        self.tokenizer, self.most_words = Tokenizer.from_file(path), most_words
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        self.places: dict[bytes, int] = {}
        self.ends, self.ids, self.n_ids = np.zeros(1, np.int64), np.empty(0, np.uint32), 0

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode() for w in words]
        # Joined text is faster; it numbers words rightly if each is letters only.
        encoded = self.tokenizer.encode(" ".join(texts), add_special_tokens=False) if "".join(texts).isalpha() else None
        if encoded is None or encoded.word_ids[-1] != len(words) - 1:
            encoded = self.tokenizer.encode(texts, is_pretokenized=True, add_special_tokens=False)
        ends = self.n_ids + np.cumsum(np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words)))
        first = len(self.places)
        self.places.update(zip(words, range(first, first + len(words))))
        while len(self.ends) <= first + len(words):
            self.ends = np.resize(self.ends, 2 * len(self.ends) + 1024)
        while len(self.ids) < ends[-1]:
            self.ids = np.resize(self.ids, 2 * len(self.ids) + 4096)
        self.ends[first + 1 : first + len(words) + 1] = ends
        self.ids[self.n_ids : ends[-1]] = encoded.ids
        self.n_ids = int(ends[-1])

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text in UTF-8, without special tokens."""
        # lower() and split() of bytes know ASCII only, which changes no id.
        lower = [text.lower() for text in texts]
        special = {i for i, text in enumerate(lower) if any(s in text for s in self.special)}
        split = [[] if i in special else text.split() for i, text in enumerate(lower)]
        if len(self.places) > self.most_words:
            self._clear()
        new = set(chain.from_iterable(split)).difference(self.places)
        plain = [w for w in new if w.decode().isalpha()]
        for some in (plain, list(new.difference(plain))):
            for i in range(0, len(some), 1_000):
                self._learn(some[i : i + 1_000])
        return [
            np.array(self.tokenizer.encode(texts[i].decode(), add_special_tokens=False).ids, np.uint32) if i in special else self._ids(words)
            for i, words in enumerate(split)
        ]

    def _ids(self, words: list[bytes]) -> np.ndarray:
        at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        begins, lengths = self.ends[at], self.ends[at + 1] - self.ends[at]
        skipped = np.repeat(begins - np.cumsum(lengths) + lengths, lengths)
        return self.ids[skipped + np.arange(len(skipped))]


@lru_cache(maxsize=2)
def _encoder(path: str, most_words: int = CACHED_WORDS) -> WordEncoder:
    """One encoder per worker process; it keeps its words from task to task."""
    return WordEncoder(path, most_words)


def token_count(text: str, tokenizer: str) -> Column:
    """Number of token ids of a text column, without special tokens; 0 for null."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(tokenizer, COUNTED_WORDS)
        for texts in batches:
            bodies = [(t or "").encode() for t in texts]
            yield pd.Series([len(ids) for i in range(0, len(bodies), TEXTS_AT_ONCE) for ids in encoder.encode(bodies[i : i + TEXTS_AT_ONCE])], dtype="int64")

    return count(F.col(text))


def _segment(part: int, number: int, doc_ids: list[int | None], arrays: list[np.ndarray], id_bytes: int) -> dict:
    ends = EliasFano.encode(np.cumsum([len(a) for a in arrays]))
    return {
        "part": part, "segment": number, "n_docs": len(arrays), "n_ids": sum(map(len, arrays)), "id_bytes": id_bytes,
        "doc_ids": np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        "null_ids": np.packbits([d is None for d in doc_ids]).tobytes(),
        "ids": np.concatenate(arrays).astype(f"<u{id_bytes}").tobytes(),
        "low_bits": ends.low_bits, "low": ends.low, "high": ends.high, "samples": ends.samples,
    }


def write_token_table(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, id_column: str = "doc_id", text: str = "text", partitions: int | None = None) -> None:
    """Tokenizes every whole text and writes the token table ``path``.

    Documents follow each other by ascending id (null ids first, equal ids by a hash
    of the text), each ended by ``end_id``. A null text is an empty one. Extra columns
    are ignored; an empty table gives a token table without segments.
    """
    columns = ["part", "segment", "n_docs", "n_ids", "id_bytes", "doc_ids", "null_ids", "ids", "low_bits", "low", "high", "samples"]
    kinds = {**{c: pa.binary() for c in columns}, **{c: pa.int32() for c in ("part", "segment", "id_bytes", "low_bits")}, "n_docs": pa.int64(), "n_ids": pa.int64()}
    schema = pa.schema([(c, kinds[c]) for c in columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number, held = _encoder(tokenizer), TaskContext.get().partitionId(), 0, 0
        id_bytes = 2 if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else 4
        ids, arrays = [], []
        close = lambda: pa.RecordBatch.from_pylist([_segment(part, number, ids, arrays, id_bytes)], schema)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                found = encoder.encode([body or b"" for body in some.column(1).cast(pa.binary()).to_pylist()])
                for doc_id, own in zip(some.column(0).to_pylist(), found):
                    ids.append(doc_id)
                    arrays.append(np.append(own, np.uint32(end_id)).astype(f"<u{id_bytes}"))
                    held += len(own) + 1
                    if held >= SEGMENT_IDS:
                        yield close()
                        ids, arrays, number, held = [], [], number + 1, 0
        if arrays:
            yield close()

    tie = F.xxhash64(text)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"), tie.alias("tie"))
    partitions = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(partitions, "doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    ordered.mapInArrow(run, SEGMENT_SCHEMA).write.parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token table, from its segments.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the unsigned CRC-32 of its ids as little-endian 32-bit integers.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One small row per segment of millions of ids.
    before = F.sum("n_ids").over(Window.orderBy("part", "segment")) - F.col("n_ids")
    starts = segments.select("part", "segment", "n_ids").select("part", "segment", before.alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = row["n_docs"]
                ends = EliasFano(n, row["low_bits"], row["low"], row["high"], row["samples"]).decode()
                begins = np.append(0, ends[:-1])
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                sums = [crc32(ids[a:b]) for a, b in zip(begins, ends)]
                missing = np.unpackbits(np.frombuffer(row["null_ids"], np.uint8), count=n).astype(bool)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, row["part"], np.int32)), pa.array(np.full(n, row["segment"], np.int32)),
                        pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=missing), pa.array(begins), pa.array(ends - begins), pa.array(sums, pa.int64()),
                    ],
                    ["part", "segment", "doc_id", "inside", "n_tokens", "ids_crc32"],
                )

    found = segments.mapInArrow(run, "part int, segment int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "segment"]).select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

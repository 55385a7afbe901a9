"""Token ids of a corpus as wavelet matrices, one per shard.

Documents are range-sorted by id and encoded; each run of about ``shard_tokens`` ids becomes
one wavelet matrix: a bit-plane per bit of an id, where each plane's zeros and then its ones
set the order of the next. With running counts of ones, a matrix answers which id stands at a
place, how often an id occurs before a place, and where its n-th occurrence is, without being
unpacked. A shard is one row of a Parquet table (shard, doc_ids, lengths, index), so Spark
commits the files, on any storage, also when tasks are repeated.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.encoding import text_encoder

#: Bits between two running counts of ones.
_STEP = 512

_SHARD = "shard long, doc_ids array<long>, lengths array<long>, index binary"
_DOCUMENT = "shard long, doc_id long, within long, n_tokens long, ids_crc32 long"


class WaveletMatrix:
    """Ids with access, counting and occurrence lookup over bit-planes."""

    def __init__(self, size: int, zeros: np.ndarray, planes: np.ndarray, ones: np.ndarray) -> None:
        self.size, self.zeros, self.planes, self.ones = size, zeros, planes, ones

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max(initial=0)).bit_length())
        padded = -(-max(len(ids), 1) // _STEP) * _STEP // 8
        planes, zeros = np.zeros((bits, padded), dtype=np.uint8), np.zeros(bits, dtype=np.int64)
        for level in range(bits):
            one = (ids & ids.dtype.type(1 << (bits - 1 - level))) != 0
            packed = np.packbits(one)
            planes[level, :len(packed)] = packed
            low = ids[~one]
            zeros[level], ids = len(low), np.concatenate([low, ids[one]])
        return cls(len(one), zeros, planes, cls._running(planes))

    @staticmethod
    def _running(planes: np.ndarray) -> np.ndarray:
        ones = np.bitwise_count(planes.view(np.uint64)).reshape(len(planes), -1, _STEP // 64).sum(axis=2)
        return np.concatenate([np.zeros((len(planes), 1), dtype=np.int64), np.cumsum(ones, axis=1)], axis=1)

    def to_bytes(self) -> bytes:
        head = np.array([self.size, len(self.zeros), *self.zeros], dtype="<i8")
        return head.tobytes() + self.ones.astype("<u4").tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        size, bits = np.frombuffer(data, dtype="<i8", count=2).tolist()
        zeros = np.frombuffer(data, dtype="<i8", count=bits, offset=16)
        steps, at = -(-max(size, 1) // _STEP), 16 + 8 * bits
        ones = np.frombuffer(data, dtype="<u4", count=bits * (steps + 1), offset=at).reshape(bits, -1)
        planes = np.frombuffer(data, dtype=np.uint8, offset=at + ones.nbytes).reshape(bits, -1)
        return cls(size, zeros, planes, ones)

    def _rank(self, level: int, place: int) -> int:
        """Ones of a plane before a place."""
        step = place // _STEP
        rest = np.unpackbits(self.planes[level, step * _STEP // 8:-(-place // 8)], count=place - step * _STEP)
        return int(self.ones[level, step]) + int(rest.sum())

    def access(self, place: int) -> int:
        """The id at a place."""
        value = 0
        for level, zeros in enumerate(self.zeros.tolist()):
            one = int(self.planes[level, place >> 3]) >> (7 - (place & 7)) & 1
            before = self._rank(level, place)
            place = zeros + before if one else place - before
            value = value << 1 | one
        return value

    def _span(self, token: int, end: int) -> tuple[int, int]:
        first, last = 0, end
        if token >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros.tolist()):
            a, b = self._rank(level, first), self._rank(level, last)
            one = token >> (len(self.zeros) - 1 - level) & 1
            first, last = (zeros + a, zeros + b) if one else (first - a, last - b)
        return first, last

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of an id, in all or before a place."""
        first, last = self._span(token, self.size if end is None else end)
        return last - first

    def select(self, token: int, n: int) -> int:
        """The place of an id's n-th occurrence, from 0; -1 if there are fewer."""
        if not 0 <= n < self.count(token):
            return -1
        low, high = 0, self.size
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(token, middle) > n else (middle, high)
        return low

    def decode(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.size, dtype=np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for level in range(len(self.zeros) - 1, -1, -1):
            one = np.unpackbits(self.planes[level], count=self.size).view(bool)
            above = np.empty_like(ids)
            above[~one] = ids[:self.zeros[level]]
            above[one] = ids[self.zeros[level]:] | ids.dtype.type(1 << (len(self.zeros) - 1 - level))
            ids = above
        return ids


def encode(texts: pa.Array, tokenizer_file: str, end_id: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of the texts as (first, last + 1, ids, ids per text), each text with its end id, for
    tokenizers that drop white space and lower-case letters."""
    return text_encoder(tokenizer_file, spaces=False).encode(texts, end_id)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """How many ids a text has, with its end id. A null text is as an empty one: 1."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0, dtype=np.int64), *(n for *_, n in encode(texts, tokenizer_file, end_id=0))]))
    return count(text)


def write_token_index(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      shard_tokens: int = 1 << 22) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the shards to a new ``path``, in
    ascending order of doc_id.

    A null text is as an empty one: just the end id. Null ids come first; rows of equal id are
    all kept, in order of their texts' hashes. A text is never cut: one longer than
    ``shard_tokens`` makes a larger shard. No documents give a table without rows.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def shard() -> pa.RecordBatch:
            ids = np.concatenate([h[2] for h in held])
            ids = ids.astype(np.uint16) if ids.max() < 1 << 16 else ids
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([pa.concat_arrays([h[0] for h in held]).to_pylist()], pa.list_(pa.int64())),
                 pa.array([np.concatenate([h[1] for h in held])], pa.list_(pa.int64())),
                 pa.array([WaveletMatrix.build(ids).to_bytes()], pa.binary())], ["shard", "doc_ids", "lengths", "index"])

        for batch in batches:
            for i, j, ids, lengths in encode(batch.column(1), tokenizer_file, end_id):
                held.append((batch.column(0).slice(i, j - i), lengths, ids))
                size += len(ids)
                if size >= shard_tokens:
                    yield shard()
                    number, held, size = number + 1, [], 0
        if held:
            yield shard()

    (docs.select(F.col("doc_id").cast("long"), "text").withColumn("place", F.xxhash64("text"))
     .repartitionByRange("doc_id", "place").sortWithinPartitions("doc_id", "place").select("doc_id", "text")
     .mapInArrow(shards, _SHARD).write.option("compression", "zstd").parquet(path))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a written index, from its files alone: doc_id, start (ids of all
    documents before it), n_tokens and ids_crc32 (of its ids as little-endian 32-bit integers)."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, doc_ids, lengths, index in zip(*(batch.column(i) for i in range(4))):
                data = memoryview(WaveletMatrix.from_bytes(index.as_buffer()).decode().astype("<u4")).cast("B")
                lengths = lengths.values.to_numpy(zero_copy_only=False)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(data[4 * (b - n):4 * b]) for b, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(lengths), shard.as_py())), doc_ids.values, pa.array(ends - lengths),
                     pa.array(lengths), pa.array(sums, pa.int64())],
                    ["shard", "doc_id", "within", "n_tokens", "ids_crc32"])

    table = spark.read.schema(_SHARD).parquet(path)
    # One narrow row per shard.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    begins = (table.select("shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
              .select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("begins")))
    return (table.mapInArrow(documents, _DOCUMENT).join(begins, "shard")
            .select("doc_id", (F.col("begins") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))

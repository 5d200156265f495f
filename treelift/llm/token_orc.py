"""Token ids of documents as ORC files, in ascending id order.

ORC stores the ids with integer run-length encoding in stripes that tasks read in
parallel. Row indexes and a Bloom filter on the document id let a reader skip the
stripes and row groups that hold none of the documents it looks for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from treelift.llm.common import tokenizer_file
from treelift.llm.word_memo import WordMemo
from treelift.session import ship_package, work_folder
from treelift.sources.tables import read_table

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
# Texts encoded at once.
GROUP = 256
# New words that the library is given at once: what it returns is far larger than the ids.
WORDS = 4096

# Marks that end a word as a token run of their own. The apostrophe isn't one, as it begins endings such as 's.
_MARKS = ".,;:!?*$%#&|()[]{}<>/\\\"@+=~^-"

_memos: dict[int, WordMemo] = {}


class WordEncoder:
    """Token ids of distinct words, each as little-endian 32-bit integers.

    A word of letters and the marks behind it never share a token, so its letters are
    encoded once, whichever marks follow. ``capacity`` bounds the characters kept: when
    half of it is new, what was not asked for since the last time goes.
    """

    def __init__(self, tokenizer_json: str, capacity: int = 3_000_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Words of letters need no rules to be found, only the model, which writes each byte as one character:
        # visible ones as themselves, the others from code point 256 on.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Split("\n", "removed")
        self.written = np.arange(256, dtype="<u2")
        hidden = [byte for byte in range(256) if not (33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174)]
        self.written[hidden] = 256 + np.arange(len(hidden))
        space, self.written[10] = chr(self.written[32]), 10
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[at for token, at in vocabulary.items() if token[0] == space]] = True
        self.capacity, self.held = capacity, 0
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, words: list[str]) -> list[bytes]:
        stems = [word if word[1:].isalpha() else word.rstrip(_MARKS) for word in words]
        cut = [(stem, word[len(stem):]) if stem[1:].isalpha() else (word, "") for stem, word in zip(stems, words)]
        new = {stem for stem, _ in cut}.union(marks for _, marks in cut).difference(self.known)
        again = new & self.older.keys()
        self.known.update((part, self.older[part]) for part in again)
        plain = [part for part in new - again if part[:1] == " " and part[1:].isalpha()]
        self.known.update(zip(plain, self._letters(plain)))
        others = list(new.difference(self.known))
        for low in range(0, len(others), WORDS):
            found = self.tokenizer.encode_batch_fast(others[low:low + WORDS], add_special_tokens=False)
            self.known.update((part, np.array(e.ids, "<u4").tobytes()) for part, e in zip(others[low:low + WORDS], found))
        known = self.known
        ids = [known[stem] + known[marks] if marks else known[stem] for stem, marks in cut]
        self.held += sum(map(len, new))
        if self.held > self.capacity // 2:
            self.older, self.known, self.held = self.known, {}, 0
        return ids

    def _letters(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words of letters with a space in front, whose first token alone begins with that space."""
        lines = [self.written[np.frombuffer("\n".join(words[low:low + GROUP]).encode("utf-8"), np.uint8)].tobytes().decode("utf-16-le")
                 for low in range(0, len(words), GROUP)]
        ids = np.fromiter(chain.from_iterable(e.ids for e in self.letters.encode_batch_fast(lines, add_special_tokens=False)), "<u4")
        begins = [*(4 * np.flatnonzero(self.opens[ids])).tolist(), 4 * len(ids)]
        packed = ids.tobytes()
        return (packed[a:b] for a, b in zip(begins, begins[1:]))


def word_memo(tokenizer_json: str) -> WordMemo:
    """This process's memo for a byte-level tokenizer, for texts without special tokens."""
    key = hash(tokenizer_json)
    if key not in _memos:
        _memos[key] = WordMemo(WordEncoder(tokenizer_json))
    return _memos[key]


def text_ids(tokenizer_json: str, texts: list[str]) -> list[bytes]:
    """The ids that the tokenizers library gives each whole text, as little-endian 32-bit integers.

    A special token that a text spells out is that token. Such texts are encoded in one piece.
    """
    memo = word_memo(tokenizer_json)
    special = [at for at, text in enumerate(texts) if any(token in text for token in memo.encode.special)]
    if not special:
        return memo.ids_of(texts)
    apart = set(special)
    ids = iter(memo.ids_of([text for at, text in enumerate(texts) if at not in apart]))
    return [np.array(memo.encode.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() if at in apart else next(ids)
            for at, text in enumerate(texts)]


def _encode(tokenizer_json: str, end_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    end = np.array([end_id], "<u4").tobytes()
    segment, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        for low in range(0, len(batch), GROUP):
            part = batch.slice(low, GROUP)
            ids = [x + end for x in text_ids(tokenizer_json, [t or "" for t in part.column("text").to_pylist()])]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            ends = np.cumsum(sizes)
            tokens = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.record_batch(
                [part.column("doc_id"), tokens, pa.array(sizes), pa.array(before + ends - sizes), pa.array([segment] * len(part), pa.int32())],
                ["doc_id", "tokens", "n_tokens", "segment_start", "segment"])
            before += int(ends[-1])


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ORC files in ascending ``doc_id`` order.

    Each document ends with ``end_id``; a null or empty text is that id alone. Null
    ids come first, and rows that share an id are ordered by their text. Columns:
    doc_id, tokens, n_tokens, segment (the file's place in the order) and
    segment_start (ids before the document in its segment).
    """
    ship_package(docs.sparkSession)
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
               .select("doc_id", "text"))
    encoded = ordered.mapInArrow(lambda batches: _encode(tokenizer_json, end_id, batches),
                                 "doc_id long, tokens array<int>, n_tokens long, segment_start long, segment int")
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The token files' documents with ``start``: the ids of all documents before each one.

    ``doc_ids`` reads only these documents; the files' statistics and Bloom filters
    skip the stripes without them.
    """
    rows = spark.read.orc(path)
    # One row per file, so one task can sum them up.
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    segments = (rows.groupBy("segment").agg(F.sum("n_tokens").alias("held"))
                .select("segment", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before")))
    if doc_ids is not None:
        rows = rows.where(F.col("doc_id").isin(doc_ids))
    return rows.join(F.broadcast(segments), "segment").withColumn("start", F.col("before") + F.col("segment_start")).drop("before")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        ids, ends = np.asarray(tokens.flatten()).astype("<u4"), np.concatenate(([0], np.cumsum(np.asarray(tokens.value_lengths()))))
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
        yield pa.record_batch([batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                              ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_files(spark: SparkSession, folder: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Write all ``documents`` as token files and describe each document as read back from them."""
    path = work_folder(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file(tokenizer).decode("utf-8"))
    stored = read_token_files(spark, path)
    return stored.select("doc_id", "start", "tokens").mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")

"""Writes token ids as patched frame-of-reference blocks and reads them back.

A file is a Parquet file whose rows are segments.  A segment holds the ids of
some whole documents: their keys, where each one's ids end, and a payload of
blocks of up to 4096 ids with the byte offset of every block.  A block stores
its smallest id, then each id's distance from it in as many bits as nine out of
ten distances need; the others are patched from a list of exceptions (position
and distance) behind the packed bits.  Files are in ascending order of the
keys, and shard after shard their ids form one long sequence.

Each text is encoded whole by the ``tokenizers`` library, with an end id
behind it; null and empty texts have the end id alone.  Documents without a
key come first, and documents that share a key stand next to each other.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.llm.batches import TEXT, by_size
from moodline.llm.word_memo import WordMemo, once_per_worker
from moodline.session import ship_package

BLOCK = 4096
HEAD = struct.Struct("<IIII")  # ids, smallest id, bits of a distance, exceptions
SEGMENTS = ("shard int, segment int, first_id long, doc_ids array<long>, doc_ends array<long>, "
            "block_starts array<long>, payload binary")


def pack_block(ids: np.ndarray, share: float = 0.9) -> bytes:
    """One block of ids; ``share`` of the distances fit the packed width."""
    low = int(ids.min())
    delta = (ids - low).astype(np.uint32)
    bits = int(np.partition(delta, k := int(share * (len(ids) - 1)))[k]).bit_length()
    over = np.flatnonzero(delta >> bits) if bits < 32 else np.empty(0, np.int64)
    planes = np.unpackbits(delta.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return b"".join((HEAD.pack(len(ids), low, bits, len(over)), np.packbits(planes).tobytes(),
                     over.astype("<u2").tobytes(), delta[over].astype("<u4").tobytes()))


def unpack_block(data: bytes, at: int = 0) -> np.ndarray:
    """The ids of the block that starts at byte ``at``."""
    n, low, bits, exceptions = HEAD.unpack_from(data, at)
    at += HEAD.size
    size = (n * bits + 7) // 8
    planes = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * bits).reshape(n, bits)
    wide = np.zeros((n, 32), np.uint8)
    wide[:, :bits] = planes
    delta = np.packbits(wide, bitorder="little").view("<u4").astype(np.uint32)
    over = np.frombuffer(data, "<u2", exceptions, at + size)
    delta[over] = np.frombuffer(data, "<u4", exceptions, at + size + 2 * exceptions)
    return delta + np.uint32(low)


def pack(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """All blocks of a sequence of ids, and where each one starts."""
    blocks = [pack_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    return b"".join(blocks), np.cumsum([0, *map(len, blocks)])[:-1].tolist()


def unpack(payload: bytes, starts: list[int], first: int, end: int) -> np.ndarray:
    """The ids from ``first`` to before ``end``; only their blocks are read."""
    blocks = [unpack_block(payload, at) for at in starts[first // BLOCK:-(-end // BLOCK)]]
    skip = first // BLOCK * BLOCK
    return np.concatenate([*blocks, np.empty(0, np.uint32)])[first - skip:end - skip]


def spaced(words: pa.Array) -> str:
    """One text of all words, with a space between them."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py()


class Encoder:
    """Whole texts to ids.

    For a tokenizer that lower-cases, cuts texts into runs of letters, single
    digits and runs of other signs and drops white space, as ``word_bpe`` files
    do, each distinct word between white space is cut once per call and each
    distinct run is encoded once.  Words that spell out a special token, or hold
    a combining mark or a character that Python does not know yet, and texts of
    any other tokenizer, are encoded in one piece.
    """

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    # The runs of that pattern in lower-case text, and the single spaces between words.
    RUNS = re.compile(r"'(?:[stmd]|re|ve|ll)|[^\W\d_]+|\d|(?:[^\w\s]|[_\x1c-\x1f])+| ")
    ASCII_RUNS = re.compile(r"'(?:[stmd]|re|ve|ll)|[a-z]+|[0-9]|[^a-z0-9 \t-\r]+| ")
    WORD_END = 2**32 - 1  # stands behind the ids of a word; no token has this id

    def __init__(self, data: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(data)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [t.content for t in added]
        self.by_run = self.cuts_runs(json.loads(data)) and not any(t.normalized or re.search(r"\s", t.content) for t in added)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_run = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_run[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.memo = WordMemo(self.encode_runs)
        self.memo.known[" "] = self.joined([[]])  # stays known, as every look-up has spaces
        self.plain: set[str] = set()  # characters that may be cut

    @classmethod
    def cuts_runs(cls, file: dict) -> bool:
        steps = [(file.get(k) or {}).get(v) or [] for k, v in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
        return ([x["type"] for x in steps[0]] == ["NFC", "Replace", "Lowercase"]
                and [x["type"] for x in steps[1]] == ["Split", "ByteLevel"]
                and steps[1][0]["pattern"] == {"Regex": cls.PATTERN}
                and file["model"].get("end_of_word_suffix") == "</w>")

    def whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def joined(self, ids: list[list[int]]) -> bytes:
        """The ids of some words, each with the word end behind it."""
        return b"".join(np.array([*x, self.WORD_END], np.uint32).tobytes() for x in ids)

    def encode_runs(self, runs: list[str]) -> list[bytes]:
        """The ids of each run; the library reads all runs as one text, where a run's last token tells its end."""
        ids = np.array(self.whole([" ".join(runs)])[0], np.uint32)
        ends = (4 * np.flatnonzero(self.ends_run[ids]) + 4).tolist()
        if len(ends) != len(runs):  # a vocabulary that lacks signs
            return [np.array(x, np.uint32).tobytes() for x in self.whole(runs)]
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def in_one_piece(self, words: pa.Array) -> np.ndarray:
        """Which words the library must see as they are."""
        text = spaced(words)
        new = set() if text.isascii() else set(text) - self.plain
        marks = {c for c in new if unicodedata.category(c) == "Cn" or unicodedata.combining(c)}
        self.plain |= new - marks
        odd = [s for s in self.special if s in text] + sorted(marks)
        if not odd:
            return np.zeros(len(words), bool)
        search = re.compile("|".join(map(re.escape, odd))).search
        return np.array([search(w) is not None for w in words.to_pylist()])

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in some order, and where those of each word start and end."""
        kind = np.where(pc.string_is_ascii(words).to_numpy(zero_copy_only=False), 0, 1)
        kind[self.in_one_piece(words)] = 2
        found = []
        for k, runs in enumerate((self.ASCII_RUNS, self.RUNS)):
            text = spaced(words.filter(pa.array(kind == k)))
            if k:
                # "Σ" is the one letter whose lower case depends on its place in a word; the library does not look there.
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
            if (kind == k).any():
                found += self.memo.look_up([runs.findall(text.lower() + " ")])[0]
        found.append(self.joined(self.whole(words.filter(pa.array(kind == 2)).to_pylist())))
        ids = np.frombuffer(b"".join(found), np.uint32)
        ends = np.empty(len(words), np.int64)
        starts = np.empty(len(words), np.int64)
        order = np.argsort(kind, kind="stable")
        ends[order] = at = np.flatnonzero(ids == self.WORD_END)
        starts[order] = np.r_[0, at + 1][:-1]
        return ids, starts, ends

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another and each with ``end_id`` behind it, and where each text's ids end."""
        texts = texts.fill_null("")
        if not self.by_run:
            found = [np.array([*x, end_id], np.uint32) for x in self.whole(texts.to_pylist())]
            return np.concatenate(found), np.cumsum([len(x) for x in found])
        cut = pc.ascii_split_whitespace(texts)
        words = cut.flatten().dictionary_encode()
        ids, starts, ends = self.encode_words(words.dictionary)
        # The end id is one more word, behind the last one of each text.
        ids, starts, ends = np.r_[ids, np.uint32(end_id)], np.r_[starts, len(ids)], np.r_[ends, len(ids) + 1]
        text_ends = np.cumsum(pc.list_value_length(cut).to_numpy())
        used = np.insert(words.indices.to_numpy(), text_ends, len(starts) - 1)
        sizes = (ends - starts)[used]
        after = np.cumsum(sizes)
        places = np.repeat(starts[used] - after + sizes, sizes)
        places += np.arange(len(places))
        return ids[places], after[text_ends + np.arange(len(text_ends))]


def write_tokens(
    df: DataFrame, tokenizer: bytes, path: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text and write the ids to new files under ``path``, in ascending order of ``key``."""
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer)
    name = sha256(tokenizer).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker(("token blocks", name), lambda: Encoder(shared.value))
        shard, segment, first = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for part in by_size(batch, TEXT, 4 << 20):
                ids, ends = encoder.encode(part.column(TEXT), end_id)
                payload, starts = pack(ids)
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard], pa.int32()), pa.array([segment], pa.int32()), pa.array([first], pa.int64()),
                    pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    pa.array([ends], pa.list_(pa.int64())), pa.array([starts], pa.list_(pa.int64())),
                    pa.array([payload], pa.binary()),
                ], ["shard", "segment", "first_id", "doc_ids", "doc_ends", "block_starts", "payload"])
                segment, first = segment + 1, first + len(ids)

    ordered = df.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias(TEXT))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SEGMENTS).write.parquet(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the files of ``path`` back: per document ``start``, ``n_tokens`` and ``ids_crc32`` of its ids.

    ``start`` counts the ids of all documents before it.
    """
    ship_package(spark)
    segments = spark.read.parquet(path)
    n_ids = F.coalesce(F.element_at("doc_ends", -1), F.lit(0))
    # One row per shard, of which there are as many as tasks that wrote.
    shards = segments.select("shard", n_ids.alias("n")).groupBy("shard").agg(F.sum("n").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.array(row["doc_ends"], np.int64)
                starts = np.r_[0, ends[:-1]]
                ids = unpack(row["payload"], row["block_starts"], 0, int(ends[-1])).astype("<u4")
                checks = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(np.full(len(ends), row["shard"], np.int32)),
                    pa.array(starts + row["first_id"]), pa.array(ends - starts), pa.array(checks, pa.int64()),
                ], ["doc_id", "shard", "start", "n_tokens", "ids_crc32"])

    docs = segments.mapInArrow(run, "doc_id long, shard int, start long, n_tokens long, ids_crc32 long")
    return docs.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")

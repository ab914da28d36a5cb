"""Token-id files with a minimal perfect hash index for keyed access.

A data set is a list of shard files in ascending key order. A shard holds the
raw ids of its documents one after another, then the documents' start positions,
and an index from key to documents. The index is a minimal perfect hash: each
key has its own slot among exactly as many slots as there are keys. A slot keeps
a fingerprint of its key, so unknown keys are recognised, and where the key's
documents are. A lookup takes the same time however many documents there are.

File layout (little-endian): ``MAGIC``, payload of 2- or 4-byte ids, then NumPy
arrays back to back as listed in a JSON directory, the directory, its length (8
bytes) and ``MAGIC`` again.
"""

from __future__ import annotations

import bisect
import io
import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import hand_over_in_parts
from crashlens.session import saved, scratch_path
from crashlens.sources.tables import read_table

MAGIC = b"TOKIDS01"
NULL_KEY = np.uint64(0x6E756C6C6B657900)
CACHED_CHUNKS = 1_500_000  # about 300 MB


class ChunkEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct chunk once.

    Byte-level BPE splits a text before every single space that stands between
    two other characters, and encodes the parts on their own. So the ids of a text are
    those of its space-separated chunks, joined. Texts with other white space
    next to a space, or with a special token, are encoded whole.

    New chunks are encoded many at a time, as one text. Only a chunk's first token begins
    with a space, so these tokens show where each chunk's ids begin.
    """

    # Two searches with simple beginnings take a fifth of the time of one for both.
    AFTER_SPACE, BEFORE_SPACE = re.compile(r" \s"), re.compile(r"[^\S ] ")
    TOGETHER = 1_000

    def __init__(self, tokenizer_file: str, end_id: int | None = 0):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.end = b"" if end_id is None else np.array([end_id], self.dtype).tobytes()
        self.chunks: dict[str, bytes] = {}  # by what follows the space
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[number for token, number in vocabulary.items() if token.startswith("\u0120")]] = True  # stands for a space

    def _is_whole(self, text: str) -> bool:
        """Whether the text must be encoded whole."""
        return bool(text[0] == " " or text[-1] == " " or "<|" in text or self.AFTER_SPACE.search(text) or self.BEFORE_SPACE.search(text))

    def _encode(self, texts: list[str]) -> list[bytes]:
        encode = getattr(self.tokenizer, "encode_batch_fast", self.tokenizer.encode_batch)
        return [np.array(e.ids, self.dtype).tobytes() for e in encode(texts, add_special_tokens=False)]

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk, all but the first with the space before it."""
        parts = (" " * (i > 0) + " ".join(chunks[i:i + self.TOGETHER]) for i in range(0, len(chunks), self.TOGETHER))
        ids = b"".join(self._encode([*parts]))
        starts = [0, *(np.flatnonzero(self.spaced[np.frombuffer(ids, self.dtype)]) * self.dtype.itemsize).tolist(), len(ids)]
        return [ids[start:end] for start, end in pairwise(starts)]

    def __call__(self, text: str | None) -> bytes:
        """The ids of the whole text and the end id, as bytes; null counts as empty."""
        if not text:
            return self.end
        if self._is_whole(text):
            return self._encode([text])[0] + self.end
        first, *rest = text.split(" ")
        new = [*{*rest}.difference(self.chunks)]
        if len(self.chunks) + len(new) > CACHED_CHUNKS:
            self.chunks.clear()
            new = [*{*rest}]
        start, *ids = self._encode_chunks([first, *new])
        self.chunks.update(zip(new, ids, strict=True))
        return b"".join([start, *map(self.chunks.__getitem__, rest), self.end])


@lru_cache(1)
def task_encoder(tokenizer_file: str, end_id: int | None = 0) -> ChunkEncoder:
    """The encoder of this Python worker. Later tasks of the worker find the chunks of earlier ones."""
    return ChunkEncoder(tokenizer_file, end_id)


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit keys."""
    with np.errstate(over="ignore"):
        x = keys + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A minimal perfect hash over distinct 64-bit keys.

    On each level the keys left hash into a bit array; a key alone at its place
    stays there, the others go on to the next level. A key's slot is the number
    of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        sums = np.cumsum([0, *(int(bits.sum()) for bits in levels)])
        self.ranks = [np.cumsum(bits, dtype=np.int64) - 1 + base for bits, base in zip(levels, sums)]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            place = (mix(keys, len(levels)) % np.uint64(2 * len(keys))).astype(np.int64)
            alone = np.bincount(place, minlength=2 * len(keys)) == 1
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot. A key outside the set gets -1 or the slot of another."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            place = (mix(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[place]
            out[left[hit]] = ranks[place[hit]]
            left = left[~hit]
        return out


def key_codes(keys: pa.Array) -> np.ndarray:
    """Keys as unsigned 64-bit numbers; null has a code of its own."""
    codes = keys.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    nulls = keys.is_null().to_numpy(zero_copy_only=False)
    return np.where(nulls, NULL_KEY, mix(codes, 99)) if nulls.any() else mix(codes, 99)


def _index(codes: np.ndarray) -> dict[str, np.ndarray]:
    """The index arrays for the documents' key codes, equal ones being neighbours."""
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]]) if len(codes) else np.zeros(0, np.int64)
    keys = codes[first]
    table = PerfectHash.of(keys)
    slots = table.slots(keys)
    out = {"fingerprint": np.zeros(len(keys), "<u4"), "first": np.zeros(len(keys), "<i8"),
           "copies": np.zeros(len(keys), "<i8")}
    out["fingerprint"][slots] = (mix(keys, 77) >> np.uint64(32)).astype("<u4")
    out["first"][slots] = first
    out["copies"][slots] = np.diff(np.r_[first, len(codes)])
    return out | {f"level{i}": np.packbits(bits) for i, bits in enumerate(table.levels)} | {
        "sizes": np.array([len(bits) for bits in table.levels], "<i8")}


def write_shards(docs: DataFrame, folder: str, tokenizer_file: str, key: str = "doc_id",
                 text: str = "text", end_id: int = 0) -> DataFrame:
    """Encodes every text and writes shards in ascending key order; one row per shard.

    Nulls come first; rows with one key stay neighbours, in text order, and are all
    kept. Other columns are ignored. A retried task writes a new file, and only
    files that the returned rows name belong to the data set: save them before
    reading. Each task streams its ids to the file and holds 16 bytes a document.
    """
    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, store, path, codes, sizes = None, None, None, [], []
        low = high = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if encode is None:
                encode = task_encoder(tokenizer_file, end_id)
                system, root = fs.FileSystem.from_uri(folder)
                system.create_dir(root, recursive=True)
                path = f"{root}/{uuid.uuid4().hex}.ids"
                store = system.open_output_stream(path)
                store.write(MAGIC)
                low = batch.column(0)[0].as_py()
            for value in batch.column(1):
                ids = encode(value.as_py())
                store.write(ids)
                sizes.append(len(ids) // encode.dtype.itemsize)
            codes.append(key_codes(batch.column(0)))
            high = batch.column(0)[-1].as_py()
        if encode is None:
            return
        starts = np.cumsum([0, *sizes], dtype="<i8")
        arrays = {"starts": starts} | _index(np.concatenate(codes))
        directory = []
        for name, values in arrays.items():
            directory.append([name, values.dtype.str, len(values)])
            store.write(values.tobytes())
        directory = json.dumps({"ids": encode.dtype.str, "arrays": directory}).encode()
        store.write(directory + len(directory).to_bytes(8, "little") + MAGIC)
        store.close()
        yield pa.RecordBatch.from_pydict(
            {"file": [path.rpartition("/")[2]], "low": [low], "high": [high], "documents": [len(sizes)],
             "tokens": [int(starts[-1])]},
            schema=pa.schema([("file", pa.string()), *((n, pa.int64()) for n in ("low", "high", "documents", "tokens"))]))

    return ordered.mapInArrow(write, "file string, low long, high long, documents long, tokens long")


class Shard:
    """One shard file, opened for keyed access."""

    def __init__(self, folder: str, file: str):
        system, root = fs.FileSystem.from_uri(folder)
        self.store = system.open_input_file(f"{root}/{file}")
        end = self.store.size() - len(MAGIC)
        length = int.from_bytes(self.store.read_at(8, end - 8), "little")
        if self.store.read_at(len(MAGIC), end) != MAGIC:
            raise ValueError(f"{file} is not a complete token file")
        directory = json.loads(self.store.read_at(length, end - 8 - length))
        total = sum(np.dtype(kind).itemsize * size for _, kind, size in directory["arrays"])
        data = io.BytesIO(self.store.read_at(total, end - 8 - length - total))
        arrays = {name: np.frombuffer(data.read(np.dtype(kind).itemsize * size), kind)
                  for name, kind, size in directory["arrays"]}
        self.dtype, self.arrays = np.dtype(directory["ids"]), arrays
        self.table = PerfectHash([np.unpackbits(arrays[f"level{i}"], count=int(size)).astype(bool)
                                  for i, size in enumerate(arrays["sizes"])])

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key code its first document and number of documents (0 if unknown)."""
        slots = self.table.slots(codes)
        known = slots >= 0
        known[known] = self.arrays["fingerprint"][slots[known]] == (mix(codes[known], 77) >> np.uint64(32)).astype("<u4")
        return np.where(known, self.arrays["first"][slots], 0), np.where(known, self.arrays["copies"][slots], 0)

    def ids(self, document: int) -> np.ndarray:
        """The ids of one document."""
        start, end = self.arrays["starts"][document: document + 2]
        size = self.dtype.itemsize
        return np.frombuffer(self.store.read_at(int(end - start) * size, len(MAGIC) + int(start) * size), self.dtype)


def read_documents(keys: DataFrame, folder: str, shards: DataFrame, key: str = "doc_id") -> DataFrame:
    """Looks up every distinct key and returns (key, start, n_tokens, ids_crc32) of its documents.

    ``start`` counts the ids of all documents before this one, and the checksum is that
    of the ids as unsigned 32-bit little-endian numbers. Keys that no shard holds
    give no row. The driver holds one row per shard.
    """
    listed = sorted(shards.collect(), key=lambda s: (s["low"] is not None, s["low"] or 0, s["high"] or 0))
    files = [s["file"] for s in listed]
    bases = np.cumsum([0, *(s["tokens"] for s in listed)])
    highs = [-(2**63) if s["high"] is None else s["high"] for s in listed]
    names = [key, "start", "n_tokens", "ids_crc32"]
    schema = pa.schema([(name, pa.int64()) for name in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, shard, last = -1, None, object()
        for batch in batches:
            values, out = batch.column(0).to_pylist(), []
            places = [0 if v is None else bisect.bisect_left(highs, v) for v in values]
            codes = key_codes(batch.column(0))
            for place in sorted({*places}):
                if place == len(files):
                    continue
                if place != opened:
                    opened, shard = place, Shard(folder, files[place])
                rows = [i for i, p in enumerate(places) if p == place]
                for i, first, copies in zip(rows, *shard.find(codes[rows])):
                    if values[i] == last:
                        continue
                    last = values[i]
                    for document in range(first, first + copies):
                        ids = shard.ids(document)
                        out.append((values[i], int(bases[place] + shard.arrays["starts"][document]), len(ids),
                                    zlib.crc32(ids.astype("<u4").tobytes())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in (zip(*out) if out else [[]] * 4)], schema=schema)

    wanted = keys.select(F.col(key).cast("long").alias(key)).repartitionByRange(max(len(files), 1), key).sortWithinPartitions(key)
    return wanted.mapInArrow(read, ", ".join(f"`{name}` long" for name in names))


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def build_token_files(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Writes all documents as token-id shards and reads each back through the index."""
    hand_over_in_parts(spark)
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    folder = scratch_path(spark, "token-files")
    shards = saved(spark, write_shards(docs, folder, tokenizer_file or default_tokenizer()), "token-shards")
    return read_documents(docs, folder, shards)

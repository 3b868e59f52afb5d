"""Store token ids as binary shards: one concatenated id array each, with Elias-Fano encoded document offsets.

A folder contains ``shards/*.tok`` and a Parquet ``manifest`` with one row per shard. The shard layout
is little-endian: the header, the encoded document ids relative to the first, the encoded offsets from
0 to the token count, and the token ids. Only shards listed in the manifest are committed. The manifest
is written last and every task attempt uses unique file names, so task failures and retries are safe.
"""

from __future__ import annotations

import struct
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from sheettrail.llm.batches import (
    SLICE_BYTES,
    chunk_by_weight,
    share,
    text_bytes,
    iter_rows,
)
from sheettrail.llm.elias_fano import EliasFano
from sheettrail.llm.steps import deduplicate_by_key, get_shuffle_partitions, workspace
from sheettrail.llm.vocabulary import read_vocabulary
from sheettrail.sources.files import FileSystem

MAGIC = b"TOKEF1"
# Magic bytes, bytes per token id, first document id, and the byte sizes of the two encoded sequences.
HEADER = "<6sHqII"
HEADER_BYTES = struct.calcsize(HEADER)
SHARDS = "part bigint, file string, first_doc_id bigint, last_doc_id bigint, n_tokens bigint, crc32 bigint"
# Size limits for each batch of text split into words, and for each worker's word-to-ids cache.
BATCH_BYTES = 6 * 2**20
REMEMBERED_BYTES = 64 * 2**20
WORDS_PER_CALL = 256


class TokenEncoder:
    """Encodes texts as packed token ids using a ``tokenizers`` file, appending ``end_id`` to each text.

    ``by_word`` caches the ids of each distinct word per worker. It is several times faster, but only
    correct for tokenizers that discard whitespace and never use context across it.
    """

    def __init__(self, tokenizer_file: str, end_id: int, *, by_word: bool = False):
        self._definition = read_vocabulary(tokenizer_file).decode()
        max_id = max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._end = np.array([end_id], self.id_type).tobytes()
        self._by_word = by_word
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()
        self._tokenizer: Tokenizer | None = None

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each UTF-8 text in full, without the tokenizer's own special tokens, padding or truncation."""
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        encoded = (
            self._encode_by_word(texts)
            if self._by_word
            else map(self._encode_whole, texts)
        )
        return [ids + self._end for ids in encoded]

    def _encode_whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type).tobytes()

    def _encode_by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = word_lists.flatten().view(pa.binary()).dictionary_encode()
        hits = self._known.filter(pc.is_in(self._known["word"], words.dictionary))
        misses = self._encode_words(
            words.dictionary.filter(pc.invert(pc.is_in(words.dictionary, hits["word"])))
        )
        # Frequent words tend to be cached early, so evict the newer half when the cache is full.
        rows_to_keep = (
            self._known.num_rows // 2 if self._known.nbytes > REMEMBERED_BYTES else None
        )
        self._known = pa.concat_tables([self._known.slice(0, rows_to_keep), misses])
        lookup = pa.concat_tables([hits, misses])
        ids = (
            lookup["ids"]
            .combine_chunks()
            .take(pc.index_in(words.dictionary, lookup["word"]))
            .take(words.indices)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Table:
        packed = []
        for start in range(0, len(words), WORDS_PER_CALL):
            decoded = [
                word.decode(errors="replace")
                for word in words.slice(start, WORDS_PER_CALL).to_pylist()
            ]
            encoding = self._tokenizer.encode(
                decoded, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, self.id_type).tobytes()
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(decoded) + 1))
                * self.id_type.itemsize
            ).tolist()
            packed += [ids[begin:end] for begin, end in zip(offsets, offsets[1:])]
        return pa.table([words, packed], schema=self._known.schema)


class TokenShard:
    """Reader for one shard. Keeps only the encoded index in memory and reads token ids on demand."""

    def __init__(self, file: pa.NativeFile):
        header = struct.unpack(HEADER, file.read_at(HEADER_BYTES, 0))
        magic, id_bytes, self._first_doc_id, ids_size, bounds_size = header
        if magic != MAGIC:
            raise ValueError("This is not a token shard")
        self._file = file
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._doc_ids = EliasFano.from_bytes(file.read_at(ids_size, HEADER_BYTES))
        self._bounds = EliasFano.from_bytes(
            file.read_at(bounds_size, HEADER_BYTES + ids_size)
        )
        self._tokens_at = HEADER_BYTES + ids_size + bounds_size

    def __len__(self) -> int:
        return len(self._doc_ids)

    def __getitem__(self, index: int) -> tuple[int, int, np.ndarray]:
        """Return the id, token offset within the shard, and token ids of the document at ``index``."""
        start = self._bounds[index]
        end = self._bounds[index + 1]
        width = self._id_type.itemsize
        ids = np.frombuffer(
            self._file.read_at((end - start) * width, self._tokens_at + start * width),
            self._id_type,
        )
        return self._first_doc_id + self._doc_ids[index], start, ids

    def find(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in this shard."""
        index = bisect_left(self._doc_ids, doc_id - self._first_doc_id)
        found = (
            index < len(self) and self._doc_ids[index] == doc_id - self._first_doc_id
        )
        return self[index][2] if found else None


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: TokenEncoder,
    *,
    shard_tokens: int = 2**22,
) -> None:
    """Tokenize each ``text`` and write the ids in ascending ``doc_id`` order to a new ``folder`` on shared storage.

    A shard is closed after the document that brings it to ``shard_tokens``, so documents are never split.
    A null or empty text encodes to just the end id. Rows with a null id are dropped, duplicate ids keep
    the maximum text, and other columns are ignored. Empty input produces an empty manifest.
    """
    fs = FileSystem(documents.sparkSession, folder)
    if fs.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    fs.make_folder(f"{folder}/shards")
    texts = deduplicate_by_key(
        documents.select(col("doc_id").cast("long"), text_bytes().alias("data")),
        "doc_id",
    )
    sorted_texts = texts.repartitionByRange(
        get_shuffle_partitions(texts), "doc_id"
    ).sortWithinPartitions("doc_id")
    broadcast_encoder = share(documents, encoder)
    with workspace(documents, "token-shards") as materialize:
        write_partition = partial(
            _write_shards,
            broadcast_encoder,
            fs.absolute(f"{folder}/shards"),
            shard_tokens,
        )
        shards = materialize(sorted_texts.mapInArrow(write_partition, SHARDS))
        # Both windows stay small: the first has one row per task, and the second is partitioned by task.
        base = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
        part_offsets = (
            shards.groupBy("part")
            .agg(F.sum("n_tokens").alias("tokens"))
            .select("part", base.alias("before"))
        )
        local_offset = F.sum("n_tokens").over(
            Window.partitionBy("part").orderBy("first_doc_id")
        ) - col("n_tokens")
        manifest = shards.join(part_offsets, "part").withColumn(
            "start", col("before") + local_offset
        )
        manifest.drop("part", "before").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per ``doc_id`` with its global token offset ``start``, ``n_tokens`` and ``token_ids``.

    Token ids are packed as little-endian 32-bit integers. A shard checksum mismatch raises an error.
    """
    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start", "crc32")
    read_partition = partial(
        _read_shards, FileSystem(spark, folder).absolute(f"{folder}/shards")
    )
    repartitioned = manifest.repartition(get_shuffle_partitions(manifest), "start")
    return repartitioned.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )


def _resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path for use in Python workers."""
    if folder.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), folder.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _write_shards(
    shared: Broadcast, folder: str, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder, (fs, path), part = shared.value, _resolve_filesystem(folder), None
    width = encoder.id_type.itemsize
    chunks = (
        zip(*rows)
        for rows in chunk_by_weight(
            iter_rows(batches), lambda row: len(row[1]) + 64, BATCH_BYTES
        )
    )
    encoded = (
        row for doc_ids, texts in chunks for row in zip(doc_ids, encoder.encode(texts))
    )
    for shard in chunk_by_weight(
        encoded, lambda document: len(document[1]), shard_tokens * width
    ):
        doc_ids, tokens = zip(*shard)
        part = doc_ids[0] if part is None else part
        offsets = np.cumsum([0, *map(len, tokens)]) // width
        index = [
            EliasFano.of(values).to_bytes()
            for values in ([doc_id - doc_ids[0] for doc_id in doc_ids], offsets)
        ]
        content = b"".join(
            [
                struct.pack(HEADER, MAGIC, width, doc_ids[0], *map(len, index)),
                *index,
                *tokens,
            ]
        )
        name = f"from-{doc_ids[0]}-{uuid4().hex}.tok"
        with fs.open_output_stream(f"{path}/{name}") as file:
            file.write(content)
        id_range = {"first_doc_id": doc_ids[0], "last_doc_id": doc_ids[-1]}
        row = {
            "part": part,
            "file": name,
            **id_range,
            "n_tokens": int(offsets[-1]),
            "crc32": zlib.crc32(content),
        }
        yield pa.RecordBatch.from_pylist([row])


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    for name, shard_start, checksum in iter_rows(batches):
        with fs.open_input_file(f"{path}/{name}") as file:
            content = file.read_buffer()
        if zlib.crc32(content) != checksum:
            raise ValueError(f"The token shard {name} is damaged")
        for documents in chunk_by_weight(
            TokenShard(pa.BufferReader(content)), lambda doc: doc[2].nbytes, SLICE_BYTES
        ):
            doc_ids, starts, ids = zip(*documents)
            columns = {
                "doc_id": doc_ids,
                "start": np.array(starts) + shard_start,
                "n_tokens": list(map(len, ids)),
                "token_ids": [tokens.astype("<u4").tobytes() for tokens in ids],
            }
            yield pa.record_batch(columns)

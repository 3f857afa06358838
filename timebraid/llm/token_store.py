"""Store a tokenized corpus as binary shards with random access to every token.

A store is a directory containing ``shards/*.dac`` and a Parquet ``manifest``. Tasks write shards under
unique names and Spark commits the manifest, so orphan shards from failed or speculative tasks are
never read. The directory must be on a file system accessible to both Spark and Arrow.
"""

import math
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    sequence,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from timebraid.llm.batches import sizes_to_offsets, prepare_workers, slice_by_bytes
from timebraid.llm.columns import to_valid_text
from timebraid.llm.token_ids import (
    ID_LIST_TYPE,
    TokenIds,
    WordCache,
    id_type,
    read_vocabulary,
)
from timebraid.llm.token_shard import Shard, write_shard
from timebraid.llm.words import as_list
from timebraid.operators.timeline import Timeline, sum_of
from timebraid.sources.folder import Folder
from timebraid.sources.scratch import scratch_scope, stage

MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, n_documents bigint"

_WRITTEN_SHARDS_SCHEMA = (
    "task int, number int, file string, n_tokens bigint, n_documents bigint"
)
_SHARDS_PER_TASK = 4
_POSITIONS_PER_BUCKET = 1 << 20
_WORDS_PER_CALL = 256
_PROBE_TEXT = " It's  one\tword,\n\nthen 1234 more.\n(Déjà-vu) .\r\x0b\x0cEnd! "


@dataclass(frozen=True)
class TokenStore:
    """Reader for a store created by ``write_token_store``. Positions are token offsets from the start of the corpus."""

    spark: SparkSession
    path: str

    def manifest(self) -> DataFrame:
        """Read the manifest, which has one row per shard."""
        return (Folder(self.spark, self.path) / "manifest").read(MANIFEST_SCHEMA)

    def documents(self, packed: bool = False) -> DataFrame:
        """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` from the shards."""
        prepare_workers(self.spark)
        shards = self.manifest()
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(shards.count() / _SHARDS_PER_TASK),
        )
        schema = (
            f"doc_id bigint, start bigint, n_tokens bigint, token_ids {id_type(packed)}"
        )
        return shards.repartition(num_partitions).mapInArrow(
            partial(_read_documents, self.shard_uri(), packed), schema
        )

    def tokens_at(
        self, positions: DataFrame, position_column: str = "position"
    ) -> DataFrame:
        """Return ``position`` and ``token_id`` for each row with an in-range position, without decoding entire shards."""
        prepare_workers(self.spark)
        start = col("start")
        last = col("start") + col("n_tokens") - 1
        buckets = sequence(
            floor(start / _POSITIONS_PER_BUCKET), floor(last / _POSITIONS_PER_BUCKET)
        )
        lookups = positions.select(
            col(position_column).cast("bigint").alias("position")
        )
        shard_lookups = (
            lookups.withColumn("bucket", floor(col("position") / _POSITIONS_PER_BUCKET))
            .join(self.manifest().withColumn("bucket", explode(buckets)), "bucket")
            .where(col("position").between(start, last))
            .select("file", "start", "position")
        )
        read_partition = partial(_read_tokens, self.shard_uri())
        return shard_lookups.sortWithinPartitions("position").mapInArrow(
            read_partition, "position bigint, token_id int"
        )

    def shard_uri(self) -> str:
        """Return the shard directory as an Arrow-compatible URI."""
        folder = Folder(self.spark, self.path) / "shards"
        return re.sub(
            "^s3a:",
            "s3:",
            folder.file_system.makeQualified(folder.hadoop_path)
            .toUri()
            .toASCIIString(),
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 22,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenStore:
    """Tokenize each text using a ``tokenizers`` file, append ``end_id``, and write the ids sorted by document id.

    Null text is treated as empty and produces only ``end_id``. Null ids sort first. Rows with duplicate ids
    are all stored, ordered by text hash. A shard is closed once it reaches ``shard_tokens`` tokens; documents never
    span shards. Empty input produces a store with no shards. Raises ``FileExistsError`` if the store already exists.
    """
    spark = docs.sparkSession
    store = TokenStore(spark, path)
    folder = Folder(spark, path)
    if (folder / "manifest").exists():
        raise FileExistsError(f"{path} already holds a token store")
    (folder / "shards").create()
    prepare_workers(spark)

    rows = docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        to_valid_text(text_column).alias("text"),
    )
    # The input partition id is the last range key only to mitigate skew: it lets identical rows span partitions.
    keyed_docs = rows.withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    sorted_docs = keyed_docs.repartitionByRange(
        "doc_id", "text_hash", "origin"
    ).sortWithinPartitions("doc_id", "text_hash")
    write_partition = partial(
        _write_shards,
        store.shard_uri(),
        read_vocabulary(tokenizer_file),
        end_id,
        shard_tokens,
    )
    with scratch_scope():
        shards = stage(
            sorted_docs.select("doc_id", "text").mapInArrow(
                write_partition, _WRITTEN_SHARDS_SCHEMA
            )
        )
        shards_with_offsets = (
            Timeline.of(shards, [], ["task", "number"])
            .with_running(end=sum_of("n_tokens"))
            .rows
        )
        start = (col("end") - col("n_tokens")).alias("start")
        (folder / "manifest").write(
            shards_with_offsets.select("file", start, "n_tokens", "n_documents")
        )
    return store


class _Encoder:
    """Tokenizer wrapper that caches encodings per word, falling back to whole texts if a probe's output differs."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array(
            [_PROBE_TEXT, *(f"a {token} b{token}" for token in added_tokens)]
        )
        encode_cached = WordCache(self._encode_words).encode
        is_cache_safe = np.array_equal(
            encode_cached(probe).values, self._encode_whole(probe).values
        )
        self.encode_all = encode_cached if is_cache_safe else self._encode_whole

    def _encode_whole(self, texts: pa.Array) -> TokenIds:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in as_list(texts)
        ]
        return TokenIds.of(pa.array(ids, ID_LIST_TYPE))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in space-joined batches to amortize call overhead, then split the ids by token offset."""
        ids, id_offsets = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_starts = sizes_to_offsets([len(word) + 1 for word in batch])[:-1]
            id_offsets.append(
                len(ids)
                + np.searchsorted(
                    [offset for offset, _ in encoded.offsets], word_starts
                )
            )
            ids += encoded.ids
        return TokenIds(
            np.array(ids, np.int32), np.concatenate([*id_offsets, [len(ids)]])
        ).to_column(packed=False)


@lru_cache(maxsize=1)
def _load_encoder(definition: bytes) -> _Encoder:
    return _Encoder(definition)


def _write_shards(
    uri: str,
    definition: bytes,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    partition_id = TaskContext.get().partitionId()
    for shard_index, chunks in enumerate(
        _group_into_shards(_encode_slices(definition, end_id, batches), shard_tokens)
    ):
        doc_ids = pa.concat_arrays([ids for ids, _ in chunks])
        lengths = np.concatenate([np.diff(tokens.bounds) for _, tokens in chunks])
        values = np.concatenate([tokens.values for _, tokens in chunks])
        file_name = f"{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.dac"
        with fs.open_output_stream(f"{folder}/{file_name}") as file:
            write_shard(file, doc_ids, TokenIds(values, sizes_to_offsets(lengths)))
        sort_key = {"task": np.int32([partition_id]), "number": np.int32([shard_index])}
        yield pa.record_batch(
            {
                **sort_key,
                "file": [file_name],
                "n_tokens": [len(values)],
                "n_documents": [len(doc_ids)],
            }
        )


def _encode_slices(
    definition: bytes, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, TokenIds]]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            values, offsets = _load_encoder(definition).encode_all(
                batch["text"][row_slice]
            )
            tokens_with_eos = TokenIds(
                np.insert(values, offsets[1:], end_id),
                offsets + np.arange(len(offsets)),
            )
            yield batch["doc_id"][row_slice], tokens_with_eos


def _group_into_shards(
    chunks: Iterator[tuple[pa.Array, TokenIds]], shard_tokens: int
) -> Iterator[list]:
    pending, num_tokens = [], 0
    for doc_ids, tokens in chunks:
        pending.append((doc_ids, tokens))
        num_tokens += len(tokens.values)
        if num_tokens >= shard_tokens:
            yield pending
            pending, num_tokens = [], 0
    if pending:
        yield pending


def _read_documents(
    uri: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{folder}/{entry['file']}") as file:
            shard = Shard(file)
            offsets = shard.bounds()
            tokens = TokenIds(shard.tokens_between(0, int(offsets[-1])), offsets)
            columns = [
                shard.doc_ids(),
                entry["start"] + offsets[:-1],
                np.diff(offsets),
                tokens.to_column(packed),
            ]
        yield pa.record_batch(
            columns, names=["doc_id", "start", "n_tokens", "token_ids"]
        )


def _read_tokens(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for batch in batches:
        for file_name in pc.unique(batch["file"]):
            lookups = batch.filter(pc.equal(batch["file"], file_name))
            with fs.open_input_file(f"{folder}/{file_name}") as file:
                ids = Shard(file).tokens_at(
                    pc.subtract(lookups["position"], lookups["start"]).to_numpy()
                )
            yield pa.record_batch(
                {"position": lookups["position"], "token_id": ids.astype(np.int32)}
            )

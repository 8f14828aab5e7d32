"""Store token ids in raw binary shards, with an index for constant-time document lookup.

Directory layout:

- `ids/<shard>.bin`: raw little-endian token ids, in ascending `doc_id` order across shards.
- `index/<part>.mph`: a minimal perfect hash of the keys in that XXH64 hash partition, followed by
  one `INDEX_ENTRY` per slot. The entry's fingerprint is used to reject keys not in the store.
- `keys/` and `shards/`: Parquet tables of document ids and of each shard's starting token offset.
- `store.json`: the byte width of a token id and the number of index partitions. Written last.

Tasks write each file to a temporary path and then rename it, and retried tasks write identical
bytes, so losing an executor never leaves a corrupt file in the store.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.batches import batch_by_size, sanitize_text, iter_text_batches
from larder.llm.encoding import TextEncoder
from larder.llm.perfect_hash import PerfectHash
from larder.operators.joins import broadcast_if_small
from larder.operators.ranking import with_running_total, deduplicate_by_key
from larder.sources import files
from larder.workspace import (
    materialize,
    releasing_shuffles,
    ship_library,
    shuffle_partition_count,
)

SHARD_TOKENS = 1 << 27
KEYS_PER_PART = 1 << 18
INDEX_ENTRY = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i8"), ("offset", "<u4"), ("n_tokens", "<u4")]
)

_LOCATIONS = "doc_id long, shard long, offset long, n_tokens long"
_SHARDS_PER_TASK = 1 << 20
_TOKENS_PER_BATCH = 1 << 21
_KEY_SEED = 42

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store rooted at the URI `folder`."""

    folder: str
    id_bytes: int
    index_parts: int

    @classmethod
    def open(cls, path: str) -> TokenStore:
        """Open the store at a URI or absolute path. Neither this nor `get` needs a SparkSession."""
        return cls(path, **json.loads(_read_file(f"{path}/store.json").to_pybytes()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if absent, using one index probe and one read."""
        digest = xxhash.xxh64_intdigest(np.array(doc_id, "<i8").tobytes(), _KEY_SEED)
        fingerprints = np.array([digest], np.uint64).view(np.int64)
        index = _read_file(self._part_file(int(fingerprints[0]) % self.index_parts))
        for entry in _probe_index(index, fingerprints)[1]:
            with self._open_shard(entry["shard"]) as shard:
                return self._read_ids(
                    shard, int(entry["offset"]), int(entry["n_tokens"])
                )
        return None

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the `doc_id` of every stored document."""
        return spark.read.parquet(f"{self.folder}/keys")

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up each distinct `doc_id` and read its token ids, skipping unknown keys.

        `start` is the document's global token offset, `n_tokens` is its token count, and `ids`
        holds its token ids as little-endian 32-bit integers.
        """
        spark = keys.sparkSession
        ship_library(spark)
        num_partitions = shuffle_partition_count(spark)
        shards = broadcast_if_small(spark.read.parquet(f"{self.folder}/shards"))
        return (
            keys.select(F.col("doc_id").cast("long"))
            .dropna()
            .distinct()
            .withColumns(self._addresses())
            .repartition(num_partitions, "part")
            .sortWithinPartitions("part")
            .mapInArrow(self._locate, _LOCATIONS)
            .join(shards.select("shard", "shard_start"), "shard")
            .withColumn("start", F.col("shard_start") + F.col("offset"))
            .repartition(num_partitions, "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                self._read_documents,
                "doc_id long, start long, n_tokens long, ids binary",
            )
        )

    def _addresses(self) -> dict[str, Column]:
        # XXH64 is bijective on 8-byte inputs, so fingerprints cannot collide.
        fingerprint = F.xxhash64("doc_id")
        return {
            "fingerprint": fingerprint,
            "part": F.pmod(fingerprint, self.index_parts),
        }

    def _part_file(self, part_id: int) -> str:
        return f"{self.folder}/index/{part_id:08}.mph"

    def _shard_file(self, shard_id: int) -> str:
        return f"{self.folder}/ids/{shard_id:012x}.bin"

    def _open_shard(self, shard_id: int) -> pa.NativeFile:
        fs, path = FileSystem.from_uri(self._shard_file(shard_id))
        return fs.open_input_file(path)

    def _read_ids(self, shard: pa.NativeFile, offset: int, n_tokens: int) -> np.ndarray:
        payload = shard.read_at(n_tokens * self.id_bytes, offset * self.id_bytes)
        return np.frombuffer(payload, f"<u{self.id_bytes}", n_tokens)

    def _locate(self, batches: Batches) -> Batches:
        load_index = lru_cache(1)(lambda part_id: _read_file(self._part_file(part_id)))
        for part_id, rows in _iter_sorted_groups(batches, "part"):
            match_idx, entries = _probe_index(
                load_index(part_id), rows["fingerprint"].to_numpy()
            )
            fields = {
                name: entries[name].astype(np.int64) for name in INDEX_ENTRY.names[1:]
            }
            yield pa.record_batch({"doc_id": rows["doc_id"].take(match_idx), **fields})

    def _read_documents(self, batches: Batches) -> Batches:
        for shard_id, rows in _iter_sorted_groups(batches, "shard"):
            with self._open_shard(shard_id) as shard:
                for chunk in batch_by_size(
                    rows["n_tokens"].to_numpy(), _TOKENS_PER_BATCH
                ):
                    spans = zip(
                        *(
                            rows[name][chunk].to_pylist()
                            for name in ("offset", "n_tokens")
                        )
                    )
                    ids = [
                        self._read_ids(shard, *span).astype("<u4").tobytes()
                        for span in spans
                    ]
                    metadata = rows[chunk].select(["doc_id", "start", "n_tokens"])
                    yield metadata.append_column("ids", pa.array(ids, pa.binary()))

    def _write_index_part(self, part: pa.Table, rows: pa.Table) -> pa.Table:
        keys = rows["fingerprint"].to_numpy().view(np.uint64)
        perfect_hash = PerfectHash.build(keys)
        entries = np.zeros(len(keys), INDEX_ENTRY)
        slots = perfect_hash.slots(keys)
        for name in INDEX_ENTRY.names:
            entries[name][slots] = rows[name].to_numpy()
        with _open_atomic_writer(self._part_file(part["part"][0].as_py())) as file:
            file.write(perfect_hash.to_bytes() + entries.tobytes())
        return rows.select(["doc_id"])


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize each text without truncation, append `eos_id`, and write a new store at `path`.

    Shards roll over at a document boundary after about `shard_tokens` tokens. Null text is stored
    as empty text. Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`,
    keeping the text that sorts first. Other columns are ignored. Empty input produces an empty
    store.
    """
    spark = docs.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    ship_library(spark)
    id_bytes = 2 if max(encoder.vocabulary_size - 1, eos_id) < 1 << 16 else 4
    store = TokenStore(files.full_uri(spark, path), id_bytes, index_parts=1)
    with releasing_shuffles(spark):
        locations = materialize(
            _write_shards(docs, store, encoder, eos_id, shard_tokens)
        )

    num_parts = max(
        math.ceil(locations.count() / KEYS_PER_PART), shuffle_partition_count(spark)
    )
    store = replace(store, index_parts=num_parts)
    entries = locations.withColumns(store._addresses()).groupBy("part")
    all_parts = spark.range(num_parts).toDF("part").groupBy("part")
    indexed_keys = all_parts.cogroup(entries).applyInArrow(
        lambda part, rows: store._write_index_part(part, rows), "doc_id long"
    )
    indexed_keys.write.parquet(f"{path}/keys")

    shard_sizes = locations.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    shard_ends = with_running_total(shard_sizes, F.col("n_tokens"), "end", ["shard"])
    shards = shard_ends.withColumn(
        "shard_start", F.col("end") - F.col("n_tokens")
    ).drop("end")
    shards.write.parquet(f"{path}/shards")
    metadata = {"id_bytes": id_bytes, "index_parts": num_parts}
    files.write_text(spark, f"{path}/store.json", json.dumps(metadata))
    return store


def _write_shards(
    docs: DataFrame,
    store: TokenStore,
    encoder: TextEncoder,
    eos_id: int,
    shard_tokens: int,
) -> DataFrame:
    """Write the shards, one `doc_id` range per task, and return each document's location."""
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def tokenize(
        batches: Batches,
    ) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
        """Yield (shard id, doc ids, token counts, token ids) for each chunk within a shard."""
        tokens_written = 0
        for batch in batches:
            for chunk in iter_text_batches(batch["text"]):
                ids, sizes = broadcast_encoder.value(batch["text"][chunk], eos_id)
                starts = np.cumsum(sizes, dtype=np.int64) - sizes
                first_shard_id = batch["task"][0].as_py() * _SHARDS_PER_TASK
                shard_ids = first_shard_id + (tokens_written + starts) // shard_tokens
                for shard_id in np.unique(shard_ids):
                    mask = shard_ids == shard_id
                    payload = ids[starts[mask][0] :][: sizes[mask].sum()]
                    yield shard_id, batch["doc_id"][chunk].filter(mask), sizes[
                        mask
                    ], payload
                tokens_written += len(ids)

    def write_partition(batches: Batches) -> Batches:
        for shard_id, chunks in groupby(tokenize(batches), itemgetter(0)):
            with _open_atomic_writer(store._shard_file(shard_id)) as file:
                for _, doc_ids, sizes, ids in chunks:
                    sizes = sizes.astype(np.int64)
                    offsets = file.tell() // store.id_bytes + np.cumsum(sizes) - sizes
                    file.write(ids.astype(f"<u{store.id_bytes}").tobytes())
                    columns = [doc_ids, np.full(len(doc_ids), shard_id), offsets, sizes]
                    yield pa.record_batch(columns, ["doc_id", *INDEX_ENTRY.names[1:]])

    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    partitioned = texts.repartitionByRange(
        shuffle_partition_count(docs.sparkSession), "doc_id"
    )
    return (
        deduplicate_by_key(partitioned, ["doc_id"])
        .sortWithinPartitions("doc_id")
        .select(
            "doc_id",
            sanitize_text("text").alias("text"),
            F.spark_partition_id().alias("task"),
        )
        .mapInArrow(write_partition, _LOCATIONS)
    )


def _probe_index(
    index: pa.Buffer, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the fingerprints found in an index partition, and their entries."""
    perfect_hash = PerfectHash.from_buffer(index)
    slots = perfect_hash.slots(fingerprints.view(np.uint64))
    candidates = np.flatnonzero(slots >= 0)
    entries = np.frombuffer(index, INDEX_ENTRY, offset=perfect_hash.nbytes)[
        slots[candidates]
    ]
    is_match = entries["fingerprint"] == fingerprints[candidates]
    return candidates[is_match], entries[is_match]


def _iter_sorted_groups(
    batches: Batches, column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (value, rows) per `column` value in each batch. Batches must be sorted by `column`."""
    for batch in batches:
        groups = np.unique(
            batch[column].to_numpy(), return_index=True, return_counts=True
        )
        for value, start, count in zip(*groups, strict=True):
            yield int(value), batch.slice(start, count)


def _read_file(uri: str) -> pa.Buffer:
    fs, path = FileSystem.from_uri(uri)
    is_local = isinstance(fs, LocalFileSystem)
    with pa.memory_map(path) if is_local else fs.open_input_file(path) as file:
        return file.read_buffer()


@contextmanager
def _open_atomic_writer(uri: str) -> Iterator[pa.NativeFile]:
    fs, path = FileSystem.from_uri(uri)
    parent = path.rpartition("/")[0]
    fs.create_dir(parent)
    temp_path = f"{parent}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, path)

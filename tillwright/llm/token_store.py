"""Store token ids in raw binary shards, with constant-time lookup by document id.

A store is a directory with three components:

``shards/*.ids``
    Raw little-endian token ids: 16-bit if the vocabulary fits, otherwise 32-bit. In manifest order, the
    shards contain all documents sorted by id, so a trainer can memory-map them directly.
``index/*.mph``
    The pilots of a minimal perfect hash function, followed by one :data:`SLOT_DTYPE` record per document.
    A document's fingerprint (the XXH64 of its id) determines the file, pilot and slot. XXH64 is bijective
    on 64-bit ids, so checking the fingerprint stored in the slot rejects every unknown id.
``manifest.json``
    The list of committed files. It is written last and only references output of successful task attempts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from tillwright import filesystem
from tillwright.llm import perfect_hash, tasks
from tillwright.llm.arrays import lengths_to_offsets, cut, find_runs
from tillwright.llm.keyed import deduplicate_id_values
from tillwright.llm.perfect_hash import PILOT_DTYPE
from tillwright.llm.vocabulary import Vocabulary
from tillwright.operators.sizes import input_bytes, shuffle_partitions

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)
INPUT_BYTES_PER_SHARD = 256 << 20
KEYS_PER_INDEX_FILE = 250_000
# Documents that start within the same span of this many tokens are fetched in a single read.
READ_SPAN = 1 << 20
# Writer tasks need little other memory, so they can afford a 100 MB cache of encoded pieces.
CACHE_BITS = 21
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """Handle to a token store. ``shards`` lists (file, token count) and ``index`` lists (file, key count)."""

    folder: str
    id_type: str
    shards: list[tuple[str, int]]
    index: list[tuple[str | None, int]]

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        vocabulary: Vocabulary,
        *,
        end_id: int = 0,
    ) -> TokenStore:
        """Tokenize each document in full, append ``end_id``, and write the ids to a new or empty directory.

        Null or empty text is stored as just the end id. Rows with a null id are dropped and the rest are
        deduplicated by id. Empty input produces a store with no shards.
        """
        spark = documents.sparkSession
        folder = filesystem.qualify_path(spark, folder)
        if filesystem.list_dir(spark, folder):
            raise FileExistsError(f"{folder} is not empty.")
        id_type = (
            "<u2"
            if max(end_id, *vocabulary.tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )

        max_shards = max(
            shuffle_partitions(documents),
            min(input_bytes(documents) // INPUT_BYTES_PER_SHARD, 1 << 20),
        )
        documents = deduplicate_id_values(documents)
        n_docs = documents.count()
        sorted_df = documents.repartitionByRange(
            max(min(max_shards, n_docs), 1), "doc_id"
        ).sortWithinPartitions("doc_id")
        vocabulary_bc = tasks.share(
            spark,
            Vocabulary(vocabulary.definition, max(vocabulary.cache_bits, CACHE_BITS)),
        )
        writer = partial(_write_shard, folder, vocabulary_bc, end_id, id_type)
        with tasks.workspace(spark, "token-store") as workspace:
            schema = "doc_id long, file string, offset long, n_tokens long"
            entries = workspace.store(
                tasks.map_text_partitions(
                    sorted_df, writer, schema, ["doc_id"], slice_bytes=2 << 20
                )
            )
            # Only one row per file is collected. Shard file names sort in range partition order.
            shards = sorted(
                map(tuple, entries.groupBy("file").sum("n_tokens").collect())
            )
            index = _write_index(entries, folder, [file for file, _ in shards], n_docs)

        manifest = {"id_type": id_type, "shards": shards, "index": index}
        with tasks.open_output(f"{folder}/manifest.json") as file:
            file.write(json.dumps(manifest).encode())
        return cls(folder, **manifest)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        """Open a committed store. The handle needs no Spark session and can be sent to other processes."""
        folder = filesystem.qualify_path(spark, folder)
        with tasks.open_input(f"{folder}/manifest.json") as file:
            return cls(folder, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Takes at most three reads at any store size."""
        key = int(doc_id).to_bytes(8, "little", signed=True)
        fingerprint = np.array(
            [xxhash.xxh64_intdigest(key, _SPARK_HASH_SEED)], np.uint64
        )
        file_name, n_keys = self.index[fingerprint.view(np.int64)[0] % len(self.index)]
        if not n_keys:
            return None
        with tasks.open_input(f"{self.folder}/{file_name}") as file:
            pilot = _read_array(
                file,
                PILOT_DTYPE,
                perfect_hash.compute_buckets(fingerprint, n_keys)[0],
                1,
            )
            (slot,) = _read_array(
                file,
                SLOT_DTYPE,
                perfect_hash.compute_slots(fingerprint, pilot, n_keys)[0],
                1,
                _pilot_bytes(n_keys),
            )
        if slot["fingerprint"] != fingerprint[0]:
            return None
        return self._ids(slot["shard"], slot["offset"], slot["n_tokens"])

    def read(self, doc_ids: DataFrame) -> DataFrame:
        """Return ``shard``, ``start``, ``n_tokens`` and ``token_ids`` for each distinct requested ``doc_id`` found.

        ``start`` is the document's global token offset. Token ids are packed as little-endian 32-bit integers.
        """
        store_bc = tasks.share(doc_ids.sparkSession, self)
        keys = doc_ids.select(col("doc_id").cast("long")).dropna().distinct()
        partitioned_keys = (
            _with_index_partition(keys, len(self.index))
            .repartition("part")
            .sortWithinPartitions("part")
        )
        schema = "doc_id long, shard int, offset long, n_tokens long"
        locations = tasks.map_arrow_batches(
            partitioned_keys, lambda batches: store_bc.value._locate(batches), schema
        )

        # These rows are far smaller than the data they fetch, so their partitions must not be coalesced by size.
        n_partitions = max(len(self.shards), 1)
        partitioned_locations = locations.repartition(
            n_partitions, "shard", expr(f"offset DIV {READ_SPAN}")
        )
        schema = "doc_id long, shard int, start long, n_tokens long, token_ids binary"
        sorted_locations = partitioned_locations.sortWithinPartitions("shard", "offset")
        return tasks.map_arrow_batches(
            sorted_locations, lambda batches: store_bc.value._fetch(batches), schema
        )

    @cached_property
    def _shard_starts(self) -> np.ndarray:
        return lengths_to_offsets([n_tokens for _, n_tokens in self.shards])

    def _ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        with tasks.open_input(f"{self.folder}/{self.shards[shard][0]}") as file:
            return _read_array(file, np.dtype(self.id_type), offset, count)

    def _index_file(self, partition_id: int) -> tuple[np.ndarray, np.ndarray]:
        file_name, n_keys = self.index[partition_id]
        with tasks.open_input(f"{self.folder}/{file_name}") as file:
            pilots = _read_array(
                file, PILOT_DTYPE, 0, perfect_hash.bucket_count(n_keys)
            )
            return pilots, _read_array(
                file, SLOT_DTYPE, 0, n_keys, _pilot_bytes(n_keys)
            )

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        load_index_file = lru_cache(1)(self._index_file)
        for batch in batches:
            for rows in find_runs(batch["part"].to_numpy()):
                doc_ids, fingerprints, partition_ids = tasks.to_numpy_columns(
                    batch[rows], "doc_id", "fingerprint", "part"
                )
                if self.index[partition_ids[0]][1]:
                    pilots, table = load_index_file(partition_ids[0])
                    slots = table[_slot_numbers(fingerprints, pilots, len(table))]
                    is_match = slots["fingerprint"] == fingerprints.view(np.uint64)
                    yield doc_ids[is_match], *(
                        slots[name][is_match].astype(np.int64)
                        for name in ("shard", "offset", "n_tokens")
                    )

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in batches:
            for rows in find_runs(
                batch["shard"].to_numpy(), batch["offset"].to_numpy() // READ_SPAN
            ):
                doc_ids, shards, offsets, counts = tasks.to_numpy_columns(
                    batch[rows], "doc_id", "shard", "offset", "n_tokens"
                )
                relative_offsets = offsets - offsets[0]
                span = (
                    self._ids(shards[0], offsets[0], relative_offsets[-1] + counts[-1])
                    .astype("<u4")
                    .tobytes()
                )
                starts = self._shard_starts[shards] + offsets
                yield doc_ids, shards, starts, counts, cut(
                    span, 4 * relative_offsets, 4 * (relative_offsets + counts)
                )


def _write_shard(
    folder: str,
    vocabulary: Broadcast,
    end_id: int,
    id_type: str,
    slices: tasks.TextSlices,
) -> Iterator[tasks.Columns]:
    if (first_slice := next(slices, None)) is None:
        return
    file_name = f"shards/{TaskContext.get().partitionId():07}-{uuid4().hex[:12]}.ids"
    end_token = end_id.to_bytes(4, "little")
    tokens_written = 0
    with tasks.open_output(f"{folder}/{file_name}") as file:
        for documents, texts in chain([first_slice], slices):
            encoded = vocabulary.value.encode(texts)
            file.write(
                np.frombuffer(end_token.join([*encoded, b""]), "<u4")
                .astype(id_type)
                .tobytes()
            )
            offsets = tokens_written + lengths_to_offsets(
                [len(ids) // 4 + 1 for ids in encoded]
            )
            tokens_written = offsets[-1]
            yield documents["doc_id"], [file_name] * len(texts), offsets[:-1], np.diff(
                offsets
            )


def _write_index(
    entries: DataFrame, folder: str, shard_files: list[str], n_keys: int
) -> list[tuple[str | None, int]]:
    shard_ids_bc = tasks.share(
        entries.sparkSession,
        {file: shard_id for shard_id, file in enumerate(shard_files)},
    )

    def write_index_file(group: pa.Table) -> tasks.Columns:
        fingerprints, offsets, counts, partition_ids = tasks.to_numpy_columns(
            group, "fingerprint", "offset", "n_tokens", "part"
        )
        shards = [shard_ids_bc.value[file] for file in group["file"].to_pylist()]
        pilots = perfect_hash.find_pilots(fingerprints.view(np.uint64))
        table = np.empty(len(group), SLOT_DTYPE)
        records = np.rec.fromarrays(
            [fingerprints.view(np.uint64), offsets, shards, counts], SLOT_DTYPE
        )
        table[_slot_numbers(fingerprints, pilots, len(table))] = records
        file_name = f"index/{partition_ids[0]:07}-{uuid4().hex[:12]}.mph"
        with tasks.open_output(f"{folder}/{file_name}") as file:
            file.write(pilots.tobytes() + table.tobytes())
        return partition_ids[:1], [file_name], [len(table)]

    n_partitions = max(
        -(-n_keys // KEYS_PER_INDEX_FILE),
        min(len(shard_files), shuffle_partitions(entries)),
        1,
    )
    files = tasks.map_arrow_groups(
        _with_index_partition(entries, n_partitions),
        ["part"],
        write_index_file,
        "part int, file string, keys long",
    )
    files_by_partition = {
        partition_id: (file, count) for partition_id, file, count in files.collect()
    }
    return [
        files_by_partition.get(partition_id, (None, 0))
        for partition_id in range(n_partitions)
    ]


def _with_index_partition(df: DataFrame, n_partitions: int) -> DataFrame:
    return df.withColumn("fingerprint", xxhash64("doc_id")).withColumn(
        "part", pmod("fingerprint", lit(n_partitions))
    )


def _slot_numbers(
    fingerprints: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    hashes = fingerprints.view(np.uint64)
    return perfect_hash.compute_slots(
        hashes, pilots[perfect_hash.compute_buckets(hashes, n_keys)], n_keys
    )


def _pilot_bytes(n_keys: int) -> int:
    return perfect_hash.bucket_count(n_keys) * PILOT_DTYPE.itemsize


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, byte_offset: int = 0
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(
            int(count) * dtype.itemsize, byte_offset + int(start) * dtype.itemsize
        ),
        dtype,
    )

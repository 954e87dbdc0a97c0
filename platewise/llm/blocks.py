"""Join corpus-wide fingerprint statistics back to documents without shuffling the document text.

Documents are written once to a bucketed table, in blocks of a few megabytes. Each block range-partitions its distinct
fingerprints and sends each range, packed into one *request* row, to the task that owns it. That task sees the requests
from all blocks and returns a *response* with one byte per fingerprint, in request order. Positions are therefore never
shuffled, and even a hot fingerprint that occurs in a third of all documents is sent only once per block.

As the corpus grows, the number of ranges (*buckets*) increases and each row would hold fewer fingerprints. Above
`MAX_DIRECT_BUCKETS`, a block therefore sends one row to each *region* of many buckets. There a *relay* merges the rows
of a few thousand blocks, repacks them by bucket, and routes the responses back. This keeps rows densely packed and
each group of rows about the size of a block. Direct and relayed routing produce the same responses.
"""

import uuid
from collections.abc import Callable, Iterator
from itertools import count
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import StructType

from platewise.llm.tables import add_package_to_workers
from platewise.llm.texts import WordBatch, to_binary_array, sizes_to_offsets, in_chunks
from platewise.placement import Workspace

# `places` holds each key's bucket offset within its region, which the relay uses for routing.
REQUEST_SCHEMA = "block long, bucket long, keys binary, values binary, places binary"
RESPONSE_SCHEMA = "block long, bucket long, values binary, hits long"
# A bucket receives about as many bytes of keys as a block has bytes of text.
KEY_BYTES = 4
# With 4 MB blocks, this limit is reached at about 200 GB of text, where a row holds only twenty fingerprints.
MAX_DIRECT_BUCKETS = 1 << 15
# An input split rolls over to a new file after this many blocks, so an oversized split is read by several tasks.
FILE_BLOCKS = 64

# Takes the concatenated key and value bytes that a bucket received and returns one byte per key.
RequestHandler = Callable[[bytes, bytes], np.ndarray]

_POSITION_DTYPE = np.dtype(np.uint16)
_SENDER_SCHEMA = pa.schema(
    {"block": pa.int64(), "bucket": pa.int64(), "places": pa.binary()}
)


class Routes(NamedTuple):
    """Routing layout of `regions` regions with `width` buckets each. A width of 1 disables relays."""

    regions: int
    width: int

    @classmethod
    def to(cls, num_buckets: int) -> "Routes":
        width = 1 if num_buckets <= MAX_DIRECT_BUCKETS else isqrt(num_buckets)
        return cls(ceil(num_buckets / width), width)

    @property
    def buckets(self) -> int:
        return self.regions * self.width


class Shelves(NamedTuple):
    """Table layout of `total` storage buckets, each read by one task. Each input split fills `per_split` of them."""

    total: int
    per_split: int

    @classmethod
    def to_hold(cls, docs_df: DataFrame) -> "Shelves":
        """Allocate one storage bucket (one file) per input split, or more if cores would otherwise be idle."""
        spark = docs_df.sparkSession
        num_splits = max(docs_df.rdd.getNumPartitions(), 1)
        per_split = ceil(spark.sparkContext.defaultParallelism / num_splits)
        return cls(
            min(
                num_splits * per_split,
                int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
            ),
            per_split,
        )

    def block_names(self, split: int) -> Iterator[int]:
        """Yield block IDs that are unique across splits and hash to this split's storage buckets."""
        next_id = split << 33
        for index in count():
            target_bucket = (
                split * self.per_split + index % self.per_split + index // FILE_BLOCKS
            ) % self.total
            while not (
                matches := bucketing_hash(next_id + np.arange(self.total)) % self.total
                == target_bucket
            ).any():
                next_id += self.total
            next_id += int(matches.argmax()) + 1
            yield next_id - 1


class Blocks:
    """Documents stored in blocks. `rows` has the input columns plus a unique `row` ID, `block` and `n_words`."""

    def __init__(self, docs_df: DataFrame, workspace: Workspace, block_bytes: int):
        def split_into_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_ids = layout.block_names(TaskContext.get().partitionId())
            for chunk, block_id in zip(in_chunks(batches, block_bytes), block_ids):
                block = chunk.append_column("block", pa.repeat(block_id, len(chunk)))
                yield block.append_column(
                    "n_words", pa.array(WordBatch(chunk["text"]).counts)
                )

        add_package_to_workers(docs_df.sparkSession)
        self._shelves = layout = Shelves.to_hold(docs_df)
        indexed_df = docs_df.withColumn("row", monotonically_increasing_id())
        schema = StructType(
            [*indexed_df.schema, *StructType.fromDDL("block long, n_words long")]
        )
        self.rows = _store_by_block(
            indexed_df.mapInArrow(split_into_blocks, schema), workspace, layout.total
        )
        total_words = self.rows.agg(F.sum("n_words")).first()[0] or 0
        num_cores = docs_df.sparkSession.sparkContext.defaultParallelism
        self.routes = Routes.to(
            max(num_cores, ceil(total_words * KEY_BYTES / block_bytes))
        )

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table | None], pa.Table],
        answers: DataFrame | None,
        schema: StructType | str,
        *extra_columns: str,
    ) -> DataFrame:
        """Call `func` with each block's documents, sorted by row ID, and its responses, sorted by bucket."""
        grouped_docs = self.rows.select(
            "block", "row", "doc_id", "text", *extra_columns
        ).groupBy("block")
        if answers is None:
            return grouped_docs.applyInArrow(
                lambda docs: func(docs.sort_by("row"), None), schema
            )
        return grouped_docs.cogroup(answers.groupBy("block")).applyInArrow(
            lambda docs, responses: func(
                docs.sort_by("row"), responses.sort_by("bucket")
            ),
            schema,
        )

    def shelve(self, results_df: DataFrame, workspace: Workspace) -> DataFrame:
        """Store `apply` results keyed by `block` and `row`, bucketed like the documents, for `fetch_stored_column`."""
        return _store_by_block(results_df, workspace, self._shelves.total)


def fetch_stored_column(
    keys_df: DataFrame, stored_df: DataFrame, name: str
) -> DataFrame:
    """Join a stored column onto `keys_df` by `block` and `row`, without shuffling the stored values."""

    def lookup_values(stored: pa.Table, requested: pa.Table) -> pa.Table:
        return requested.append_column(
            name,
            stored[name].take(
                pc.index_in(requested["row"], stored["row"].combine_chunks())
            ),
        )

    values_df = stored_df.select("block", "row", name).where(col(name).isNotNull())
    schema = StructType([*keys_df.schema, stored_df.schema[name]])
    return (
        values_df.groupBy("block")
        .cogroup(keys_df.groupBy("block"))
        .applyInArrow(lookup_values, schema)
    )


def ask(
    docs: pa.Table,
    routes: Routes,
    fingerprints: np.ndarray,
    key_type: type,
    values: np.ndarray,
) -> pa.Table:
    """Build a block's requests for its sorted distinct fingerprints, with the region in the `bucket` column.

    The high bits select the bucket, so a narrow `key_type`, which keeps the low bits, distinguishes fingerprints
    as well in a large corpus as in a small one.
    """
    block_id = docs["block"][0].as_py()
    keys = fingerprints.astype(key_type)
    bucket = (((fingerprints >> 32) * np.uint64(routes.buckets)) >> 32).astype(np.int64)
    if routes.width == 1:
        return _packed(block_id, bucket, keys, values)
    return _packed(
        block_id,
        bucket // routes.width,
        keys,
        values,
        (bucket % routes.width).astype(_POSITION_DTYPE),
    )


def build_frequency_requests(
    docs: pa.Table, routes: Routes, fingerprints: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build a block's requests for `process_frequency_requests`."""
    return ask(
        docs, routes, fingerprints, np.uint32, np.minimum(counts, 255).astype(np.uint8)
    )


def build_loopback_message(sender_id: int, routes: Routes, payload: bytes) -> pa.Table:
    """Build a message that is returned to the sender unchanged and sorts before its responses."""
    address = {
        "block": [sender_id],
        "bucket": [-1 - hash((sender_id,)) % routes.buckets],
    }
    return pa.table(
        address
        | {"keys": [b""], "values": [payload], "places": pa.nulls(1, pa.binary())}
    )


def process_requests(
    requests_df: DataFrame, routes: Routes, key_bytes: int, handler: RequestHandler
) -> DataFrame:
    """Compute a response to each request with `handler`. `hits` counts the nonzero bytes in a response."""

    def process_bucket(requests: pa.Table) -> pa.Table:
        if requests["bucket"][0].as_py() < 0:
            return requests.drop_columns("keys").append_column(
                "hits", pa.repeat(0, len(requests))
            )
        responses = handler(joined(requests["keys"]), joined(requests["values"]))
        return _split_responses(
            responses,
            requests,
            pc.binary_length(requests["keys"]).to_numpy() // key_bytes,
        )

    def process_by_bucket(df: DataFrame) -> DataFrame:
        return (
            df.drop("places")
            .groupBy("bucket")
            .applyInArrow(process_bucket, RESPONSE_SCHEMA)
        )

    if routes.width == 1:
        return process_by_bucket(requests_df)
    grouped = requests_df.withColumn(
        "lane", pmod(xxhash64("block"), lit(routes.width))
    ).groupBy("bucket", "lane")
    relayed_df = grouped.applyInArrow(
        lambda requests: _relay_requests(requests, routes), REQUEST_SCHEMA
    )
    return (
        process_by_bucket(relayed_df)
        .groupBy("block")
        .applyInArrow(_relay_responses, RESPONSE_SCHEMA)
    )


def process_frequency_requests(requests_df: DataFrame, routes: Routes) -> DataFrame:
    """Return each fingerprint's corpus frequency on a log scale. Only a total count of 1 maps to 0.

    All blocks get the same response for the same fingerprint. About one in 4,000 is overestimated because of a key
    collision; none is underestimated as 0.
    """

    def compute_log_frequencies(keys: bytes, counts: bytes) -> np.ndarray:
        _, inverse = np.unique(np.frombuffer(keys, np.uint32), return_inverse=True)
        totals = np.bincount(inverse, np.frombuffer(counts, np.uint8)).astype(
            np.float32
        )
        return (4 * np.log2(totals)).astype(np.uint8)[inverse]

    return process_requests(requests_df, routes, KEY_BYTES, compute_log_frequencies)


def joined(binary_column: pa.ChunkedArray) -> bytes:
    return b"".join(binary_column.to_numpy())


def bucketing_hash(numbers: np.ndarray) -> np.ndarray:
    """Compute Spark SQL's `hash` of longs (MurmurHash3, seed 42). Affects only the file layout, never results."""
    state = np.full(len(numbers), 42, np.uint32)
    for half in (numbers, numbers >> 32):
        word = half.astype(np.uint32) * 0xCC9E2D51
        state ^= (word << 15 | word >> 17) * 0x1B873593
        state = (state << 13 | state >> 19) * 5 + 0xE6546B64
    state ^= 8
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor
    return state.view(np.int32)


def _packed(
    sender_id: int,
    bucket: np.ndarray,
    keys: np.ndarray,
    values: np.ndarray,
    places: np.ndarray | None = None,
) -> pa.Table:
    """Pack each run of consecutive keys with the same bucket into one request row."""
    run_starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    offsets = np.append(run_starts, len(keys))
    return pa.table(
        {
            "block": pa.repeat(sender_id, len(run_starts)),
            "bucket": bucket[run_starts],
            "keys": to_binary_array(keys, offsets),
            "values": to_binary_array(values, offsets),
            "places": (
                pa.nulls(len(run_starts), pa.binary())
                if places is None
                else to_binary_array(places, offsets)
            ),
        }
    )


def _split_responses(
    responses: np.ndarray, senders: pa.Table, sizes: np.ndarray
) -> pa.Table:
    """Split concatenated response bytes into one row per request. `sizes` holds each request's key count."""
    offsets = sizes_to_offsets(sizes)
    values = to_binary_array(responses, offsets)
    hits = np.add.reduceat(responses > 0, offsets[:-1], dtype=np.int64)
    return pa.table(
        {
            "block": senders["block"],
            "bucket": senders["bucket"],
            "values": values,
            "hits": hits,
        }
    )


def _relay_requests(requests: pa.Table, routes: Routes) -> pa.Table:
    """Repack a region's requests by bucket under a negative relay ID, recording the senders in a loopback message."""
    region, lane = (requests[name][0].as_py() for name in ("bucket", "lane"))
    if region < 0:
        return requests.drop_columns("lane")
    # Sort for determinism: a retried task must send the keys in the same order.
    requests, first_bucket = requests.sort_by("block"), region * routes.width
    bucket_offsets = np.frombuffer(joined(requests["places"]), _POSITION_DTYPE)
    order = np.argsort(bucket_offsets, kind="stable")
    buffers = (joined(requests[name]) for name in ("keys", "values"))
    keys, values = (
        np.frombuffer(buffer, f"u{len(buffer) // len(bucket_offsets)}")[order]
        for buffer in buffers
    )
    (senders,) = (
        requests.select(_SENDER_SCHEMA.names)
        .cast(_SENDER_SCHEMA)
        .combine_chunks()
        .to_batches()
    )
    relay_id = -1 - first_bucket - lane
    repacked = _packed(
        relay_id, first_bucket + bucket_offsets[order].astype(np.int64), keys, values
    )
    return pa.concat_tables(
        [
            build_loopback_message(relay_id, routes, senders.serialize().to_pybytes()),
            repacked,
        ]
    )


def _relay_responses(answers: pa.Table) -> pa.Table:
    """Route a relay's responses back to its source blocks. A block's own loopback message passes through unchanged."""
    if answers["block"][0].as_py() >= 0:
        return answers
    values = answers.sort_by("bucket")["values"]
    senders = pa.table(
        pa.ipc.read_record_batch(pa.py_buffer(values[0].as_py()), _SENDER_SCHEMA)
    )
    order = np.argsort(
        np.frombuffer(joined(senders["places"]), _POSITION_DTYPE), kind="stable"
    )
    responses = np.empty(len(order), np.uint8)
    responses[order] = np.frombuffer(joined(values[1:]), np.uint8)
    return _split_responses(
        responses,
        senders,
        pc.binary_length(senders["places"]).to_numpy() // _POSITION_DTYPE.itemsize,
    )


def _store_by_block(df: DataFrame, workspace: Workspace, num_buckets: int) -> DataFrame:
    """Write the rows to a bucketed table so that grouping by `block` needs no shuffle."""
    spark = df.sparkSession
    name = f"platewise_{uuid.uuid4().hex}"
    df.write.bucketBy(num_buckets, "block").saveAsTable(
        name, "parquet", path=workspace.new_path(), compression="zstd"
    )
    try:
        return spark.table(name).select("*")
    finally:
        # The DataFrame retains the file locations and bucket spec, so the catalog entry can be dropped.
        spark.sql(f"DROP TABLE {name}")

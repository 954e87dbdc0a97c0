"""Prefix trie over conversations, built by bottom-up aggregation from the deepest turn to the root.

Each conversation is encoded as a *path* of one short digest per turn, so no text is shuffled. At each depth, the paths
that end there are merged with the aggregates from the level below; each group is a node with its subtree totals. Its
last turn is then dropped so it can be merged with its siblings. Nodes are thus found and aggregated in one traversal.

The traversal does not need a shuffle per depth. Paths are sorted, so a node's members are contiguous, and each task
reduces batches of bounded size. Only nodes on a batch's first and last paths can have members in other batches. Their
partial aggregates are attached to those two boundary paths and forwarded to the next pass, which is thousands of times
smaller. This spreads skew from the root, common prefixes and heavily duplicated conversations across many tasks.

Very long conversations are split into depth ranges called *bands*. The deepest band is reduced first, and its root
nodes are merged into the band above.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import blake2b, sha256
from itertools import accumulate, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    lpad,
    octet_length,
    row_number,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewise.llm.tables import add_package_to_workers
from platewise.operators.ordering import with_position
from platewise.placement import (
    Workspace,
    broadcast_if_small,
    lookup_join,
    short_lived_results,
    get_shuffle_partitions,
    store,
)

# Each path step is a turn's digest followed by its text length.
DIGEST_BYTES, STEP_BYTES = 16, 20
# Per-path overhead counted toward the batch weight, in addition to the path's turns.
PATH_WEIGHT = 16
# Batch capacity in paths that span a full band. A batch forwards at most two paths, so every pass makes progress.
FULL_PATHS_PER_BATCH = 8
MIN_PATHS_PER_TASK = 64
ROWS_PER_BATCH = 4096

TOTALS = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ending"]
_TALLY_SCHEMA = "depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ending binary"
_REDUCED_SCHEMA = f"{_TALLY_SCHEMA}, node binary, parent binary, parent_conv_id long, path binary, tallies array<struct<{_TALLY_SCHEMA}>>"
_NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", *TOTALS[1:]]


class Trie(NamedTuple):
    """A prefix trie. Each node is a distinct prefix of turns, and its members are the conversations with that prefix.

    `nodes` is keyed by `conv_id` (the smallest member ID) and `depth`, and links to the parent via `parent_conv_id`.
    It holds the counts of members, children and subtree leaves (`n_convs`, `n_children`, `n_leaves`), and
    `saved_tokens`, the code points of text saved by storing each node of the subtree only once. Nodes where
    conversations end have an `ending` digest, and `endings` maps every `conv_id` to its `ending`.
    """

    nodes: DataFrame
    endings: DataFrame


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    turns_per_band: int = 16_384,
) -> Trie:
    """Build a trie from rows of `conv_id`, `turn`, `role` and `text`. The root has depth 0 and no text.

    `conversations` may supply additional `conv_id` values; those without turns belong to the root only.
    `turns_per_band` bounds per-task memory and does not affect the nodes.

    Turns are ordered by `turn`, nulls first, with ties broken by digest. Duplicate rows count as separate turns, and a
    null role or text is treated as empty. Texts are compared in full using 128-bit digests. Rows with a null `conv_id`
    are ignored, as are extra columns. If there are no conversations, the trie has no nodes, not even a root.
    """
    if turns_per_band < 1:
        raise ValueError("a band needs at least one turn")
    spark = turns.sparkSession
    workspace = Workspace(turns.sparkSession)
    add_package_to_workers(spark)
    with short_lived_results(spark):
        segments_df, max_depth = _build_band_paths(turns, conversations, turns_per_band)
        band_dfs, band_roots_df = [], None
        for band in range(max_depth // turns_per_band, -1, -1):
            paths_df = segments_df.where(col("band") == band).drop("band")
            initial_totals = {
                name: lit(int(name == "n_convs")) for name in TOTALS[1:-1]
            }
            input_df = paths_df.where("ending IS NOT NULL").withColumns(initial_totals)
            if band_roots_df is not None:
                input_df = input_df.unionByName(
                    paths_df.drop("ending").join(band_roots_df, "conv_id")
                )
            nodes_df = _reduce_band(
                input_df, FULL_PATHS_PER_BATCH * (turns_per_band + 1 + PATH_WEIGHT)
            )
            band_roots_df = nodes_df.where("depth = 0").select(*TOTALS)
            band_nodes_df = nodes_df.where("depth > 0") if band else nodes_df
            band_dfs.append(
                band_nodes_df.withColumn("depth", col("depth") + band * turns_per_band)
            )
        endings_df = segments_df.where("ending IS NOT NULL").select("conv_id", "ending")
        return Trie(
            workspace.store(reduce(DataFrame.union, band_dfs)),
            workspace.store(endings_df),
        )


def ending_digests(endings_df: DataFrame) -> DataFrame:
    """Compute `ends_sha256` for each `ending`: the SHA-256 of its comma-separated conversation IDs in ascending order.

    Buckets of adjacent IDs are serialized in parallel. The hash cannot be parallelized, so it streams over the buckets.
    """

    def hash_ids(buckets: Iterable[tuple[bytes, str]]) -> str:
        hasher = sha256()
        for index, (_, ids) in enumerate(buckets):
            hasher.update(f"{',' if index else ''}{ids}".encode())
        return hasher.hexdigest()

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["ending"].to_pylist(), batch["ids"].to_pylist())
        )
        digests = (
            {"ending": ending, "ends_sha256": hash_ids(buckets)}
            for ending, buckets in groupby(rows, itemgetter(0))
        )
        while chunk := list(islice(digests, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    ).alias("ids")
    buckets_df = endings_df.groupBy(
        "ending", shiftright("conv_id", 10).alias("stretch")
    ).agg(ids)
    sorted_df = buckets_df.repartition("ending").sortWithinPartitions(
        "ending", "stretch"
    )
    return sorted_df.mapInArrow(compute_digests, "ending binary, ends_sha256 string")


def _build_band_paths(
    turns: DataFrame, conversations: DataFrame | None, turns_per_band: int
) -> tuple[DataFrame, int]:
    """Return one `path` per conversation and `band` it reaches, along with the maximum turn count.

    A path's first step is a digest of all earlier bands. Only a conversation's last segment has an `ending`.
    """

    def encode_step(content: Column, length: Column) -> Column:
        digest = substring(sha2(content, 256), 1, 2 * DIGEST_BYTES)
        return concat(digest, lpad(F.hex(length), 2 * (STEP_BYTES - DIGEST_BYTES), "0"))

    conv_id = col("conv_id").cast("long").alias("conv_id")
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    turn_step = encode_step(
        concat_ws(":", octet_length(role), role, text), F.length(text)
    )
    steps_df = store(
        turns.select(
            conv_id, col("turn").alias("turn"), turn_step.alias("step")
        ).dropna(subset="conv_id")
    )
    combined_df = (
        steps_df
        if conversations is None
        else steps_df.unionByName(conversations.select(conv_id).dropna(), True)
    )
    turn_counts_df = store(
        combined_df.groupBy("conv_id").agg(count("step").alias("n_turns"))
    )
    max_depth = turn_counts_df.agg(F.max("n_turns")).first()[0] or 0

    # Append a sentinel row with a null step to each conversation to mark the band in which it ends.
    with_sentinels_df = steps_df.unionByName(
        turn_counts_df.select("conv_id"), allowMissingColumns=True
    )
    sort_cols = [col("step").isNull(), asc_nulls_first("turn"), col("step")]
    position = row_number().over(Window.partitionBy("conv_id").orderBy(*sort_cols))
    if max_depth <= turns_per_band:
        numbered_df = with_sentinels_df.withColumn("position", position)
    else:
        long_convs_df = broadcast_if_small(
            turn_counts_df.where(col("n_turns") > turns_per_band)
        )
        long_numbered_df = with_position(
            with_sentinels_df.join(long_convs_df, "conv_id", "left_semi"),
            ["conv_id"],
            sort_cols,
            "position",
        )
        numbered_df = (
            with_sentinels_df.join(long_convs_df, "conv_id", "left_anti")
            .withColumn("position", position)
            .union(long_numbered_df)
        )

    segments_df = numbered_df.groupBy(
        "conv_id", expr(f"(position - 1) DIV {turns_per_band}").alias("band")
    ).agg(
        array_join(
            sort_array(collect_list(struct("position", "step")))["step"], ""
        ).alias("steps"),
        bool_or(col("step").isNull()).alias("ends"),
    )
    prefix_window = (
        Window.partitionBy("conv_id")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_step = encode_step(
        array_join(collect_list(sha2("steps", 256)).over(prefix_window), ""), lit(0)
    )
    paths_df = segments_df.withColumn("path", unhex(concat(prefix_step, "steps")))
    ending = when(col("ends"), unhex(substring(sha2("path", 256), 1, 2 * DIGEST_BYTES)))
    return (
        store(paths_df.select("conv_id", "band", "path", ending.alias("ending"))),
        max_depth,
    )


def _reduce_band(input_df: DataFrame, batch_weight: int) -> DataFrame:
    """Aggregate a band's paths into nodes with band-relative depths. Each path holds the `TOTALS` of its last node."""
    schema = StructType.fromDDL(_REDUCED_SCHEMA)
    num_steps = expr(f"length(path) DIV {STEP_BYTES}")
    tallies = array(struct(num_steps - 1, *TOTALS)).cast(schema["tallies"].dataType)
    paths_df = input_df.select("path", "conv_id", tallies.alias("tallies"))
    pass_dfs = []
    is_whole = False
    while not is_whole:
        num_paths, total_weight = paths_df.agg(
            count("*"), F.sum(num_steps + PATH_WEIGHT)
        ).first()
        is_whole = (total_weight or 0) <= batch_weight
        num_partitions = min(
            num_paths // MIN_PATHS_PER_TASK,
            get_shuffle_partitions(paths_df.sparkSession),
        )
        partitioned_df = (
            paths_df.repartitionByRange(num_partitions, "path", "conv_id")
            if num_partitions and not is_whole
            else paths_df.coalesce(1)
        )
        reduce_partition = partial(
            _reduce_batches,
            batch_weight=batch_weight,
            is_whole=is_whole,
            schema=to_arrow_schema(schema),
        )
        reduced_df = store(
            partitioned_df.sortWithinPartitions("path", "conv_id").mapInArrow(
                reduce_partition, schema
            )
        )
        pass_dfs.append(reduced_df.where("path IS NULL"))
        paths_df = reduced_df.where("path IS NOT NULL").select(*paths_df.columns)

    nodes_df = reduce(DataFrame.union, pass_dfs)
    resolved_df = nodes_df.where("parent IS NULL").select(*_NODE_COLUMNS)
    if len(pass_dfs) == 1:
        return resolved_df
    parents_df = reduce(DataFrame.union, pass_dfs[1:]).selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    unresolved_df = nodes_df.where("parent IS NOT NULL").select(
        "parent", "depth", *TOTALS
    )
    return resolved_df.union(
        lookup_join(unresolved_df, parents_df, "parent").select(*_NODE_COLUMNS)
    )


class _Path:
    """A trie path. `nodes` holds the prefix key at each depth; `passed_on` holds the partial aggregates to forward."""

    def __init__(self, steps: bytes):
        self.steps, self.passed_on = steps, []
        encoded_steps = (
            steps[start : start + STEP_BYTES]
            for start in range(0, len(steps), STEP_BYTES)
        )
        self.nodes = list(
            accumulate(
                encoded_steps,
                lambda prefix, step: blake2b(prefix + step).digest()[:DIGEST_BYTES],
            )
        )

    def text_length(self, depth: int) -> int:
        return int.from_bytes(
            self.steps[depth * STEP_BYTES + DIGEST_BYTES : (depth + 1) * STEP_BYTES],
            "big",
        )


@dataclass(slots=True)
class _Tally:
    """Partial aggregate for a node on a path."""

    path: _Path
    depth: int
    conv_id: int
    n_convs: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    ending: bytes | None

    def absorb(self, other: "_Tally") -> None:
        self.conv_id, self.ending = (
            min(self.conv_id, other.conv_id),
            self.ending or other.ending,
        )
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens

    def complete(self) -> None:
        self.n_leaves = self.n_leaves or 1
        self.saved_tokens += (self.n_convs - 1) * self.path.text_length(self.depth)

    def stripped(self) -> "_Tally":
        """Return this finalized node's contribution to its parent's aggregate."""
        return _Tally(
            self.path,
            self.depth - 1,
            self.conv_id,
            self.n_convs,
            1,
            self.n_leaves,
            self.saved_tokens,
            None,
        )

    def values(self) -> tuple:
        return (
            self.depth,
            self.conv_id,
            self.n_convs,
            self.n_children,
            self.n_leaves,
            self.saved_tokens,
            self.ending,
        )


def _reduce_batches(
    batches: Iterator[pa.RecordBatch],
    batch_weight: int,
    is_whole: bool,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    def reduce_rows(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(
            pa.array(_reduce_paths(rows, is_whole), pa.struct(schema))
        )

    buffer, weight = [], 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        buffer.append(row)
        weight += len(row["path"]) // STEP_BYTES + PATH_WEIGHT
        if weight > batch_weight:
            yield reduce_rows(buffer)
            buffer, weight = [], 0
    if buffer:
        yield reduce_rows(buffer)


def _reduce_paths(rows: list[dict], is_whole: bool) -> list[tuple]:
    """Reduce sorted paths to finalized nodes and up to two boundary paths holding partial aggregates.

    Output rows follow `_REDUCED_SCHEMA`.
    """
    paths, tallies_by_depth, finalized = (
        [_Path(row["path"]) for row in rows],
        defaultdict(list),
        {},
    )
    for path, row in zip(paths, rows):
        for tally in row["tallies"]:
            tallies_by_depth[tally["depth"]].append(_Tally(path, **tally))
    boundary_paths = [] if is_whole else [paths[0], *paths[1:][-1:]]
    for depth in range(max(tallies_by_depth), -1, -1):
        nodes = {}
        for tally in tallies_by_depth.pop(depth, ()):
            if (node := nodes.setdefault(tally.path.nodes[depth], tally)) is not tally:
                node.absorb(tally)
        for boundary in boundary_paths:
            if depth < len(boundary.nodes) and boundary.nodes[depth] in nodes:
                boundary.passed_on.append(nodes.pop(boundary.nodes[depth]))
        for node in nodes.values():
            node.complete()
            tallies_by_depth[depth - 1].append(node.stripped())
        finalized |= nodes

    def build_node_row(node_key: bytes, node: _Tally) -> tuple:
        parent_key = node.path.nodes[node.depth - 1] if node.depth else None
        parent_fields = (
            (None, finalized[parent_key].conv_id)
            if parent_key in finalized
            else (parent_key, None)
        )
        return *node.values(), node_key, *parent_fields, None, None

    def build_path_row(boundary: _Path) -> tuple:
        return (
            *boundary.passed_on[0].values(),
            None,
            None,
            None,
            boundary.steps,
            [tally.values() for tally in boundary.passed_on],
        )

    return [
        *(build_node_row(*entry) for entry in finalized.items()),
        *(
            build_path_row(boundary)
            for boundary in boundary_paths
            if boundary.passed_on
        ),
    ]

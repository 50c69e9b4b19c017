"""Prefix tree of conversations: which openings they share, and what storing those once would save.

A turn's id is a 16-byte digest of its role and text.  A conversation's key is its
turns' ids end to end, in big-endian order, so that keys with the same opening lie
side by side when sorted.  Equal conversations are counted before anything else.
The distinct keys are cut into ranges of about equal size, however common an opening
is, and each range becomes an adaptive radix tree in the memory of one task: nodes
hold up to 16 children in a list, up to 48 through an index, or all 256, and a path
without branches is one node.  Byte depths at which a turn ends are nodes of the
result.

An opening at the border of two ranges is in both trees.  Each task knows the keys
next to its range, counts a shared node as new only in the first of its ranges, and
all figures are sums or minima, so adding up the trees' nodes gives the whole tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyroute.llm.storage import stored
from keyroute.session import reach_workers

ID_BYTES = 16
# Bytes of keys in one range, about, if there are more of them than shuffle partitions hold.
RANGE_BYTES = 1 << 24
# Conversation ids that are sorted and joined in one group; the groups of a node are then hashed in order.
IDS_IN_GROUP = 1 << 16
NO_ID = (1 << 63) - 1
NODE = "node binary, parent binary, depth long, n_convs long, conv_id long, n_children long, n_leaves long, saved_bytes long"


class RadixNode:
    """A node of an adaptive radix tree: ``path`` are the bytes from its parent to it."""

    __slots__ = ("path", "entry", "slots", "children")

    def __init__(self, path: bytes, entry: int | None = None):
        self.path, self.entry = path, entry
        self.slots: bytearray | None = bytearray()  # first bytes beside the children, later an index by byte
        self.children: list[RadixNode | None] = []

    def find(self, byte: int) -> RadixNode | None:
        if self.slots is None:
            return self.children[byte]
        if len(self.slots) <= 16:
            at = self.slots.find(byte)
            return self.children[at] if at >= 0 else None
        at = self.slots[byte]
        return self.children[at - 1] if at else None

    def add(self, child: RadixNode) -> None:
        """Take in a child whose first byte is new, in the next larger layout if this one is full."""
        byte, n = child.path[0], len(self.children)
        if self.slots is None:
            self.children[byte] = child
            return
        if n == 48:
            wide: list[RadixNode | None] = [None] * 256
            for own in (*self.children, child):
                wide[own.path[0]] = own
            self.slots, self.children = None, wide
            return
        if n == 16:
            index = bytearray(256)
            for at, own in enumerate(self.children, 1):
                index[own.path[0]] = at
            self.slots = index
        self.children.append(child)
        if n < 16:
            self.slots.append(byte)
        else:
            self.slots[byte] = n + 1

    def split(self, at: int) -> None:
        """End this node after ``at`` bytes of its path and put the rest of it below."""
        lower = RadixNode(self.path[at:], self.entry)
        lower.slots, lower.children = self.slots, self.children
        self.path, self.entry, self.slots, self.children = self.path[:at], None, bytearray(), []
        self.add(lower)

    def insert(self, key: bytes, entry: int) -> None:
        node, at = self, 0
        while True:
            if not key.startswith(node.path, at):
                here = key[at:at + len(node.path)]
                node.split(next((i for i, (a, b) in enumerate(zip(node.path, here)) if a != b), len(here)))
            at += len(node.path)
            if at == len(key):
                node.entry = entry
                return
            child = node.find(key[at])
            if child is None:
                node.add(RadixNode(key[at:], entry))
                return
            node = child


def prefix_digests(key: bytes) -> Iterator[bytes]:
    """Names of all nodes on the way to ``key``, the root first."""
    state = hashlib.sha256()
    yield state.digest()[:ID_BYTES]
    for at in range(0, len(key), ID_BYTES):
        state.update(key[at:at + ID_BYTES])
        yield state.digest()[:ID_BYTES]


def tree_nodes(keys: list[bytes], counts: list[int], firsts: list[int], sizes: dict[bytes, int],
               before: bytes | None, after: bytes | None) -> Iterator[tuple]:
    """Rows of ``NODE`` for one range of keys; ``before`` and ``after`` are the keys next to it.

    ``counts`` and ``firsts`` are each key's conversations and their smallest id,
    ``sizes`` the bytes of text by turn id.
    """
    root = RadixNode(b"")
    for entry, key in enumerate(keys):
        root.insert(key, entry)
    old = set() if before is None else set(prefix_digests(before))

    # From the top: the turns that end on each node's path.
    visits, stack = [], [(root, -1, hashlib.sha256(), b"", 0)]
    while stack:
        node, above, state, rest, depth = stack.pop()
        state, data = state.copy(), rest + node.path
        turns = [(0, state.digest()[:ID_BYTES], None, 0)] if above < 0 else []
        whole = len(data) - len(data) % ID_BYTES
        for at in range(0, whole, ID_BYTES):
            parent, turn, depth = state.digest()[:ID_BYTES], data[at:at + ID_BYTES], depth + 1
            state.update(turn)
            turns.append((depth, state.digest()[:ID_BYTES], parent, sizes[turn]))
        visits.append((node, above, turns))
        stack += [(child, len(visits) - 1, state, data[whole:], depth) for child in node.children if child]

    # From the bottom: members, smallest id, new children, leaves and bytes saved.
    totals = [(0, NO_ID, 0, 0, 0)] * len(visits)
    for i in reversed(range(len(visits))):
        (node, above, turns), (n, first, children, leaves, saved) = visits[i], totals[i]
        if node.entry is not None:
            n, first = n + counts[node.entry], min(first, firsts[node.entry])
            goes_on = any(node.children) or after is not None and after.startswith(keys[node.entry])
            leaves += not goes_on
        for depth, name, parent, size in reversed(turns):
            is_new = name not in old
            saved += (n - is_new) * size
            yield name, parent, depth, n, first, children, leaves, saved
            children = int(is_new)
        if above >= 0:
            up = totals[above]
            totals[above] = (up[0] + n, min(up[1], first), up[2] + children, up[3] + leaves, up[4] + saved)


def node_name(key: Column) -> Column:
    """The last of ``prefix_digests``, as a Spark expression."""
    return F.unhex(F.substring(F.sha2(key, 256), 1, 2 * ID_BYTES))


def range_trees(distinct: DataFrame) -> DataFrame:
    """Nodes of the trees of all ranges of the stored distinct keys."""
    spark = distinct.sparkSession
    key_bytes = distinct.agg(F.sum(F.octet_length("key"))).first()[0] or 0
    n_ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), key_bytes // RANGE_BYTES)
    ranges = stored(distinct.repartitionByRange(n_ranges, "key").withColumn("range", F.spark_partition_id()), "key-ranges")
    in_order = Window.orderBy("range")  # one row for each range
    borders = (ranges.groupBy("range").agg(F.min("key").alias("low"), F.max("key").alias("high"))
               .select("range", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after")))

    def grow(rows: pa.Table, border: pa.Table) -> pa.Table:
        keys, sizes = rows["key"].to_pylist(), {}
        for key, own in zip(keys, rows["sizes"].to_pylist(), strict=True):
            sizes.update((key[i * ID_BYTES:(i + 1) * ID_BYTES], size) for i, size in enumerate(own))
        nodes = tree_nodes(keys, rows["n"].to_pylist(), rows["first_id"].to_pylist(), sizes,
                           border["before"][0].as_py(), border["after"][0].as_py())
        kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 6]
        names = [column.split()[0] for column in NODE.split(", ")]
        return pa.table([pa.array(c, kind) for c, kind in zip(zip(*nodes), kinds, strict=True)], names=names)

    return ranges.groupBy("range").cogroup(borders.groupBy("range")).applyInArrow(grow, NODE)


def ends(rows: DataFrame) -> DataFrame:
    """``name`` and ``ends_sha256``: for each node where conversations end, a digest of their ids in order."""
    group = F.floor(F.col("conv_id") / IDS_IN_GROUP)
    lists = (rows.select(node_name(F.col("key")).alias("name"), "conv_id", group.alias("id_group")).dropna()
             .groupBy("name", "id_group").agg(F.collect_set("conv_id").alias("ids"))
             .select("name", "id_group", F.concat_ws(",", F.sort_array("ids").cast("array<string>")).alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for own, ids in zip(batch["name"].to_pylist(), batch["ids"], strict=True):
                if own == name:
                    state.update(b",")
                else:
                    done.append((name, state.hexdigest()))
                    name, state = own, hashlib.sha256()
                state.update(ids.as_py().encode())
            yield result(done)
        yield result([(name, state.hexdigest())])

    def result(done: list[tuple]) -> pa.RecordBatch:
        done = [d for d in done if d[0] is not None]
        return pa.record_batch([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                               names=["name", "ends_sha256"])

    return (lists.repartition("name").sortWithinPartitions("name", "id_group")
            .mapInArrow(digest, "name binary, ends_sha256 string"))


def prefix_tree(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row per distinct opening of the conversations, the empty one included.

    ``conversations`` has one row for each, with its turns as an array of structs of
    ``role`` and ``text``; a conversation has to fit in a row.  Columns:

    * ``conv_id``, ``n_convs``: smallest id and number of conversations with this opening;
    * ``depth``: its turns; ``parent_conv_id``: ``conv_id`` of the opening one turn shorter;
    * ``n_children``, ``n_leaves``: openings one turn longer, and openings below that nothing continues;
    * ``saved_bytes``: text that need not be stored again, here and below, if each opening is stored once;
    * ``ends_sha256``: digest of the ids, comma-joined, of conversations that end here.

    Null roles and texts equal empty ones, and a null array has no turns.  Repeated
    rows count as conversations, but an id is listed once; null ids are counted and
    not listed.  Without conversations there is no row.  Other columns are ignored.
    """
    reach_workers(conversations.sparkSession)
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    turns = F.coalesce(turns_col, F.array().cast(conversations.schema[turns_col].dataType))
    turn_id = lambda t: F.substring(F.sha2(F.concat(F.octet_length(role(t)), F.lit(":"), role(t), text(t)), 256), 1, 2 * ID_BYTES)
    rows = stored(conversations.select(
        F.col(id_col).cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, turn_id), "")).alias("key"),
        F.transform(turns, lambda t: F.octet_length(text(t))).alias("sizes")), "conversation-keys")

    distinct = stored(rows.groupBy("key").agg(
        F.count("*").alias("n"), F.coalesce(F.min("conv_id"), F.lit(NO_ID)).alias("first_id"),
        F.first("sizes").alias("sizes")), "distinct-keys")
    nodes = stored(range_trees(distinct).groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")])
        .withColumn("conv_id", F.nullif("conv_id", F.lit(NO_ID))), "tree-nodes")
    above = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(above, nodes["parent"] == above["above"], "left")
            .join(ends(rows), F.col("node") == F.col("name"), "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))

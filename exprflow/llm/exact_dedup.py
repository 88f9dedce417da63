"""Exact deduplication: compressed radix tries own the distinct texts.

Texts are dealt to owners by length and content hash. An owner inserts the
full byte string of every text into a Patricia trie, whose terminal nodes keep
the row that stays. Each task first runs the same trie over its own rows, so a
text with very many copies reaches its owner once per task. A trie that
outgrows its memory moves large subtrees to temporary files and finishes them
later.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprflow.llm.common import SPACE, broadcast_if_small, stored

#: Characters that don't count when texts are compared.
IGNORED = b" \t\n\v\f\r"
#: Bytes of text that a task's own trie and an owner's trie hold.
TASK_BYTES, OWNER_BYTES = 48 << 20, 96 << 20
OUT_BYTES = 8 << 20
#: Memory of a node besides its label.
NODE_BYTES = 200


class _Node:
    """The end of a label. ``size`` is the memory below and at it; ``file`` holds a spilled subtree."""

    __slots__ = ("label", "children", "best", "size", "file")

    def __init__(self, label: bytes, size: int = 0):
        self.label, self.size = label, size
        self.children: dict[int, _Node] = {}
        self.best = self.file = None


def _merge(a, b):
    """Join two groups (rows, code points, doc_id): the longest text stays, then the least id."""
    if a is None:
        return b
    lead = min(a, b, key=lambda g: (-g[1], g[2] is None, g[2]))
    return (a[0] + b[0], *lead[1:])


class PatriciaTrie:
    """Byte strings with one group each: (rows, code points, doc_id) of the row that stays."""

    def __init__(self, limit: int):
        self.root, self.limit = _Node(b""), limit

    @property
    def size(self) -> int:
        return self.root.size

    def insert(self, key: bytes, group: tuple) -> None:
        node, at, path, grown = self.root, 0, [self.root], 0
        while at < len(key) and node.file is None:
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = _Node(key[at:])
                grown += len(child.label) + NODE_BYTES
            elif not key.startswith(child.label, at):
                child = self._split(node, child, key, at)
                grown += NODE_BYTES
            node, at = child, at + len(child.label)
            path.append(node)
        if node.file is not None:
            pickle.dump((key[at:], group), node.file)
        else:
            node.best = _merge(node.best, group)
        if grown:
            for passed in path:
                passed.size += grown

    @staticmethod
    def _split(parent: _Node, child: _Node, key: bytes, at: int) -> _Node:
        """Put a node where ``key`` leaves the child's label, and return it."""
        low, high = 1, min(len(child.label), len(key) - at)
        while low < high:
            middle = (low + high + 1) // 2
            if key.startswith(child.label[:middle], at):
                low = middle
            else:
                high = middle - 1
        upper = _Node(child.label[:low], child.size)
        parent.children[key[at]] = upper
        child.label = child.label[low:]
        upper.children[child.label[0]] = child
        return upper

    def hold(self, key: bytes, group: tuple) -> None:
        """Insert, and spill subtrees while the trie is larger than its limit."""
        self.insert(key, group)
        while self.size > self.limit:
            self.spill()

    def spill(self) -> None:
        """Move the largest subtree with at most half of the trie to a file that ends with this process.

        Texts that begin alike hang below one node, so the way down goes past such nodes.
        """
        node, path = self.root, []
        while node is self.root or (2 * node.size > self.size and any(c.size for c in node.children.values())):
            path.append(node)
            node = max(node.children.values(), key=lambda c: c.size)
        rest, node.label = node.label[1:], node.label[:1]
        file = tempfile.TemporaryFile()
        for key, below in self._under(node, rest):
            if below.best is not None:
                pickle.dump((key, below.best), file)
            if below.file is not None:
                for end, group in _spilled(below.file):
                    pickle.dump((key + end, group), file)
        for passed in path:
            passed.size -= node.size
        node.children, node.best, node.size, node.file = {}, None, 0, file

    @staticmethod
    def _under(node: _Node, key: bytes) -> Iterator[tuple[bytes, _Node]]:
        """``node``, whose string is ``key``, and all nodes below it with theirs."""
        stack = [(key, node)]
        while stack:
            key, node = stack.pop()
            yield key, node
            stack += [(key + c.label, c) for c in node.children.values()]

    def entries(self) -> Iterator[tuple[bytes, tuple]]:
        """All strings with their groups; empties the trie."""
        files = []
        for key, node in self._under(self.root, b""):
            if node.best is not None:
                yield key, node.best
            if node.file is not None:
                files.append((key, node.file))
        self.root = _Node(b"")
        for start, file in files:
            rest = PatriciaTrie(self.limit)
            for key, group in _spilled(file):
                rest.hold(key, group)
            for key, group in rest.entries():
                yield start + key, group


def _spilled(file) -> Iterator[tuple[bytes, tuple]]:
    """The strings of a spilled subtree with their groups; closes the file."""
    file.seek(0)
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            break
    file.close()


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int | None, int, bytes]]:
    """doc_id, code points and compared bytes, row by row."""
    for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
        text = text.as_py() or ""
        yield doc_id.as_py(), len(text), text.encode().translate(None, IGNORED)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(i, hashlib.sha256(compared).digest()) for i, _, compared in _texts(batch)]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                          pa.array([r[1] for r in rows], pa.binary())],
                                         names=["doc_id", "digest"])


def _combined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct texts of one task, each with the group of its copies there."""
    trie = PatriciaTrie(TASK_BYTES)
    for batch in batches:
        for doc_id, points, compared in _texts(batch):
            trie.insert(compared, (1, points, doc_id))
            if trie.size > trie.limit:
                yield from _flushed(trie)
    yield from _flushed(trie)


def _flushed(trie: PatriciaTrie) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for key, group in trie.entries():
        rows.append((len(key), hashlib.sha256(key).digest(), key, *group))
        held += len(key)
        if held > OUT_BYTES:
            yield _grouped(rows)
            rows, held = [], 0
    if rows:
        yield _grouped(rows)


def _grouped(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=["length", "digest", "compared", "rows", "points", "doc_id"])


def _owned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An owner's texts that have copies, with the row that stays."""
    trie = PatriciaTrie(OWNER_BYTES)
    for batch in batches:
        columns = (batch.column(k) for k in ("compared", "rows", "points", "doc_id"))
        for compared, *group in zip(*columns):
            trie.hold(compared.as_py(), tuple(g.as_py() for g in group))
    found = [(hashlib.sha256(key).digest(), best[2], best[0]) for key, best in trie.entries() if best[0] > 1]
    if found:
        kinds = (pa.binary(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)],
                                         names=["digest", "keep_id", "group_size"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which documents have equal texts, white space aside, and which row of each group stays.

    Returns one row per document: ``doc_id``, ``keep_id`` (the row with the most
    code points, then the least ``doc_id``), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space. A null text counts as
    empty. Rows without a ``doc_id`` yield to others; further columns are
    ignored; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    owners = (texts.mapInArrow(_combined, "length long, digest binary, compared binary, "
                                          "rows long, points long, doc_id long")
              .repartition("length", "digest"))
    copies = stored(owners.mapInArrow(_owned, "digest binary, keep_id long, group_size long"),
                    "copies")
    rows = texts.mapInArrow(_digests, "doc_id long, digest binary")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (rows.join(copies, "digest", "left")
            .select("doc_id", keep.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, that have different texts, white space aside.

    Of a group of equal texts the row that :func:`exact_duplicates` names stays, and of
    rows that repeat it, id included, one. Rows are told apart by id and text, so
    another text under a repeated or missing id stays.
    """
    groups = (exact_duplicates(docs).where("group_size > 1").groupBy("doc_id", "text_sha256")
              .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1"))
    groups = stored(groups.withColumnsRenamed({"doc_id": "id", "text_sha256": "digest"}), "groups")
    compared = F.regexp_replace(F.coalesce("text", F.lit("")), f"[{SPACE}]+", "")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.sha2(compared, 256).alias("sha"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.col("sha") == F.col("digest"))
    rows = rows.join(broadcast_if_small(groups), same, "left")
    single = rows.where("kept is null").select("doc.*")
    if not groups.where("kept").head(1):
        return single
    longest = F.max_by("doc", F.struct(F.length("doc.text"), "doc.text")).alias("doc")
    return single.union(rows.where("kept").groupBy("id", "digest").agg(longest).select("doc.*"))

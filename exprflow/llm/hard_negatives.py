"""Hard negatives for contrastive training, found exactly with cover trees.

An anchor's positives are its highest-scoring rows of the same label; its hard
negatives are rows of other labels that score almost as high as a positive. The
score is the inner product.

Candidates are dealt into blocks, and one task builds a cover tree over each
block. Every vector first gets one more component that brings all of them to the
same norm, so that they lie on a sphere: the angle that a node covers then bounds
the inner products of everything below it. A descent takes the node with the
highest bound first, skips nodes outside the wanted score windows, and computes
the scores of the leaves that it reaches. The best rows of all blocks are
combined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates in one block, and in one leaf of its tree.
BLOCK_ROWS, LEAF_ROWS = 16_384, 256
#: Nodes in a row that may cover fewer than a quarter leaf before the rest stays with the parent.
SPARSE_NODES = 16


@dataclass
class Node:
    """Rows ``begin`` to ``end`` of the tree, all within ``angle`` of the row ``center``."""

    center: np.ndarray
    angle: float
    begin: int
    end: int
    children: list[Node] = field(default_factory=list)


class CoverTree:
    """Candidates of one block; every level covers its rows within half the radius above.

    In many dimensions most rows can lie far from each other. Where covering them
    would take a node for every few rows, they become leaves with their parent's
    center and their own greatest distance from it.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.norm = float(np.sqrt(squares.max()))
        self._lifted = np.column_stack([vectors, np.sqrt(squares.max() - squares)])
        self._order: list[np.ndarray] = []
        self._placed = 0
        self._vectors = vectors
        rows = np.arange(len(ids))
        self.root = self._node(rows, 0, self._away(rows, 0))
        order = np.concatenate(self._order)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]

    def _away(self, rows: np.ndarray, center: int) -> np.ndarray:
        return np.linalg.norm(self._lifted[rows] - self._lifted[center], axis=1)

    def _node(self, rows: np.ndarray, center: int, away: np.ndarray) -> Node:
        radius = float(away.max())
        angle = 2 * np.arcsin(min(1.0, radius / (2 * self.norm))) if self.norm else 0.0
        node = Node(self._vectors[center], angle, self._placed, self._placed)
        if len(rows) <= LEAF_ROWS or not radius:
            self._order.append(rows)
            self._placed += len(rows)
        else:
            node.children = self._covered(rows, center, away, radius / 2)
        node.end = self._placed
        return node

    def _covered(self, rows: np.ndarray, center: int, away: np.ndarray, radius: float) -> list[Node]:
        nodes, sparse = [], []
        while len(rows) and len(sparse) < SPARSE_NODES:
            first = center if not nodes and not sparse else rows[0]
            apart = self._away(rows, first)
            close = apart <= radius
            if close.sum() < LEAF_ROWS // 4:
                sparse.append((rows[close], away[close]))
            else:
                nodes.append(self._node(rows[close], first, apart[close]))
                sparse = [s for s in sparse if len(s[0])]
            rows, away = rows[~close], away[~close]
        loose = np.concatenate([rows, *[s[0] for s in sparse]])
        far = np.concatenate([away, *[s[1] for s in sparse]])
        by_distance = np.argsort(far, kind="stable")
        for at in range(0, len(loose), LEAF_ROWS):
            part = by_distance[at : at + LEAF_ROWS]
            nodes.append(self._node(loose[part], center, far[part]))
        return nodes

    def best(self, query: np.ndarray, wanted: np.ndarray, lows: np.ndarray, highs: np.ndarray,
             most: int) -> list[list[tuple[float, int]]]:
        """For each window the ``most`` wanted rows with a score in it: highest score, then least id.

        ``wanted`` marks rows in tree order.
        """
        found: list[list[tuple[float, int]]] = [[] for _ in lows]
        reach = float(np.linalg.norm(query)) * self.norm
        slack = reach * 1e-9

        def bounds(nodes: list[Node]) -> tuple[np.ndarray, np.ndarray]:
            if not reach:
                return np.zeros(len(nodes)), np.zeros(len(nodes))
            turn = np.arccos(np.clip(np.array([n.center for n in nodes]) @ query / reach, -1, 1))
            angles = np.array([n.angle for n in nodes])
            return (reach * np.cos(np.minimum(turn + angles, np.pi)) - slack,
                    reach * np.cos(np.maximum(turn - angles, 0)) + slack)

        heap: list[tuple[float, int, float, Node]] = []

        def push(nodes: list[Node]) -> None:
            for node, low, high in zip(nodes, *bounds(nodes)):
                heappush(heap, (-high, node.begin, low, node))

        push([self.root])
        least = np.array(lows, dtype=float)
        while heap:
            high, _, low, node = heappop(heap)
            open_windows = np.flatnonzero((-high >= least) & (low <= highs))
            if not len(open_windows):
                if -high < least.min():
                    break
                continue
            if node.children:
                push(node.children)
                continue
            rows = np.arange(node.begin, node.end)[wanted[node.begin : node.end]]
            scores, ids = self.vectors[rows] @ query, self.ids[rows]
            for w in open_windows:
                inside = (scores >= least[w]) & (scores <= highs[w])
                if inside.any():
                    s, i = scores[inside], ids[inside]
                    first = np.lexsort((i, -s))[:most]
                    merged = found[w] + list(zip(s[first].tolist(), i[first].tolist()))
                    found[w] = sorted(merged, key=lambda r: (-r[0], r[1]))[:most]
                    if len(found[w]) == most:
                        least[w] = max(least[w], found[w][-1][0])
        return found


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix, shorter ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(flat) == len(lengths) * width:
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _searched(width: int, most: int, positives: bool, percent: int):
    """Search each block's tree for its anchors, which follow the block's candidates.

    For positives, the best rows of the anchor's label; for negatives, for each
    positive's score the best rows of other labels from ``percent`` of it up to it.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        block, tree = None, None
        for batch in batches:
            blocks, is_anchor = (batch.column(c).to_numpy(zero_copy_only=False)
                                 for c in ("block", "is_anchor"))
            ids, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
            vectors = _matrix(batch.column("vector"), width)
            out: list[tuple[int, int, float, int]] = []
            cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(is_anchor.astype(int)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                if a == b:
                    continue
                if blocks[a] != block:
                    held, block, tree = [], blocks[a], None
                if not is_anchor[a]:
                    held.append((ids[a:b], labels[a:b], vectors[a:b]))
                    continue
                if tree is None:
                    if not held:
                        continue
                    one, two, three = (np.concatenate(c) for c in zip(*held))
                    one, first = np.unique(one, return_index=True)
                    tree = CoverTree(one, two[first], three[first])
                for row in range(a, b):
                    same = tree.labels == labels[row]
                    if positives:
                        scores = np.array([np.inf])
                        wanted, lows = same & (tree.ids != ids[row]), np.array([-np.inf])
                    else:
                        scores = np.array(batch.column("scores")[row].as_py(), dtype=float)
                        wanted, lows = ~same, scores * percent / 100
                    for w, rows in enumerate(tree.best(vectors[row], wanted, lows, scores, most)):
                        out += [(int(ids[row]), w, s, i) for s, i in rows]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.float64(),
                                                                pa.int64()))],
                    names=["anchor_id", "window", "score", "vec_id"])

    return run


def _best_of_blocks(candidates: DataFrame, anchors: DataFrame, blocks: int, width: int, most: int,
                    positives: bool, percent: int = 0) -> DataFrame:
    """Each anchor's best rows over all blocks, ranked by score and then by id within a window."""
    placed = candidates.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    sent = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    columns = ["block", "is_anchor", "vec_id", "label", "vector", "scores"]
    none = F.lit(None).cast("array<double>")
    rows = (placed.withColumn("is_anchor", F.lit(False)).withColumn("scores", none).select(columns)
            .union(sent.withColumn("is_anchor", F.lit(True)).select(columns)))
    found = (rows.repartition(blocks, "block").sortWithinPartitions("block", "is_anchor", "vec_id",
                                                                    "label", "vector")
             .mapInArrow(_searched(width, most, positives, percent),
                         "anchor_id long, window int, score double, vec_id long"))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5,
                        negatives: int = 5, percent: int = 80) -> DataFrame:
    """Hard negatives of every anchor: (anchor_id, positive_id, rank, negative_id, scores).

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (array of numbers);
    further columns are ignored. For each of an anchor's first ``positives``
    other rows of its label, the first ``negatives`` rows of other labels whose
    score is at least ``percent`` / 100 of the positive's and at most equal to it.
    Higher scores come first, ties by smaller ``vec_id``; fewer rows are returned
    where there are fewer, none for a positive with a negative score.

    Rows without an id, label or vector, or with a component that is null or not
    finite, take no part. Shorter vectors count as filled up with zeros. Of rows
    that repeat a ``vec_id``, the one with the least label and vector takes part.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                           & F.col("vector").isNotNull() & ~bad & is_anchor.isNotNull())
    usable = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                           F.col("vector").cast("array<double>"), is_anchor.alias("is_anchor"))
    rows, width = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks, width = max(1, -(-rows // BLOCK_ROWS)), max(1, width or 1)
    candidates = usable.drop("is_anchor")
    anchors = (usable.where("is_anchor").groupBy("vec_id")
               .agg(F.min(F.struct("label", "vector")).alias("r")).select("vec_id", "r.*"))
    none = F.lit(None).cast("array<double>")
    close = _best_of_blocks(candidates, anchors.withColumn("scores", none), blocks, width, positives,
                            positives=True).select("anchor_id", "rank", "score", "vec_id")
    found = (close.groupBy("anchor_id")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "score", "vec_id"))).alias("close")))
    with_scores = (anchors.join(found, anchors["vec_id"] == found["anchor_id"])
                   .withColumn("scores", F.col("close.score")))
    hard = _best_of_blocks(candidates, with_scores, blocks, width, negatives, positives=False,
                           percent=percent)
    matched = hard.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    return (matched.join(close.select("anchor_id", (F.col("rank") - 1).alias("window"),
                                      F.col("vec_id").alias("positive_id"),
                                      F.col("score").alias("positive_score")), ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                    "negative_score"))

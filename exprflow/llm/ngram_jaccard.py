"""Near-duplicate groups: an exact Jaccard similarity join over word shingles.

Jaccard distance is a metric, so documents close to each other are about
equally far from any third one. The join uses that as follows:

1. Documents first meet by *classes*. A document's shingles are dealt by hash
   into one class more than two similar documents can differ in shingles, so
   two similar documents have at least one class in common, whole. Sets are
   only compared within a band of similar sizes. Most similar pairs share many
   classes, and a set's number of classes tells how many at least. Documents of a
   band that share that many, directly or through others, form a region; a short
   passage in common rarely suffices.
2. A region that is too large for one task is cut by pivots into Voronoi
   cells. A document goes to its nearest pivot's cell, and also to every cell
   whose pivot is at most twice the threshold distance further: by the
   triangle inequality no similar pair is then apart. Cells are cut again
   while they shrink; one that doesn't is joined block by block.
3. Each region is joined exactly in one task. Only links that connect two
   groups are kept, never all pairs of a group.

Step 1 is needed because unrelated documents are all at distance 1 from every
pivot, so pivots alone can't separate them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprflow.llm.common import broadcast_if_small, components, stored

#: Documents and shingles that one task joins at once.
REGION_DOCS, REGION_SHINGLES = 2_000, 2_000_000
PIVOTS, CUTS, SEEDS = 8, 3, 6
SLICE = 500
#: Characters of text whose class keys, some two million, one task matches at once.
BUCKET_CHARS = 20_000_000
#: Nodes with a key in common that are paired. If more have it, all are linked to one of them instead.
PAIRED = 8
#: The most keys that a node may be known to share with a similar one.
MOST_SHARED = 255
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted 64-bit hashes of its distinct ``width``-word shingles.

    A-Z are lower-cased and words are runs without white space. A text of fewer
    words gives its whole word sequence as one shingle; an empty one gives none.
    """
    for start in range(0, len(texts), SLICE):
        rows = pa.array(range(start, min(start + SLICE, len(texts))), pa.int64())
        part = pc.ascii_lower(pc.fill_null(texts.take(rows).cast(pa.large_string()), ""))
        part = pc.ascii_trim(part, characters=" \t\n\v\f\r")
        split = pc.split_pattern_regex(part, r"[\x20\x09-\x0D]+")
        coded = pc.list_flatten(split).dictionary_encode()
        unique = coded.dictionary.to_numpy(zero_copy_only=False)
        words = (pd.util.hash_array(unique, categorize=False)[coded.indices.to_numpy()]
                 if len(unique) else np.zeros(0, np.uint64))
        rolled = words.copy()
        for k in range(1, width):
            last = max(0, len(words) - k)
            rolled[:last] = rolled[:last] * _STEP + words[k:]
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        empty = pc.equal(part, "").to_numpy(zero_copy_only=False)
        for i, end in enumerate(ends):
            begin = ends[i - 1] if i else 0
            if empty[i]:
                yield np.zeros(0, np.uint64)
            elif end - begin >= width:
                yield np.unique(_mixed(rolled[begin : end - width + 1]))
            else:
                value = np.uint64(end - begin)
                for w in words[begin:end]:
                    value = _mixed(np.array([value * _STEP + w]))[0]
                yield np.array([value])


def _bands(percent: int) -> np.ndarray:
    """Lower bounds of the size bands; similar documents lie in one band or in neighbours."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, -(-bounds[-1] * 105 // percent)))
    return np.array(bounds)


def class_keys(shingles: np.ndarray, percent: int, bands: np.ndarray) -> dict[int, np.ndarray]:
    """Keys by size band, of which two different but similar sets have one in common in some band."""
    return {band: keys for band, keys, _ in classes_by_band(shingles, percent, bands)}


def classes_by_band(shingles: np.ndarray, percent: int, bands: np.ndarray
                    ) -> Iterator[tuple[int, np.ndarray, int]]:
    """Size bands with the set's keys there and the number of them that a similar set shares at least.

    Within a band of sizes, similar sets differ in at most ``differ`` shingles.
    With more than ``differ`` non-empty classes, one class is the same in both.
    A set that leaves too many classes empty is dealt again with another seed,
    and at the last seed its empty classes count as keys too. Such a set's number is 1.
    Two similar sets that are dealt once share the larger of their numbers or more.
    """
    n = len(shingles)
    band = int(np.searchsorted(bands, n, "right")) - 1
    for b in (band, band - 1):
        if b < 0 or b < band and -(-n * percent // 100) >= bands[band]:
            continue
        differ = int((bands[b + 1] - 1) * (100 - percent) // percent)
        if not differ:
            continue
        classes, found = np.uint64(differ + 4 + differ // 4), []
        for seed in range(SEEDS):
            dealt = _mixed(shingles + np.uint64(seed + 1) * _STEP)
            at = (dealt % classes).astype(np.int64)
            sums = np.zeros(int(classes), np.uint64)
            np.add.at(sums, at, _mixed(dealt))
            full = np.bincount(at, minlength=int(classes)) > 0
            enough = full.sum() > differ
            tag = np.arange(len(sums), dtype=np.uint64) + np.uint64((b * SEEDS + seed) << 40)
            mixed = _mixed(sums + _mixed(tag))
            found.append(mixed if seed == SEEDS - 1 and not enough else mixed[full])
            if enough:
                break
        yield b, np.concatenate(found), len(found[0]) - differ if len(found) == 1 else 1


def region_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all groups of similar sets, found exactly.

    A set lacks at most ``100 - percent`` percent of a similar one's shingles. The
    rarest of each, one more than it may lack, therefore have one in common. Only
    sets that meet there are compared, unless they are connected already or their
    distances to the first set differ too much.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    rarity = np.empty(len(counts), np.int32)
    rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.int32)
    alone = np.count_nonzero(counts == 1)
    codes, rare = np.empty(starts[-1], np.int32), []
    for s, start in zip(sets, starts):
        own = np.sort(rarity[np.searchsorted(shingles, s)])
        codes[start : start + len(s)] = own
        own = own[: len(s) * (100 - percent) // 100 + 1]
        rare.append(own[own >= alone])
    del shingles, counts
    rare_starts = np.concatenate([[0], np.cumsum([len(r) for r in rare])])
    rare_codes = np.concatenate(rare)
    rare_owners = np.repeat(np.arange(n, dtype=np.int32), [len(r) for r in rare])
    marked = np.zeros(len(rarity), bool)
    group, near, links = np.arange(n), 1 - percent / 100 + 1e-9, []

    def in_common(i: int, first: int, later: np.ndarray) -> np.ndarray:
        """Shingles that set ``i`` shares with each of ``later``, all from ``first`` on."""
        own = codes[starts[i] : starts[i + 1]]
        marked[own] = True
        if len(later) * 4 < n - first:
            found = np.array([np.count_nonzero(marked[codes[starts[j] : starts[j + 1]]]) for j in later])
        else:
            found = np.add.reduceat(marked[codes[starts[first] :]].astype(np.int32),
                                    starts[first:-1] - starts[first])[later - first]
        marked[own] = False
        return found

    common = in_common(0, 0, np.arange(n))
    away = 1 - common / (sizes + sizes[0] - common)
    for i in range(n - 1):
        own, rest = rare_codes[rare_starts[i] : rare_starts[i + 1]], rare_starts[i + 1]
        if not len(own) or (group[i + 1 :] == group[i]).all():
            continue
        marked[own] = True
        meets = np.zeros(n, bool)
        meets[rare_owners[rest:][marked[rare_codes[rest:]]]] = True
        marked[own] = False
        later = np.flatnonzero(meets & (group != group[i]) & (np.abs(away - away[i]) <= near))
        if not len(later):
            continue
        common = in_common(i, i + 1, later)
        for j in later[100 * common >= percent * (sizes[later] + sizes[i] - common)]:
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _few_owners(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
    """Leave every key to ``PAIRED`` + 1 of its nodes at most, sorted by key and node.

    Returns the keys, their owners, and links (a, b) from every other node with a
    key to its first owner.
    """
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1]))[: len(keys)]
    keys, owners = keys[new], owners[new]
    first, _ = _groups(keys)
    more = np.arange(len(keys)) - first > PAIRED
    links = pd.DataFrame({"a": owners[more], "b": owners[first[more]]})
    return keys[~more], owners[~more], _counted(links).assign(common=True)


def _counted(links: pd.DataFrame) -> pd.DataFrame:
    """Distinct links, each with the number of its keys."""
    return links.groupby(["a", "b"]).size().rename("shared").reset_index()


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the sorted keys, where its equals begin and how many they are."""
    begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    sizes = np.diff(np.append(begin, len(keys)))
    return np.repeat(begin, sizes), np.repeat(sizes, sizes)


def _shared_keys(keys: np.ndarray, owners: np.ndarray) -> pd.DataFrame:
    """Links (a, b) with their number of keys, from the result of :func:`_few_owners`.

    ``common`` links go from each node of a key that has more than ``PAIRED`` to the first
    of them, itself included. The others are between the nodes of a key.
    """
    first, sizes = _groups(keys)
    several = sizes > 1
    first, sizes, nodes = first[several], sizes[several], owners[several]
    many = sizes > PAIRED
    common = pd.DataFrame({"a": nodes[many], "b": owners[first[many]]})
    first, nodes = first[~many], nodes[~many]
    pairs = [np.zeros((2, 0), np.int64)]
    for away in range(1, PAIRED):
        same = first[away:] == first[:-away]
        pairs.append(np.stack([nodes[away:][same], nodes[:-away][same]]))
    a, b = np.concatenate(pairs, axis=1)
    return pd.concat([_counted(common).assign(common=True),
                      _counted(pd.DataFrame({"a": a, "b": b})).assign(common=False)])


def _likely_links(found: DataFrame) -> DataFrame:
    """Links that connect all similar nodes, but few others.

    Similar nodes share at least n keys, the number in their last byte. Either half
    of these are common keys, so that both nodes have as many common keys; or more than
    half of n are others, which were counted for the pair.
    """
    links = (found.select(F.explode(F.arrays_zip("a", "b", "shared", "common")).alias("link"))
             .select("link.*").groupBy("common", "a", "b").agg(F.sum("shared").alias("shared")))
    a, b = (F.col(node).bitwiseAND(MOST_SHARED) for node in ("a", "b"))
    pairs = links.where(~F.col("common") & (F.col("shared") > F.floor(F.least(a, b) / 2)))
    common = links.where("common")
    often = (common.groupBy("a").agg(F.sum("shared").alias("keys"))
             .where(F.col("keys") >= F.ceil(a / 2)).select("a"))
    return pairs.select("a", "b").union(common.join(often, "a").select("a", "b"))


def _linked(links: pd.DataFrame, columns: dict[str, pa.DataType], **values: pa.Array) -> pa.RecordBatch:
    """One row that holds all links."""
    return _rows(columns, a=_one_list(links["a"]), b=_one_list(links["b"]),
                 shared=_one_list(links["shared"]), common=_one_list(links["common"].astype(bool)), **values)


def _described(width: int, percent: int, buckets: int):
    """Per document its set size, a hash of the set, and its class keys once per task and set.

    Keys belong to nodes: a node is a set within a size band, numbered by a hash
    whose last byte is the number of keys that a similar node shares at least.
    Keys leave in rows of their own, one per slice and bucket of key values: so
    packed, a key takes about ten bytes of a shuffle. A key that many nodes of a
    slice share stays with a few of them, so that a very common key is sent only a
    few times a slice.
    """
    bands = _bands(percent)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                sizes, ids, leads, nodes = [], [], [], []
                keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for doc_id, s in zip(part.column("doc_id"), shingle_sets(part.column("text"), width)):
                    value = _mixed(np.array([_mixed(s).sum() + np.uint64(len(s))]))
                    name = int(_signed(value)[0])
                    sizes.append(len(s))
                    ids.append(name if len(s) else None)
                    new = len(s) > 0 and name not in seen and doc_id.is_valid
                    leads.append(new)
                    own = []
                    for band, found, least in classes_by_band(s, percent, bands) if new else ():
                        node = int(_signed(_mixed(value + np.uint64(band + 1) * _STEP))[0])
                        own.append(node & ~MOST_SHARED | min(least, MOST_SHARED))
                        keys.append(found)
                        owners.append(np.full(len(found), own[-1]))
                    nodes.append(own)
                    if new:
                        seen.add(name)
                if len(seen) > 1_000_000:
                    seen.clear()
                flat, nodes_of, links = _few_owners(np.concatenate(keys), np.concatenate(owners))
                doc_ids = part.column("doc_id").cast(pa.int64())
                yield _rows(bucket=pa.array(doc_ids.fill_null(0).to_numpy() % buckets), doc_id=doc_ids,
                            n_shingles=pa.array(sizes, pa.int64()), set_id=pa.array(ids, pa.int64()),
                            leads=pa.array(leads), nodes=pa.array(nodes, pa.list_(pa.int64())))
                yield _linked(links, _DOC_COLUMNS | _KEY_COLUMNS, bucket=pa.array([0]))
                bucket = (flat % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                found, begin = np.unique(bucket[order], return_index=True)
                ends = pa.array([*begin, len(flat)], pa.int32())
                yield _rows(bucket=pa.array(found),
                            keys=pa.ListArray.from_arrays(ends, _signed(flat[order])),
                            owners=pa.ListArray.from_arrays(ends, nodes_of[order]))

    return run


_DOC_COLUMNS = {"doc_id": pa.int64(), "n_shingles": pa.int64(), "set_id": pa.int64(),
                "leads": pa.bool_(), "nodes": pa.list_(pa.int64()), "a": pa.list_(pa.int64()),
                "b": pa.list_(pa.int64()), "shared": pa.list_(pa.int64()), "common": pa.list_(pa.bool_())}
_KEY_COLUMNS = {"bucket": pa.int64(), "keys": pa.list_(pa.int64()), "owners": pa.list_(pa.int64())}
_DOC_SCHEMA = ("doc_id long, n_shingles long, set_id long, leads boolean, nodes array<long>, "
               "a array<long>, b array<long>, shared array<long>, common array<boolean>")
_KEY_SCHEMA = "bucket long, keys array<long>, owners array<long>"


def _one_list(values: pd.Series) -> pa.ListArray:
    """A column of one row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values.to_numpy())


def _rows(columns: dict[str, pa.DataType] = _DOC_COLUMNS | _KEY_COLUMNS,
          **values: pa.Array) -> pa.RecordBatch:
    """A batch with all ``columns``; those without values are null."""
    length = len(next(iter(values.values())))
    return pa.RecordBatch.from_arrays(
        [values[c].cast(t) if c in values else pa.nulls(length, t) for c, t in columns.items()],
        names=list(columns))


def _met(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass documents and links on, and add links between nodes that share keys.

    Rows come sorted by bucket. Only one bucket's keys are held, each with a few
    of the nodes that have it.
    """
    now, keys, owners = None, np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        has_keys = pc.is_valid(batch.column("keys"))
        yield batch.filter(pc.invert(has_keys)).select(list(_DOC_COLUMNS))
        packed = batch.filter(has_keys).select(list(_KEY_COLUMNS))
        buckets = packed.column("bucket").to_numpy()
        cuts = np.flatnonzero(np.diff(buckets)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(packed)]):
            if a == b:
                continue
            if buckets[a] != now:
                yield _linked(_shared_keys(keys, owners), _DOC_COLUMNS)
                now, keys, owners = buckets[a], keys[:0], owners[:0]
            part = packed.slice(a, b - a)
            keys, owners, links = _few_owners(
                np.concatenate([keys, part.column("keys").flatten().to_numpy()]),
                np.concatenate([owners, part.column("owners").flatten().to_numpy()]))
            yield _linked(links, _DOC_COLUMNS)
    yield _linked(_shared_keys(keys, owners), _DOC_COLUMNS)


def _regions(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[list, list]]:
    """Ids and shingle sets of one region after the other, from rows sorted by region.

    Texts are let go as soon as their shingles are known.
    """
    now, ids, sets = None, [], []
    for batch in batches:
        for region, set_id, shingles in zip(batch.column("region").to_pylist(),
                                            batch.column("set_id").to_pylist(),
                                            shingle_sets(batch.column("text"), width)):
            if region != now and ids:
                yield ids, sets
                ids, sets = [], []
            now = region
            ids.append(set_id)
            sets.append(shingles)
    if ids:
        yield ids, sets


def _joined(width: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _regions(batches, width):
            links = region_links(sets, percent)
            if links:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[i] for i, _ in links], pa.int64()),
                     pa.array([ids[j] for _, j in links], pa.int64())], names=["a", "b"])

    return run


def _celled(width: int, percent: int):
    """Deal a region's documents to the Voronoi cells of its pivots, with boundary copies.

    The pivots come before the documents of their region and part. Documents that
    are almost unrelated to every pivot share a last cell.
    """
    near = 1 - percent / 100 + 1e-9

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, pivots = None, []
        for batch in (b.slice(at, SLICE) for b in batches for at in range(0, len(b), SLICE)):
            rows, cells = [], []
            parts = zip(*(batch.column(c).to_pylist() for c in ("region", "part", "is_doc")))
            for i, (s, (region, part, is_doc)) in enumerate(zip(shingle_sets(batch.column("text"), width),
                                                                parts)):
                if now != (region, part):
                    now, pivots = (region, part), []
                if not is_doc:
                    pivots.append(s)
                    continue
                common = np.array([len(np.intersect1d(s, p, assume_unique=True)) for p in pivots])
                away = 1 - common / (np.array([len(p) for p in pivots]) + len(s) - common)
                least = away.min()
                own = [j for j in range(len(away)) if away[j] < 1 and away[j] <= least + 2 * near]
                for j in own + [PIVOTS] * bool(least >= 1 - near):
                    rows.append(i)
                    cells.append(j)
            out = batch.select(["region", "set_id", "n", "text"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(cells, pa.int32())],
                                             names=["region", "set_id", "n", "text", "cell"])

    return run


def _sized(members: DataFrame) -> DataFrame:
    return members.groupBy("region").agg(F.count("*").alias("docs"), F.sum("n").alias("shingles"))


def _cut(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Replace every region that is too large for one task by smaller ones."""
    schema = "region long, set_id long, n long, text string"
    too_large = (F.col("docs") > 2) & ((F.col("docs") > REGION_DOCS)
                                       | (F.col("shingles") > REGION_SHINGLES))
    done = []
    for level in range(CUTS + 1):
        sizes = stored(_sized(members).where(too_large), "regions")
        if not sizes.head(1):
            return _all_of([*done, members])
        done.append(members.join(broadcast_if_small(sizes), "region", "left_anti"))
        large = members.join(broadcast_if_small(sizes), "region")
        if level == CUTS:
            break
        slot = F.pmod(F.xxhash64("set_id", F.lit(level)), F.lit(PIVOTS))
        parts = F.ceil(F.col("docs") / REGION_DOCS)
        pivots = (large.groupBy("region", slot.alias("slot"))
                  .agg(F.min_by("text", F.xxhash64("set_id")).alias("text"),
                       F.first(parts).alias("parts"))
                  .select("region", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                          F.lit(False).alias("is_doc"), F.col("slot").alias("set_id"),
                          F.lit(0).cast("long").alias("n"), "text"))
        placed = large.select("region", F.pmod(F.xxhash64("set_id"), parts).alias("part"),
                              F.lit(True).alias("is_doc"), "set_id", "n", "text")
        cells = stored(pivots.union(placed).repartition("region", "part")
                       .sortWithinPartitions("region", "part", "is_doc", "set_id")
                       .mapInArrow(_celled(width, percent), schema + ", cell int"), "cells")
        kept = cells.groupBy("region", "cell").agg(F.count("*").alias("in_cell"))
        shrunk = (kept.join(broadcast_if_small(sizes), "region").groupBy("region")
                  .agg((F.max(F.col("in_cell") / F.col("docs")) < 0.7).alias("shrunk")))
        shrunk = stored(shrunk, "shrunk")
        done.append(_blocks(large.join(broadcast_if_small(shrunk.where("not shrunk")), "region",
                                       "left_semi")))
        members = (cells.join(broadcast_if_small(shrunk.where("shrunk")), "region", "left_semi")
                   .select(F.xxhash64("region", "cell").alias("region"), "set_id", "n", "text"))
    return _all_of([*done, _blocks(large)])


def _blocks(large: DataFrame) -> DataFrame:
    """Every pair of a region's blocks becomes a region, so that one task holds two blocks."""
    blocks = F.greatest(F.ceil(F.col("docs") * 2 / REGION_DOCS),
                        F.ceil(F.col("shingles") * 2 / REGION_SHINGLES), F.lit(2))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    return (large.withColumn("blocks", blocks).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .where("other <> own or blocks = 1")
            .select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other"))
                    .alias("region"), "set_id", "n", "text"))


def _all_of(parts: list[DataFrame]) -> DataFrame:
    out = parts[0].select("region", "set_id", "n", "text")
    for p in parts[1:]:
        out = out.union(p.select("region", "set_id", "n", "text"))
    return out


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per document: ``doc_id``, ``n_shingles`` (distinct
    ``width``-word shingles) and ``component_id`` (the least ``doc_id`` of its
    group). Null, empty and white-space texts have no shingles and form groups
    of their own. Repeated rows and equal texts are in one group. Further
    columns are ignored; an empty table gives an empty result. ``docs`` should
    be a stored table, so that a task that runs again sees its rows in the same
    order.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    found = stored(
        docs.select("doc_id", "text")
        .mapInArrow(_described(width, percent, size // BUCKET_CHARS + 1),
                    f"{_DOC_SCHEMA}, {_KEY_SCHEMA}")
        .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_met, _DOC_SCHEMA),
        "shingles")
    described = found.where("n_shingles is not null")
    leads = described.where("leads")
    regions = components(_likely_links(found))
    # A set that leads in several tasks has the same nodes, and so the same regions, in each.
    nodes = leads.select("doc_id", "set_id", "n_shingles", F.explode("nodes").alias("node"))
    chosen = stored(nodes.join(regions, "node").groupBy("set_id", F.col("component").alias("region"))
                    .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n")), "members")
    members = (docs.select("doc_id", "text").join(broadcast_if_small(chosen), "doc_id")
               .select("region", "set_id", "n", "text"))
    links = (_cut(stored(members, "members"), width, percent)
             .repartition("region").sortWithinPartitions("region")
             .mapInArrow(_joined(width, percent), "a long, b long"))
    groups = components(links)
    rooted = (described.select("doc_id", "n_shingles", "set_id")
              .join(groups, described["set_id"] == groups["node"], "left")
              .select("doc_id", "n_shingles",
                      F.coalesce("component", "set_id").alias("root")))
    least = (rooted.where("root is not null").groupBy("root")
             .agg(F.min("doc_id").alias("component_id"), F.count("*").alias("rows"))
             .where("rows > 1").select("root", "component_id"))
    return (rooted.join(least, "root", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id")))

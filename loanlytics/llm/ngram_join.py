"""Group texts whose sets of word n-grams are nearly the same, by an exact prefix-tree join.

Texts with equal sets count as one. Similar sets agree on some whole part when all sets are cut
by hash alike, so sets that share no part are never compared. Those that might match are joined in a
prefix tree: sets that start alike share the overlap counted so far, and a branch is left when what
remains of it can't reach the overlap needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlytics.llm.components import components
from loanlytics.llm.tables import brought_back, read, set_aside, written
from loanlytics.llm.texts import mix, range_hashes, slices, window_hashes, words

#: Words of an n-gram, unless told otherwise.
SIZE = 3
#: Two sets match when 100 * intersection >= similarity * union; this one unless told otherwise.
SIMILARITY = 90
#: From this similarity on, parts hold enough n-grams to be keys as they are.
WHOLE_PARTS = 88
#: N-grams of the sets that one task joins at a time.
BLOCK = 1_000_000
#: Memory for the members of the sets that go down the tree together.
PROBE_BYTES = 64 << 20
#: Size of the bitmap of texts that may have a similar one.
MAP_BITS = 1 << 24
#: Texts of which this share of the n-grams, or more, occurs nowhere else are told apart early.
OWN_SHARE = 0.6
#: Text whose n-grams are in memory at once.
SLICE_BYTES = 1 << 20
#: Stands for several sets where a sign is expected.
SHARED = 0
#: Bits of an n-gram's hash that give way to the text's number when sets are sorted, and texts sorted at once.
TEXT_BITS = 12
MAX_TEXTS = 1 << TEXT_BITS


def ngram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Different n-gram hashes of at most MAX_TEXTS texts, text by text, and len(texts) + 1 bounds.

    A text with fewer words is one n-gram; one without words has none.
    """
    found = words(texts, lower=True)
    hashes, doc = found.word_hashes(), found.doc
    windows = window_hashes(hashes, size)
    whole = doc[: len(windows)] == doc[size - 1 :] if len(windows) else np.zeros(0, bool)
    few = np.flatnonzero((found.per_doc > 0) & (found.per_doc < size))
    starts = np.concatenate(([0], np.cumsum(found.per_doc)))
    grams = np.concatenate((windows[whole], range_hashes(hashes, starts[few], starts[few + 1])))
    owner = np.concatenate((doc[: len(windows)][whole], few))
    top = np.uint64(64 - TEXT_BITS)
    tagged = np.sort((owner.astype(np.uint64) << top) | (grams >> np.uint64(TEXT_BITS)))
    tagged = tagged[np.concatenate((np.ones(min(1, len(tagged)), bool), tagged[1:] != tagged[:-1]))]
    bounds = np.searchsorted(tagged, np.arange(len(texts), dtype=np.uint64) << top)
    return tagged & np.uint64((1 << int(top)) - 1), np.concatenate((bounds, [len(tagged)]))


def signatures(grams: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """A hash of each set, whatever the order of its n-grams."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(size)), dtype=np.uint64)))
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def part_keys(grams: np.ndarray, bounds: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two similar but different sets share at least one, and len(bounds) bounds.

    Similar sets differ in few n-grams for their size. Cut by hash into two parts more than that, at least
    two parts are equal, so the hash of each part's content is a key. Where similar sets may differ in
    more, such parts would hold so few n-grams that unlike texts share them. Half as many parts are
    cut in three then: some part differs in one n-gram at most, so two of its thirds are equal, and each two
    thirds make a key. Sets are cut as the smaller of a pair and as the larger one, since both must be
    cut alike. An empty key counts only for sets with so many of them that no other might be equal.
    """
    n = np.diff(bounds)
    band = np.floor(np.log(np.maximum(n, 1)) / np.log(100 / (similarity - 1))).astype(np.int64)
    owner = np.repeat(np.arange(len(n)), n)
    spread = mix(grams ^ np.uint64(0x5851F42D4C957F2D))
    cuts = 1 if similarity >= WHOLE_PARTS else 3
    found, owners = [], []
    for level in (band, band - 1):
        top = (100 / (similarity - 1)) ** (level + 1.0)
        differ = np.floor(top * (1 + 100 / similarity) * (100 - similarity) / (100 + similarity)).astype(np.int64)
        unlike = differ if cuts == 1 else differ // 2  # parts that may have no equal key
        parts = unlike + 2 if cuts == 1 else unlike + 3 + unlike // 10
        parts[n * (100 - similarity) < similarity] = 0  # too small to be similar to any other set
        first = np.concatenate(([0], np.cumsum(parts * cuts)))
        large = parts[owner] > 0
        place = (spread[large] % (parts * cuts)[owner[large]].astype(np.uint64)).astype(np.int64) + first[owner[large]]
        content = np.zeros(first[-1], dtype=np.uint64)
        np.add.at(content, place, mix(grams[large]))
        content, held = content.reshape(-1, cuts), np.bincount(place, minlength=first[-1]).reshape(-1, cuts)
        if cuts > 1:  # all but one cut of the part
            content, held = content.sum(axis=1, keepdims=True) - content, held.sum(axis=1, keepdims=True) - held
        full = np.bincount(np.repeat(np.arange(len(n)), parts), (held > 0).all(axis=1), len(n))
        whose = np.repeat(np.arange(len(n)), parts * cuts)
        name = (np.arange(first[-1]) - first[whose] + (level[whose] << 40)).astype(np.uint64)
        keep = (held.ravel() > 0) | (full <= unlike)[whose]
        found.append(mix(content.ravel() + mix(name))[keep])
        owners.append(whose[keep])
    whose = np.concatenate(owners)
    order = np.argsort(whose, kind="stable")
    return np.concatenate(found)[order], np.searchsorted(whose[order], np.arange(len(n) + 1))


def _signed(texts: DataFrame, id_type: str, size: int) -> DataFrame:
    """Per text: id, n_shingles and a hash of its set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES, MAX_TEXTS):
            grams, bounds = ngram_sets(part.column("text"), size)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(bounds)), pa.array(signatures(grams, bounds, size))],
                                             names=["id", "n_shingles", "sign"])

    return written(texts.mapInArrow(run, f"id {id_type}, n_shingles long, sign long"), "signed")


def _bitmap(signs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the places of all given signs; others may share them."""
    bits = (signs.groupBy(F.floor(F.pmod("sign", F.lit(MAP_BITS)) / 32).alias("at"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, int(pmod(sign, {MAP_BITS}) % 32))")).alias("bits")))
    bits = written(bits, "bitmap").toArrow()
    wanted = np.zeros(MAP_BITS // 32, dtype=np.int64)
    wanted[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return wanted


def _in_bitmap(wanted: np.ndarray, signs: np.ndarray) -> np.ndarray:
    at = signs % MAP_BITS
    return (wanted[at // 32] >> (at % 32)) & 1 == 1


def _not_alone(texts: DataFrame, signed: DataFrame, size: int, similarity: int) -> DataFrame:
    """Signs of the sets that may have a similar one; most texts don't, and need no keys.

    A set with more n-grams of its own than a similar one may lack has none. That shows in a share of
    all n-grams, drawn by hash, unless few of the set's n-grams are its own.
    """
    drawn = np.uint64(min(1.0, (100 - similarity) / (100 * OWN_SHARE)) * (2**64 - 2**12))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES, MAX_TEXTS):
            grams, bounds = ngram_sets(part.column("text"), size)
            sign = np.repeat(signatures(grams, bounds, size), np.diff(bounds))
            keep = np.flatnonzero(mix(grams) <= drawn)
            keep = keep[np.argsort(grams[keep])]
            first = np.flatnonzero(np.diff(grams[keep], prepend=~grams[keep[:1]]))
            sign = sign[keep]
            if len(first):  # what several sets of this slice share goes out once
                low, high = np.minimum.reduceat(sign, first), np.maximum.reduceat(sign, first)
                sign = np.where(low == high, low, SHARED)
            yield pa.RecordBatch.from_arrays([pa.array(grams[keep][first].view(np.int64)), pa.array(sign)], names=["gram", "sign"])

    found = texts.select("text").mapInArrow(run, "gram long, sign long").repartition("gram")
    found = found.groupBy("gram").agg(F.min("sign").alias("sign"), F.max("sign").alias("last"))
    own = found.where((F.col("sign") == F.col("last")) & (F.col("sign") != SHARED)).groupBy("sign").agg(F.count("*").alias("own"))
    sets = signed.groupBy("sign").agg(F.max("n_shingles").alias("n"))
    return sets.join(own, "sign", "left").where(100 * F.coalesce("own", F.lit(0)) <= (100 - similarity) * F.col("n")).select("sign")


def _keys(texts: DataFrame, wanted: np.ndarray, size: int, similarity: int) -> DataFrame:
    """``sign`` and ``key`` for each key that a wanted set shares with similar ones; too many to be written."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES, MAX_TEXTS):
            grams, bounds = ngram_sets(part.column("text"), size)
            signs, n = signatures(grams, bounds, size), np.diff(bounds)
            ours = _in_bitmap(wanted, signs)
            keys, ends = part_keys(grams[np.repeat(ours, n)], np.concatenate(([0], np.cumsum(n[ours]))), similarity)
            sign = np.repeat(signs[ours], np.diff(ends))
            yield pa.RecordBatch.from_arrays([pa.array(sign), pa.array(keys.view(np.int64))], names=["sign", "key"])

    return texts.select("text").mapInArrow(run, "sign long, key long")


class Node:
    """A run of n-grams that all sets below it have at this place in the order."""

    __slots__ = ("run", "children", "ends", "least", "most", "deepest")

    def __init__(self, run: np.ndarray, least: int, most: int, deepest: int):
        self.run = run
        self.children: dict[int, Node] = {}
        self.ends: list[int] = []  # numbers of the sets that end here
        self.least, self.most = least, most  # sizes of the sets below
        self.deepest = deepest  # n-grams from the start of the run to the farthest end


def prefix_tree(sets: list[np.ndarray], sizes: np.ndarray) -> Node:
    """Store sorted sets; ``sizes`` may count members that are left out of the lists."""
    root = Node(np.zeros(0, np.int64), 1 << 60, 0, 0)
    for number, (items, size) in enumerate(zip(sets, sizes.tolist())):
        node, at = root, 0
        while True:
            same = min(len(node.run), len(items) - at)
            differs = np.flatnonzero(node.run[:same] != items[at : at + same])
            same = int(differs[0]) if len(differs) else same
            if same < len(node.run):  # split the run: what follows moves one level down
                below = Node(node.run[same:], node.least, node.most, node.deepest - same)
                below.children, below.ends = node.children, node.ends
                node.run, node.children, node.ends = node.run[:same], {int(below.run[0]): below}, []
            node.least, node.most = min(node.least, size), max(node.most, size)
            node.deepest = max(node.deepest, len(items) - at)
            at += same
            if at == len(items):
                node.ends.append(number)
                break
            child = node.children.get(int(items[at]))
            if child is None:
                child = node.children[int(items[at])] = Node(items[at:], size, size, len(items) - at)
                child.ends.append(number)
                break
            node = child
    return root


def similar_sets(root: Node, sizes: np.ndarray, holds: np.ndarray, probes: np.ndarray,
                 similarity: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set in the tree: which probes are similar to it.

    ``holds[gram, probe]`` tells a probe's members and ``probes`` its size. All probes go down the tree
    together, so a shared beginning is counted once for all sets below it.
    """
    branches = [(root, np.zeros(len(probes), dtype=np.int64))]
    while branches:
        node, overlap = branches.pop()
        reachable = (100 + similarity) * (overlap + node.deepest) >= similarity * (probes + node.least)
        if not np.any(reachable & (100 * node.most >= similarity * probes) & (similarity * node.least <= 100 * probes)):
            continue
        overlap = overlap + holds[node.run].sum(axis=0, dtype=np.int32)
        for number in node.ends:
            yield number, (100 + similarity) * overlap >= similarity * (probes + sizes[number])
        branches.extend((child, overlap) for child in node.children.values())


def join_sets(signs: np.ndarray, grams: pa.ListArray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Every sign that has a similar set among those given, with the smallest sign of its group."""
    bounds = grams.offsets.to_numpy()
    sizes = np.diff(bounds)
    _, number, counts = np.unique(grams.flatten().to_numpy(), return_inverse=True, return_counts=True)
    # the most shared n-grams come first, so that similar sets begin alike; those of one set never overlap
    place = np.empty(len(counts), dtype=np.int64)
    place[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    items, shared = place[number], int(np.count_nonzero(counts > 1))
    sets = [np.sort(run[run < shared]) for run in np.split(items, bounds[1:-1] - bounds[0])]
    root = prefix_tree(sets, sizes)
    group = np.arange(len(signs))
    width = max(1, PROBE_BYTES // max(1, shared))
    for first in range(0, len(signs), width):
        holds = np.zeros((shared, min(width, len(signs) - first)), dtype=bool)
        for column, run in enumerate(sets[first : first + width]):
            holds[run, column] = True
        for number, match in similar_sets(root, sizes, holds, sizes[first : first + width], similarity):
            joined = np.zeros(len(signs), dtype=bool)
            joined[group[first : first + width][match]] = True
            joined[group[number]] = True
            if np.count_nonzero(joined) > 1:
                group[joined[group]] = np.argmax(joined)
    least = np.full(len(signs), np.iinfo(np.int64).max)
    np.minimum.at(least, group, signs)
    linked = least[group] != signs
    return signs[linked], least[group[linked]]


def _links(texts: DataFrame, signed: DataFrame, size: int, similarity: int) -> DataFrame:
    """Pairs of signs (a, b) that connect all similar sets."""
    least = F.min("sign").over(Window.partitionBy("key"))
    wanted = _bitmap(_not_alone(texts, signed, size, similarity))
    stars = (_keys(texts, wanted, size, similarity).withColumn("least", least).where("sign > least")
             .select(F.col("sign").alias("a"), F.col("least").alias("b")).distinct())
    candidates = components(stars).withColumnRenamed("node", "sign")

    one = signed.groupBy("sign").agg(F.min("id").alias("id"), F.max("n_shingles").alias("n"))
    chosen = written(candidates.join(one, "sign"), "candidates")

    def large(sets: DataFrame, *keys: str) -> DataFrame:
        return sets.groupBy(*keys).agg(F.sum("n").alias("held")).where(F.col("held") > BLOCK)

    # a group too large for one task is cut by size first: similar sets lie in the same band or the next
    band = F.floor(F.log("n") / F.log(F.lit(100 / (similarity - 1)))).cast("int")
    bands = F.when(F.col("held").isNull(), F.array(F.lit(-2))).otherwise(F.array(band, band - 1))
    chosen = chosen.join(large(chosen, "component"), "component", "left").withColumn("band", F.explode(bands)).drop("held")
    # what is still too large is cut into blocks, and each pair of blocks is joined
    chosen = chosen.join(large(chosen, "component", "band"), ["component", "band"], "left").withColumn(
        "blocks", F.coalesce(F.ceil(2 * F.col("held") / BLOCK), F.lit(1)).cast("int"))
    mine = F.pmod(F.xxhash64("sign"), F.col("blocks")).cast("int")
    chosen = written(chosen.select(F.col("id").alias("_id"), "sign", "component", "band", "blocks", mine.alias("mine")), "placed")

    wanted = _bitmap(chosen)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES, MAX_TEXTS):
            grams, bounds = ngram_sets(part.column("text"), size)
            sign = signatures(grams, bounds, size)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(grams.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sign), lists], names=["id", "sign", "grams"]).filter(
                pa.array(_in_bitmap(wanted, sign)))

    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(sets, f"id {kind}, sign long, grams array<long>")
    found = found.join(chosen, "sign").where(F.col("id").eqNullSafe(F.col("_id")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = found.withColumn("other", other).select(
        "sign", "grams", "component", "band", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"))

    def join(table: pa.Table) -> pa.Table:
        a, b = join_sets(table["sign"].to_numpy(), table["grams"].combine_chunks(), similarity)
        return pa.table({"a": a, "b": b})

    return placed.groupBy("component", "band", "low", "high").applyInArrow(join, "a long, b long")


def group_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SIZE,
                similarity: int = SIMILARITY) -> DataFrame:
    """Per text: the id, n_shingles (different n-grams of ``size`` words) and component_id.

    Sets are similar when they share ``similarity`` percent of their union, from 2 to 99.
    ``component_id`` is the smallest id that links of similar sets reach from the text. A null or empty
    text has no n-grams and is linked to nothing. Every row gives a row; rows that repeat an id with
    other texts are grouped each by their own. A null id is never the smallest unless alone.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = _signed(texts, docs.schema[id_col].dataType.simpleString(), size)
    full = signed.where("n_shingles > 0").select("id", "n_shingles", "sign")
    groups = components(_links(texts, full, size, similarity)).withColumnRenamed("node", "sign")
    classed = (full.select("id", "n_shingles", "sign").join(groups, "sign", "left")
               .select("id", "n_shingles", F.coalesce("component", "sign").alias("class")))
    classed = written(classed, "classes")
    least = classed.groupBy("class").agg(F.min("id").alias("component_id"))
    alone = signed.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return (classed.join(least, "class").select("id", "n_shingles", "component_id").unionByName(alone)
            .withColumnRenamed("id", id_col))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SIZE,
                     similarity: int = SIMILARITY) -> DataFrame:
    """Keep one row of each group, with the smallest id there is in it; other columns stay.

    Rows are told apart by a number of their own, so ids may repeat or be null.
    """
    used = [id_col, text_col]
    numbered = written(set_aside(docs, used).withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = group_texts(numbered, "_row", text_col, size, similarity).select("_row", "component_id")
    members = written(groups.join(numbered.select("_row", F.col(id_col).alias("_id")), "_row"), "groups")
    first = F.min(F.struct(F.col("_id").isNull().alias("none"), "_id", "_row"))
    several = members.groupBy("component_id").agg(F.count("*").alias("n"), first.alias("kept")).where("n > 1")
    gone = members.join(several.select("component_id", F.col("kept._row").alias("_kept")), "component_id").where("_row != _kept")
    # written, their size is known: as long as they are few, no text is moved to join them
    gone = written(gone.select("_row"), "gone")
    return brought_back(numbered.join(gone, "_row", "left_anti"), docs.columns, used)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_texts(read(spark, data_dir, "documents"), size=3, similarity=90)

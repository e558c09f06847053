"""Near-duplicate documents by an exact join in the metric space of Jaccard distances.

Documents are sets of word shingles, and two link if their distance is at most 0.25. The join
works in regions around pivot documents:

1. Shingles meet by value, which tells how many documents hold each. A document can only link if at
   least three quarters of its shingles occur elsewhere too; all others leave here. Equal sets
   become one.
2. Unrelated texts all lie at distance 1 from each other, where pivots can't tell them apart. So a
   document enters a region for each of its rarest shingles, as many as it takes for two linked
   documents to share at least one: that replicates documents at a border to every region that may
   hold a partner.
3. Each region has a few pivots. A document is measured against those of its largest region and one of
   its smallest, and joins the class of each in reach.
4. The regions are then built anew from the classes: only shingles that several classes hold count as
   shared, so all but the documents at a border between classes leave. Those are measured against
   their regions' pivots, whose classes they may join; pairs still apart are compared if the triangle inequality over the two
   distances, and the shingles that are left from where they meet, allow a link.

Shingles travel as packed arrays, one for each slice of hash values, so a shingle that a third of
all documents share costs no more than others. No step lists the pairs inside a class, and no
links or classes reach the driver.

A word is a run of characters other than ASCII white space; A-Z count as lower case. A text of fewer
words than a shingle has is one shingle. Defined results: texts without words have no shingles and
link with nothing; repeated rows are equal documents and share a class; null keys take part, and
a class of null keys alone has a null identifier; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.words import mix, runs, shingles, word_hashes
from reviewlens.session import checkpoint_root, shuffle_partitions, table_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 75
PIVOTS = 8

_BITS = np.uint64(48)  # of a shingle's hash that are kept
_RUN_ROWS = 1 << 16  # texts of a run, whose number shares a 64-bit word with the hash
_TASK_BITS = 33
_PACKED = "slice int, rows binary, sizes binary, counts binary, hashes binary, own binary, keys binary"
_SHARED = "slice int, rows binary, counts binary, hashes binary, held binary, own binary, keys binary, sizes binary"
_NODES = (
    "row bigint, key bigint, n_shingles bigint, set_1 bigint, set_2 bigint, "
    "shared array<bigint>, regions array<bigint>, central double"
)
_NO_KEY = np.iinfo(np.int64).min


def _pack(hashes: np.ndarray) -> bytes:
    return np.ascontiguousarray(hashes, "<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.reshape(-1).view("<u8")


def _joined(frames: list[pd.DataFrame], column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(x for f in frames for x in f[column]), kind)


def _least_overlap(sizes: np.ndarray, min_percent: int) -> np.ndarray:
    """Shingles that a set of this size shares with any set it links with."""
    return -(-sizes * min_percent // 100)


def _slices(documents: DataFrame, slices: int, width: int) -> DataFrame:
    """Every text's distinct shingles, packed by slice of their hash values."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << _TASK_BITS
        for frame in frames:
            texts = frame["text"].tolist()
            keys = frame["key"].fillna(_NO_KEY).to_numpy(np.int64)
            for first, last in runs(texts):
                for start in range(first, last, _RUN_ROWS):
                    end = min(last, start + _RUN_ROWS)
                    values, owner = shingles(*word_hashes(texts[start:end]), width)
                    both = np.unique((owner.astype(np.uint64) << _BITS) | (values >> np.uint64(16)))
                    owner, values = (both >> _BITS).astype(np.int64), both & ((np.uint64(1) << _BITS) - np.uint64(1))
                    sizes = np.bincount(owner, minlength=end - start)
                    part = ((values >> np.uint64(16)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)
                    entry = np.flatnonzero(np.diff(owner * slices + part, prepend=-1))
                    counts = np.diff(entry, append=len(values))
                    rows = np.arange(row, row + end - start)
                    row += end - start
                    order = np.argsort(part, kind="stable")
                    values, at = values[order], np.searchsorted(part[order], np.arange(slices + 1))
                    entry_part, entry_owner = part[entry], owner[entry]
                    entries = np.argsort(entry_part, kind="stable")
                    ends = np.searchsorted(entry_part[entries], np.arange(slices + 1))
                    home = rows % slices
                    for s in range(slices):
                        own, mine = entries[ends[s] : ends[s + 1]], home == s
                        if len(own) or mine.any():
                            yield pd.DataFrame(
                                [(
                                    s, rows[entry_owner[own]].tobytes(), sizes[mine].astype("<i4").tobytes(),
                                    counts[own].astype("<i4").tobytes(), _pack(values[at[s] : at[s + 1]]),
                                    rows[mine].tobytes(), keys[start:end][mine].tobytes(),
                                )],
                                columns=[c.split(" ")[0] for c in _PACKED.split(", ")],
                            )

    return documents.mapInPandas(cut, _PACKED)


def _meet(packed: DataFrame, slices: int) -> DataFrame:
    """Keep the shingles that several documents hold, and pack them by document instead."""

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(frames)
        hashes = _unpack(b"".join(x for f in frames for x in f["hashes"]))
        rows = np.repeat(_joined(frames, "rows", "<i8"), _joined(frames, "counts", "<i4"))
        own, keys, sizes = _joined(frames, "own", "<i8"), _joined(frames, "keys", "<i8"), _joined(frames, "sizes", "<i4")
        order = np.argsort(hashes)
        hashes, rows = hashes[order], rows[order]
        first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
        times = np.diff(first, append=len(hashes))
        held = np.repeat(times, times)
        again = held > 1
        hashes, rows, held = hashes[again], rows[again], held[again]
        order = np.lexsort((rows, rows % slices))
        hashes, rows, held = hashes[order], rows[order], held[order]
        ends = np.searchsorted(rows % slices, np.arange(slices + 1))
        for s in range(slices):
            mine, a, b = own % slices == s, ends[s], ends[s + 1]
            if b > a or mine.any():
                who, counts = np.unique(rows[a:b], return_counts=True)
                yield pd.DataFrame(
                    [(
                        s, who.tobytes(), counts.astype("<i4").tobytes(), _pack(hashes[a:b]),
                        np.minimum(held[a:b], 65535).astype("<u2").tobytes(),
                        own[mine].tobytes(), keys[mine].tobytes(), sizes[mine].tobytes(),
                    )],
                    columns=[c.split(" ")[0] for c in _SHARED.split(", ")],
                )

    return packed.repartitionById(slices, "slice").mapInPandas(meet, _SHARED)


def _nodes(shared: DataFrame, slices: int, min_percent: int) -> DataFrame:
    """One row per document; those that can link get their shared shingles and their regions."""

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(frames)
        own, keys = _joined(frames, "own", "<i8"), _joined(frames, "keys", "<i8")
        sizes = _joined(frames, "sizes", "<i4").astype(np.int64)
        rows = np.repeat(_joined(frames, "rows", "<i8"), _joined(frames, "counts", "<i4"))
        hashes = _unpack(b"".join(x for f in frames for x in f["hashes"])).astype(np.int64)
        held = _joined(frames, "held", "<u2")
        order = np.lexsort((hashes, held, rows))
        hashes, rows, held = hashes[order], rows[order], held[order]
        start, end = np.searchsorted(rows, own), np.searchsorted(rows, own, "right")
        least = _least_overlap(sizes, min_percent)
        out = []
        for i in range(len(own)):
            shared, n = hashes[start[i] : end[i]], int(sizes[i])
            key = None if keys[i] == _NO_KEY else int(keys[i])
            if not n or len(shared) < least[i]:
                out.append((int(own[i]), key, n, None, None, None, None, None))
            else:
                # Shingles that no other document holds come first in the order of rarity.
                regions = shared[: n - int(least[i]) + 1 - (n - len(shared))]
                marks = mix(shared.astype(np.uint64))
                one, two = (int(own[i]), -1) if len(shared) < n else (int(marks.sum().view(np.int64)), int(mix(marks + np.uint64(1)).sum().view(np.int64)))
                central = float(held[start[i] : end[i]].sum(dtype=np.int64)) / n
                out.append((int(own[i]), key, n, one, two, np.sort(shared), regions, central))
            if len(out) == 2000 or i == len(own) - 1:
                frame = pd.DataFrame(out, columns=[c.split(" ")[0] for c in _NODES.split(", ")])
                yield frame.astype({"key": "Int64", "set_1": "Int64", "set_2": "Int64"})
                out = []

    return shared.repartitionById(slices, "slice").mapInPandas(gather, _NODES)


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that links reach, for every node of the edges (a, b).

    Every round takes the smallest label among the neighbours and then follows the labels one step
    further, so rounds grow with the logarithm of the longest chain.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component"))
    labels = labels.checkpoint()
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        better = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        far = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        now = better.join(far, "component").select("node", "old", F.least("component", "next").alias("component"))
        now = now.checkpoint()
        if now.where("component != old").isEmpty():
            return now.select("node", "component")
        labels = now.select("node", "component")


def _measured(pairs: DataFrame, nodes: DataFrame, min_percent: int) -> DataFrame:
    """Pairs (a, b) with their exact distance, and whether they link."""
    sets = nodes.select("node", "n", "shared")
    both = pairs.join(sets.toDF("b", "n_b", "set_b"), "b").join(sets.toDF("a", "n_a", "set_a"), "a")
    common = F.size(F.array_intersect("set_a", "set_b"))
    joint = F.col("n_a") + F.col("n_b") - F.col("common")
    return both.select("a", "b", "n_a", "n_b", common.alias("common")).select(
        "a", "b", (1 - F.col("common") / joint).alias("distance"), (F.col("common") * 100 >= joint * min_percent).alias("linked")
    )


def _classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, c): the class that the links put each node in."""
    known = nodes.select("node").join(components(links), "node", "left")
    return known.select("node", F.coalesce("component", "node").alias("c")).checkpoint()


def _star_links(nodes: DataFrame, min_percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Links with pivots, the classes that they make, and the nodes whose regions hold several classes.

    A region has a pivot for every doubling of its size, up to ``PIVOTS``. The first is its most
    central document, whose shingles the most documents hold; the others are drawn by hash. A document
    is measured against those of its largest region, which many documents share, and one of its smallest.
    """
    members = nodes.select("node", "central", F.explode("regions").alias("region")).checkpoint()
    pivots = [F.max_by("node", F.struct("central", "node")).alias("p0")]
    pivots += [F.min_by("node", F.xxhash64("node", F.lit(i))).alias(f"p{i}") for i in range(1, PIVOTS)]
    regions = members.groupBy("region").agg(F.count(F.lit(1)).alias("f"), *pivots).where("f > 1")
    some = F.slice(F.array(*[f"p{i}" for i in range(PIVOTS)]), F.lit(1), F.least(F.lit(PIVOTS), F.ceil(F.log2("f")).cast("int")))
    near = members.join(regions.select("region", F.struct("f", some.alias("pivots")).alias("r")), "region")
    near = near.groupBy("node").agg(F.max("r").alias("large"), F.min("r").alias("small"))
    pairs = near.select(
        F.col("node").alias("a"), F.explode(F.concat("large.pivots", F.slice("small.pivots", 1, 1))).alias("b")
    ).where("a != b").distinct()
    links = _measured(pairs, nodes, min_percent).where("linked").select("a", "b").checkpoint()
    classes = _classes(nodes, links)
    placed = members.join(classes, "node")
    mixed = placed.groupBy("region").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low < high")
    return links, classes, placed.join(mixed, "region").select("node").distinct()


def _links(nodes: DataFrame, min_percent: int) -> DataFrame:
    """Links (a, b) that connect all nodes of a class."""
    links, classes, open_ = _star_links(nodes, min_percent)
    # The same join again, now between classes: only shingles of several classes count as shared.
    held = nodes.join(open_, "node").join(classes, "node").select(
        "node", "n", "c", "central", F.explode("shared").alias("region")
    )
    held = held.checkpoint()
    mixed = held.groupBy("region").agg(F.count(F.lit(1)).alias("f"), F.min("c").alias("low"), F.max("c").alias("high"))
    shared = held.join(mixed.where("low < high").select("region", "f"), "region").groupBy("node", "n", "c", "central").agg(
        F.sort_array(F.collect_list(F.struct("f", "region"))).alias("by_rarity")
    )
    spare = F.size("by_rarity") - F.ceil(F.col("n") * min_percent / 100).cast("int")
    border = shared.where(spare >= 0).select(
        "node", "n", "c", "central", F.size("by_rarity").alias("m"), F.posexplode(F.slice("by_rarity", F.lit(1), spare + 1)).alias("at", "r")
    )
    # ``left`` counts the shingles from here on: all that two documents meeting here can share.
    border = border.select("node", "n", "c", "central", "r.region", (F.col("m") - F.col("at")).alias("left")).checkpoint()
    pivots = border.groupBy("region").agg(F.max_by("node", F.struct("central", "node")).alias("pivot"), F.min("c").alias("low"), F.max("c").alias("high"))
    border = border.join(pivots.where("low < high").select("region", "pivot"), "region")
    measured = _measured(border.where("node != pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct(), nodes, min_percent).checkpoint()
    # Links with these pivots join classes too, which leaves fewer pairs to compare.
    links = links.union(measured.where("linked").select("a", "b")).checkpoint()
    border = border.drop("c").join(_classes(nodes, links), "node")
    border = border.join(measured.select(F.col("a").alias("node"), F.col("b").alias("pivot"), "distance"), ["node", "pivot"], "left")
    border = border.select("region", "node", "n", "c", "left", F.coalesce("distance", F.lit(0.0)).alias("d")).checkpoint()
    # By the triangle inequality, two linked documents are about as far from their region's pivot.
    window = F.abs(F.col("d") - F.col("d_2")) <= 1 - min_percent / 100 + 1e-9
    other = border.select("region", *[F.col(x).alias(f"{x}_2") for x in ("node", "n", "d", "c", "left")])
    enough = F.least("left", "left_2") * (100 + min_percent) >= (F.col("n") + F.col("n_2")) * min_percent
    rest = border.join(other, "region").where((F.col("c") < F.col("c_2")) & window & enough)
    rest = rest.select(F.col("node").alias("a"), F.col("node_2").alias("b")).distinct()
    return links.union(_measured(rest, nodes, min_percent).where("linked").select("a", "b"))


def find_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """One row per document: key, ``n_shingles``, ``component_id`` and ``first_of_component``.

    ``component_id`` is the smallest key that links reach; ``first_of_component`` marks one document
    of each class, with that key. Texts without words are each a class of their own.
    """
    spark: SparkSession = documents.sparkSession
    checkpoint_root(spark)
    slices = shuffle_partitions(spark)
    rows = documents.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    path = table_dir(spark, "near_duplicates")
    _nodes(_meet(_slices(rows, slices, shingle_words), slices), slices, min_percent).write.parquet(path)
    table = spark.read.schema(_NODES).parquet(path)

    same = ["n_shingles", "set_1", "set_2"]
    sets = table.where("set_1 is not null").groupBy(*same).agg(
        F.min("row").alias("row"), F.min(F.struct(F.col("key").isNull(), "key", "row")).alias("first")
    ).checkpoint()
    nodes = sets.select("row").join(table.select("row", "n_shingles", "shared", "regions", "central"), "row")
    nodes = nodes.toDF("node", "n", "shared", "regions", "central").checkpoint()
    classes = components(_links(nodes, min_percent))
    known = sets.join(classes, sets["row"] == classes["node"], "left").withColumn("c", F.coalesce("component", "row"))
    firsts = known.groupBy("c").agg(F.min("first").alias("first"))
    known = known.drop("first").join(firsts, "c").select(*same, F.col("first.key").alias("class_key"), F.col("first.row").alias("class_row"))
    return table.select("row", "key", *same).join(known, same, "left").select(
        F.col("key").alias(key),
        "n_shingles",
        F.when(F.col("class_row").isNull(), F.col("key")).otherwise(F.col("class_key")).alias("component_id"),
        (F.coalesce("class_row", "row") == F.col("row")).alias("first_of_component"),
    )

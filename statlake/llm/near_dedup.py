"""Near-duplicate groups from bottom-k sketches of one hash function.

The sketch of a document is the ``SKETCH`` smallest hashes of its word shingles.
For two sets of similarity 0.8, at least ``SHARED`` of the smallest values of
their union lie in both sketches, but for a chance of about 1 in 10 million.

1. Documents with equal shingle sets become one class, represented by the
   smallest doc_id, so copies cost no comparison.
2. Inverted lists gather the classes that retain a value.  A class enters only
   the lists of its rarest values: as many as must hold one common value if
   ``SHARED`` values are common (prefix filtering).
3. In each list the first class, its leader, is compared with all others: the sketch
   of the union estimates the similarity, and the full shingle sets confirm a link.
   Linked classes are merged, so most of a large group of near copies is joined in a
   number of comparisons proportional to its size.
4. Lists that still hold classes of several components are put together by leader.
   Their classes outside the largest component are compared with all their others in blocks
   of at most about ``BLOCK`` by ``BLOCK`` classes, or ``BLOCK_SHINGLES`` shingles: first by their sketches, which rule out most classes,
   and then, for the classes left, on the full sets.  Only links leave a block.

No link between two components is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statlake.llm.batches import ids_repeat, renumbered, slices, texts_of
from statlake.llm.shingles import shingle_set
from statlake.operators.joins import join_checked
from statlake.session import checkpoint_root
from statlake.sources.tables import read_table

SKETCH = 64
SHARED = 32
SIMILAR_PERCENT = 80
BLOCK = 512
BLOCK_SHINGLES = 200_000
# Sets up to this size and all sets similar to them fit into a sketch as a whole.
WHOLE = SKETCH * SIMILAR_PERCENT // 100


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets; null if empty) and sketch."""
    def run(batches):
        for batch in slices(batches):
            sizes, keys, retained = [], [], []
            for text in batch["text"].to_pylist():
                shingles = shingle_set(text, words)
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                retained.append((shingles[:SKETCH] >> np.uint64(1)).astype(np.int64))  # keeps the order
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(retained, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "sketch"])

    return texts_of(docs).mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, sketch array<long>")


def inverted_lists(classes: DataFrame) -> DataFrame:
    """(value, id, n): the classes that hold a value among their rarest retained ones.

    Values that only one class retains join nothing, but take their places in the order.
    """
    values = classes.select("id", "n", F.explode("sketch").alias("value"))
    k = F.least("n", F.lit(SKETCH))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("df")).filter("df > 1")
    common = F.when(F.col("n") <= WHOLE, F.ceil(F.col("n") * SIMILAR_PERCENT / 100)).otherwise(SHARED)
    by_class = Window.partitionBy("id")
    return (values.join(shared, "value")
            .withColumn("place", F.row_number().over(by_class.orderBy("df", "value")))
            .withColumn("alone", k - F.count(F.lit(1)).over(by_class))
            .filter(F.col("place") + F.col("alone") <= k - common + 1)
            .select("value", "id", "n"))


def _brief(sketch: str) -> Column:
    """The upper halves of the retained values, in the same order: enough to compare two sketches."""
    return F.transform(sketch, lambda v: F.shiftright(v, 32).cast("int")).alias(sketch)


def _may_be_similar(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs whose union sketch has enough values of both sketches."""
    for side in "ab":
        pairs = pairs.join(classes.select(F.col("id").alias(side), _brief("sketch").alias(f"s{side}")), side)
    union = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, SKETCH)
    both = F.size(F.array_intersect(union, F.array_intersect("sa", "sb")))
    return pairs.filter(both >= F.least(F.lit(SHARED), F.ceil(F.size(union) * SIMILAR_PERCENT / 100))) \
        .select("a", "b")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Pairs whose whole shingle sets reach the similarity."""
    used = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = join_checked(texts, used, ["doc_id"], "left_semi").dropDuplicates(["doc_id"])
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"t{side}")), side)

    def run(batches):
        for batch in slices(batches):
            similar = []
            for left, right in zip(batch["ta"].to_pylist(), batch["tb"].to_pylist(), strict=True):
                left, right = shingle_set(left, words), shingle_set(right, words)
                common = len(np.intersect1d(left, right, assume_unique=True))
                union = len(left) + len(right) - common
                similar.append(100 * common >= SIMILAR_PERCENT * union)
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return pairs.mapInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every linked id; the component is its smallest id.

    Every round hangs the larger neighbours of each id below its smallest one, then
    the smaller ones, until all components are stars.  ``links`` has columns a and b.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        links = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.*").filter("a != b").distinct().checkpoint())
        ends = links.groupBy(F.col("a").alias("b")).agg(F.count(F.lit(1)).alias("n"))
        if ends.filter("n > 1").isEmpty() and links.join(ends, "b", "left_semi").isEmpty():
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _open_groups(lists: DataFrame, found: DataFrame) -> DataFrame:
    """(leader, id, component) of the lists with uncompared classes of several components."""
    rows = lists.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    several = (rows.groupBy("value").agg(F.min("id").alias("leader"), F.min("component").alias("c1"),
                                         F.max("component").alias("c2"), F.count(F.lit(1)).alias("n"))
               .filter("c1 != c2 AND n > 2").select("value", "leader"))
    return rows.join(several, "value").select("leader", "id", "component").distinct()


def _blocks(groups: DataFrame) -> DataFrame:
    """The groups cut into blocks that bring every class outside the largest component before all others.

    ``weight`` is the share of a block that a class takes up.

    ``asks`` and ``seen`` tell on which side of its block (leader, line, column) a class stands.
    Groups of one block share a ``bundle``, so that a task is not called for a few classes.
    """
    bundles = int(groups.agg(F.sum("weight")).first()[0] or 0) // 4 + 1
    parts = groups.groupBy("leader", "component").agg(F.sum("weight").alias("n"))
    sizes = parts.groupBy("leader").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                        F.sum("n").alias("all"), (F.sum("n") - F.max("n")).alias("asked"), F.count(F.lit(1)).alias("parts"))
    rows = (groups.join(sizes, "leader").filter("parts > 1")
            .withColumn("columns", F.ceil("all")).withColumn("lines", F.ceil("asked")))
    # A group that fits one block needs each class once, on both sides.
    seen = rows.select("leader", "id", "component", F.expr("columns = 1 AND component != main").alias("asks"),
                       F.lit(True).alias("seen"), F.expr("columns > 1").alias("several"), F.explode(F.expr("sequence(0, lines - 1)")).alias("line"),
                       F.pmod(F.xxhash64("id"), "columns").alias("column"))
    asking = rows.filter("columns > 1 AND component != main").select(
        "leader", "id", "component", F.lit(True).alias("asks"), F.lit(False).alias("seen"),
        F.pmod(F.xxhash64("id"), "lines").alias("line"),
        F.explode(F.expr("sequence(0, columns - 1)")).alias("column"))
    together = F.pmod(F.xxhash64("leader"), F.lit(bundles))
    return seen.unionByName(asking.withColumn("several", F.lit(True))) \
        .withColumn("bundle", F.when(F.col("several"), F.col("leader")).otherwise(together)).drop("several")


def _shared(blocks: pa.Table, sets: list[np.ndarray]):
    """For each asking class: its row, the rows it sees in other components, and the common elements."""
    leader, component = blocks["leader"].to_numpy(), blocks["component"].to_numpy()
    asks, seen = (blocks[c].to_numpy(zero_copy_only=False) for c in ("asks", "seen"))
    order = np.argsort(leader, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(leader[order])) + 1):
        others = rows[seen[rows]]
        if not len(others):
            continue
        rows = np.concatenate([others, rows[~seen[rows]]])
        sizes = np.array([len(sets[k]) for k in rows])
        ends = np.cumsum(sizes)
        elements, places = np.unique(np.concatenate([sets[k] for k in rows]), return_inverse=True)
        starts = ends[:len(others)] - sizes[:len(others)]
        of_others = places[:ends[len(others) - 1]]
        held = np.zeros(len(elements), np.int64)
        for at in np.flatnonzero(asks[rows]):
            own = places[ends[at] - sizes[at]:ends[at]]
            held[own] = 1
            common = np.add.reduceat(held[of_others], starts)
            held[own] = 0
            apart = component[others] != component[rows[at]]
            yield rows[at], others[apart], common[apart]


def _worth_reading(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of the groups whose sketch leaves a link to another component possible."""
    def compare(block: pa.Table) -> pa.Table:
        n = np.minimum(block["n"].to_numpy(), SKETCH)
        sketches = [s.values.to_numpy() for s in block["sketch"]]
        kept = np.zeros(len(n), bool)
        for k, others, common in _shared(block, sketches):
            needed = np.minimum(SHARED, -(-SIMILAR_PERCENT * np.maximum(n[others], n[k]) // 100))
            similar = others[common >= needed]
            kept[similar] = True
            kept[k] |= len(similar) > 0
        return block.select(["leader", "id", "component"]).filter(pa.array(kept))

    return (_blocks(groups.withColumn("weight", F.lit(1 / BLOCK))).join(classes.select("id", "n", _brief("sketch")), "id")
            .groupBy("bundle", "line", "column").applyInArrow(compare, "leader long, id long, component long")
            .distinct())


def _compare_in_blocks(groups: DataFrame, classes: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Links between components within each group, on the full shingle sets."""
    used = groups.select(F.col("id").alias("doc_id")).distinct()
    texts = join_checked(texts, used, ["doc_id"], "left_semi").dropDuplicates(["doc_id"])

    def compare(block: pa.Table) -> pa.Table:
        ids = block["id"].to_numpy()
        sets = [shingle_set(t, words) for t in block["text"].to_pylist()]
        sizes = np.array(list(map(len, sets)))
        links = []
        for k, others, common in _shared(block, sets):
            similar = 100 * common >= SIMILAR_PERCENT * (sizes[others] + sizes[k] - common)
            links += [(ids[k], ids[j]) for j in others[similar]]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    weight = F.greatest(F.lit(1 / BLOCK), F.col("n") / BLOCK_SHINGLES)
    groups = groups.join(classes.select("id", weight.alias("weight")), "id").checkpoint()
    return (_blocks(groups).join(texts.withColumnRenamed("doc_id", "id"), "id")
            .groupBy("bundle", "line", "column").applyInArrow(compare, "a long, b long"))


def linked_classes(classes: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """(id, component) of the classes that are linked with another one."""
    lists = inverted_lists(classes).checkpoint()
    leaders = lists.groupBy("value").agg(F.min_by(F.struct(F.col("id").alias("a"), F.col("n").alias("na")), "id").alias("l"))
    pairs = (lists.join(leaders, "value").select("l.*", F.col("id").alias("b"), "n").filter("a != b")
             .filter(100 * F.least("n", "na") >= SIMILAR_PERCENT * F.greatest("n", "na"))
             .select("a", "b").distinct())
    links = _confirmed(_may_be_similar(pairs, classes).checkpoint(), texts, words).checkpoint()
    groups = _worth_reading(_open_groups(lists, components(links)).checkpoint(), classes).checkpoint()
    return components(links.unionByName(_compare_in_blocks(groups, classes, texts, words).checkpoint()))


def near_duplicates(docs: DataFrame, words: int = 5) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of ``words``-word shingles have a
    similarity (intersection over union) of at least 0.8; component_id is the
    smallest doc_id reachable over links, and that document is kept.  Words lie
    between ASCII white space, A-Z lower-cased.  A shorter text has its whole
    sequence as its one shingle.  Null, empty and blank texts have none and stay
    alone.  Rows that repeat a doc_id or have none are compared each on its own; a null
    component_id means that no row of the group has an id.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    if ids_repeat(docs):
        rows = renumbered(docs.select("doc_id", "text"))
        given = rows.select("doc_id", F.col("row.doc_id").alias("given"))
        # Numbers follow the ids, so the smallest number of a group is that of its smallest id.
        return (_groups(rows, words).join(given, "doc_id").drop("doc_id").withColumnRenamed("given", "doc_id")
                .join(given.withColumnRenamed("doc_id", "component_id"), "component_id")
                .select("doc_id", "n_shingles", F.col("given").alias("component_id"))
                .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
    return _groups(docs, words).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _groups(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles and component_id of documents that each have a doc_id of their own."""
    rows = sketches(docs, words).checkpoint()
    sets = (rows.filter("set_key IS NOT NULL").groupBy("set_key")
            .agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("size")))
    classes = (rows.join(sets, "set_key").filter("doc_id = id").dropDuplicates(["id"])
               .select("id", F.col("n_shingles").alias("n"), "sketch"))
    found = linked_classes(classes.checkpoint(), texts_of(docs, even=False), words)
    groups = (sets.join(found, "id", "left").filter("size > 1 OR component IS NOT NULL")
              .select("set_key", F.coalesce("component", "id").alias("component_id")))
    return (rows.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs, with the document that stays."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=2)

"""Near duplicates: a Jaccard join on word 5-grams with Bayesian pruning.

Texts with the same set of 5-grams are one class and take part once.  MinHash
values in bands propose pairs of classes; their further values are compared a
few at a time, and a pair is dropped as soon as it is all but impossible that
its similarity reaches the threshold.  What remains is connected to clusters,
and all pairs inside a cluster are measured exactly.  Large groups are cut into
blocks whose pairs are compared in tasks of their own; a task passes on the
edges that hold a group together and counts, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlane.config import new_scratch_dir
from eventlane.llm.bytetext import U64, Texts, mix, pieces, prefix_hashes, run_hashes, span_hashes
from eventlane.llm.columns import unused
from eventlane.llm.components import components
from eventlane.sources.tables import read_table

SHINGLE, THRESHOLD = 5, (4, 5)  # five words; a similarity of 4/5
HASHES, ROWS = 64, 3
#: Pairs are dropped when the posterior of reaching the threshold falls below.
TOLERANCE = 1e-6
BLOCK = 256
_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 2**63, HASHES, dtype=np.uint64) * U64(2) + U64(1)


def least_matches(compared: int) -> int:
    """Equal values among ``compared`` below which a pair is dropped.  Values
    are kept as one byte, so different ones are equal once in 256; before the
    comparison every similarity is equally likely."""
    s = (np.arange(2000) + 0.5) / 2000
    p = s + (1 - s) / 256
    for matches in range(compared + 1):
        weight = np.exp(matches * np.log(p) + (compared - matches) * np.log1p(-p + 1e-300))
        if weight[s >= THRESHOLD[0] / THRESHOLD[1]].sum() >= TOLERANCE * weight.sum():
            return matches
    return compared


_STEPS = [(n, least_matches(n)) for n in range(16, HASHES + 1, 16)]


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 5-gram hashes of each text, and the place of each text's
    first; a text of fewer words is one shingle, one without words has none."""
    starts, ends, first = texts.words()
    words, counts = span_hashes(prefix_hashes(texts.data), starts, ends), np.diff(first)
    owner = np.repeat(np.arange(len(texts)), counts)
    grams = run_hashes(words, SHINGLE)
    inside = np.flatnonzero(owner[: len(grams)] == owner[SHINGLE - 1 :]) if len(grams) else np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    sums = prefix_hashes(words)
    grams = np.r_[grams[inside], span_hashes(sums, first[short], first[short + 1])]
    owner = np.r_[owner[inside], short]
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id and row, the name of the text's set of shingles, MinHash bytes and
    band keys; the first two alone for texts without words."""
    for part, texts in pieces(batches):
        grams, first = shingle_sets(texts)
        own, empty = np.flatnonzero(np.diff(first)), np.flatnonzero(np.diff(first) == 0)
        ids = lambda chosen: [part.column(c).take(pa.array(chosen)) for c in ("doc_id", "row")]
        if len(empty):
            yield pa.RecordBatch.from_arrays([*ids(empty), pa.nulls(len(empty), pa.binary()), pa.nulls(len(empty), pa.binary()),
                                              pa.nulls(len(empty), pa.list_(pa.int64()))], ["doc_id", "row", "name", "values", "bands"])
        if not len(own):
            continue
        at = first[own]
        low = mix(np.stack([np.minimum.reduceat(grams * f, at) for f in _FACTORS], 1))
        bands = [mix(run_hashes(low[:, b * ROWS : (b + 1) * ROWS].ravel(), ROWS)[::ROWS] + U64(b)) for b in range(HASHES // ROWS)]
        name = np.stack([np.add.reduceat(mix(grams + U64(1)), at), np.bitwise_xor.reduceat(mix(grams + U64(2)), at)], 1)
        yield pa.RecordBatch.from_arrays([
            *ids(own), pa.array([x.tobytes() for x in name], pa.binary()), pa.array([x.tobytes() for x in (low >> U64(56)).astype(np.uint8)], pa.binary()),
            pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * len(bands), pa.int32()), pa.array(np.stack(bands, 1).astype(np.int64).ravel()))], ["doc_id", "row", "name", "values", "bands"])


def in_blocks(rows: DataFrame, group: str, member: str, size: str) -> DataFrame:
    """Rows dealt to tasks (group, low, high) so that any two members of a group
    meet in one; ``part`` is a row's own block."""
    blocks = F.ceil(F.col(size) / BLOCK)
    rows = rows.withColumn("part", F.pmod(F.xxhash64(member), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
    rows = rows.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("other", size)
    return rows.repartition(group, "low", "high").sortWithinPartitions(group, "low", "high", member)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in runs of complete groups, with the number of each row's
    group; a member that comes again is left out."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        keys = np.stack([table.column(c).to_numpy() for c in ("group", "low", "high", "member")], 1)
        again = np.r_[False, (keys[1:] == keys[:-1]).all(1)] if len(keys) else np.zeros(0, bool)
        if again.any():
            table, keys = table.filter(pa.array(~again)), keys[~again]
        keys = keys[:, :3]
        number = np.cumsum(np.r_[False, (keys[1:] != keys[:-1]).any(1)]) if len(keys) else np.zeros(0, np.int64)
        last = int(np.searchsorted(number, number[-1])) if len(keys) else 0
        held = table.slice(last)
        if last:
            yield table.slice(0, last).combine_chunks(), number[:last]
    if held is not None and held.num_rows:
        yield held.combine_chunks(), np.zeros(held.num_rows, np.int64)


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect what the given edges connect, fewer than there are nodes."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while root.get(x, x) != x:
            root[x] = x = root.get(root[x], root[x])
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        p, q = top(x), top(y)
        if p != q:
            root[max(p, q)] = min(p, q)
            kept.append((x, y))
    return kept


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the members of each bucket by more and more of their values."""
    for table, number in _whole_groups(batches):
        values = np.frombuffer(b"".join(table.column("values").to_pylist()), np.uint8).reshape(-1, HASHES)
        ids, part = table.column("member").to_numpy(), table.column("part").to_numpy()
        across = table.column("low").to_numpy() != table.column("high").to_numpy()
        edges, gap = [], 1
        while True:
            left = np.flatnonzero(number[:-gap] == number[gap:]) if gap < len(number) else []
            if not len(left):
                break
            right, done = left + gap, 0
            apart = ~across[left] | (part[left] != part[right])
            left, right = left[apart], right[apart]
            equal = np.zeros(len(left), np.int64)
            for upto, least in _STEPS:
                equal += (values[left, done:upto] == values[right, done:upto]).sum(1)
                stay = equal >= least
                left, right, equal, done = left[stay], right[stay], equal[stay], upto
            edges.append((ids[left], ids[right]))
            gap += 1
        if edges:
            kept = _forest(*(np.concatenate(x) for x in zip(*edges, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array([e[0] for e in kept], pa.int64()), pa.array([e[1] for e in kept], pa.int64())], ["a", "b"])


def _exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Measure all pairs of each group; rows (a, b, 0) connect similar ones and
    rows (a, null, n) count the documents that ``a`` is similar to."""
    for table, number in _whole_groups(batches):
        ids, part, copies = (table.column(c).to_numpy() for c in ("member", "part", "copies"))
        across = table.column("low").to_numpy() != table.column("high").to_numpy()
        bounds = np.r_[np.flatnonzero(np.r_[True, number[1:] != number[:-1]]), len(number)]
        edges, counted = [], []
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            grams, first = shingle_sets(Texts(table.column("text").slice(begin, end - begin).combine_chunks()))
            sizes, owner = np.diff(first), np.repeat(np.arange(end - begin), np.diff(first))
            _, column, often = np.unique(grams, return_inverse=True, return_counts=True)
            shared = often[column] > 1
            _, column = np.unique(column[shared], return_inverse=True)
            owner, order = owner[shared], np.argsort(column, kind="stable")
            owner, column = owner[order], column[order]
            common = np.zeros((end - begin, end - begin), np.float64)
            for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
                rows = slice(*np.searchsorted(column, (low, low + 4096)))
                has = np.zeros((end - begin, 4096), np.float32)
                has[owner[rows], column[rows] - low] = 1
                common += has @ has.T
            similar = THRESHOLD[1] * common >= THRESHOLD[0] * (sizes[:, None] + sizes[None, :] - common)
            np.fill_diagonal(similar, False)
            if across[begin]:
                similar &= part[begin:end, None] != part[None, begin:end]
            left, right = np.nonzero(np.triu(similar))
            edges += _forest(ids[begin:end][left], ids[begin:end][right])
            links = similar @ copies[begin:end]
            counted += [(i, n) for i, n in zip(ids[begin:end].tolist(), links.tolist(), strict=True) if n]
        yield pa.RecordBatch.from_arrays([pa.array([e[0] for e in edges] + [c[0] for c in counted], pa.int64()), pa.array([e[1] for e in edges] + [None] * len(counted), pa.int64()),
                                          pa.array([0] * len(edges) + [int(c[1]) for c in counted], pa.int64())], ["a", "b", "n"])


def _row(docs: DataFrame) -> Column:
    """What tells rows apart: doc_ids may repeat or be null."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _with_classes(docs: DataFrame) -> DataFrame:
    """(row, doc_id, head, text_id, n_links) for each row of (doc_id, text);
    ``head`` is the doc_id and row that stands for all similar ones."""
    spark, folder = docs.sparkSession, new_scratch_dir(docs.sparkSession, "near_duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _row(docs).alias("row"), "text")
    docs.mapInArrow(_describe, "doc_id long, row long, name binary, values binary, bands array<long>").write.parquet(f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    described.filter("name IS NOT NULL").groupBy("name").agg(F.min("row").alias("member"), F.min(own).alias("head"), F.count(F.lit(1)).alias("copies"), F.first("values").alias("values"), F.first("bands").alias("bands")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    buckets = classes.select("member", F.explode("bands").alias("group"))
    shared = buckets.join(buckets.groupBy("group").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"), "group")
    likely = in_blocks(shared.join(classes.select("member", "values"), "member"), "group", "member", "size").mapInArrow(_likely, "a long, b long")
    clusters = components(likely)
    sized = clusters.join(clusters.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component").select(F.col("component").alias("group"), F.col("node").alias("member"), "size")
    sized = sized.join(classes.select("member", "copies"), "member")
    texts = docs.filter("text IS NOT NULL").select(F.col("row").alias("member"), "text")
    in_blocks(sized.join(texts, "member"), "group", "member", "size").mapInArrow(_exact, "a long, b long, n long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    similar = components(links.filter("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "member")
    heads = similar.join(classes.select("member", "head"), "member").groupBy("component").agg(F.min("head").alias("first"))
    classes = classes.join(similar.join(heads, "component"), "member", "left").join(
        links.filter("b IS NULL").groupBy(F.col("a").alias("member")).agg(F.sum("n").alias("n")), "member", "left")
    alone = described.filter("name IS NULL").select("row", "doc_id", own.alias("head"), F.col("doc_id").alias("text_id"), F.lit(0).cast("long").alias("n_links"))
    return described.select("row", "doc_id", "name").join(classes.select("name", "head", "first", "copies", "n"), "name").select(
        "row", "doc_id", F.coalesce("first", "head").alias("head"), F.col("head.doc_id").alias("text_id"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")).unionAll(alone)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text).

    class_id is the smallest doc_id that a chain of similar documents leads to,
    text_id the smallest with the same shingles, and n_links the number of
    other documents that are similar to this one, copies included.  doc_id must
    be a whole number; rows that repeat one are documents of their own, and a
    null one counts as the largest.  A text that is null or without words is
    like no other: its document is a class of its own.
    """
    return _with_classes(docs).select("doc_id", F.col("head.doc_id").alias("class_id"), "text_id", "n_links")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each class the one with the
    smallest doc_id stays, with its own columns.  Of rows with the same doc_id
    and text one stays.  Texts without words stay."""
    row, gone, turn = (unused(docs, name) for name in ("row", "gone", "turn"))
    others = _with_classes(docs).filter("row <> head.row").select(F.col("row").alias(gone)).distinct()
    rows = docs.withColumn(row, _row(docs)).join(others, F.col(row) == F.col(gone), "left_anti")
    first = F.row_number().over(Window.partitionBy(row).orderBy(row))
    return rows.withColumn(turn, first).filter(F.col(turn) == 1).drop(turn, row)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document of ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents"))

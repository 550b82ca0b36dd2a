"""Hard negatives: rows of another label that score close to, but clearly below,
an anchor's positives.

A score is the inner product of two vectors of integers floor(256 * x).  Rows
are stored in windows of neighbours: sorted by the nearest of a few reference
directions and the angle to it.  A window knows the range of its rows' angles to
every reference and the range of their norms.  By the triangle inequality for
angles, these and an anchor's own angles bound the cosine, and with the norms
the score, of every row of the window.  Only windows whose bounds overlap the
scores that an anchor still looks for are scored, in whole matrices.

Anchors are dealt into blocks of about ANCHORS_AT_ONCE.  Each block is sent to all
tasks, which return the best of their own windows, so rows never move after
they are stored.  The work grows with anchors times rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlane.config import new_scratch_dir

REFERENCES = 32
WINDOW_BYTES = 1 << 20
ROWS_PER_TASK = 65_536
ANCHORS_AT_ONCE = 16_384
#: Scores held at once when anchors meet a window.
SCORES_AT_ONCE = 1 << 21
POSITIVES, NEGATIVES = 5, 10
#: A negative scores between these per cent of its positive.
LEAST_SHARE, MOST_SHARE = 30, 90
#: Slack for the rounding of angles, in radians, and of scores, as a share.
ANGLE_SLACK, SCORE_SLACK = 1e-6, 1e-9
_FAR = 2**63 - 1
_WINDOW = ("size int, ids array<bigint>, labels array<bigint>, vectors binary, low_angles array<double>, high_angles array<double>, "
           "low_norm double, high_norm double")


def usable_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, label, size, vector) of the rows that take part: one row per id (the
    smallest label, then vector), with a label and a vector of finite numbers.
    ``vector`` holds floor(256 * x) as doubles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            sizes = np.diff(vectors.offsets.to_numpy()).astype(np.int64)
            ends = np.cumsum(sizes)
            values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            bad = np.r_[0, np.cumsum(~np.isfinite(values))]
            whole = np.flatnonzero((sizes > 0) & (bad[ends] == bad[ends - sizes]))
            if len(whole):
                data = [np.floor(256 * values[ends[k] - sizes[k] : ends[k]]).tobytes() for k in whole]
                part = batch.take(pa.array(whole))
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), part.column("label"), pa.array(sizes[whole].astype(np.int32)), pa.array(data, pa.binary())],
                                                 ["vec_id", "label", "size", "vector"])

    known = rows.filter("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
    known = known.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("embedding").cast("array<double>"))
    found = known.mapInArrow(run, "vec_id bigint, label bigint, size int, vector binary")
    return found.groupBy("vec_id").agg(F.min(F.struct("label", "size", "vector")).alias("r")).select("vec_id", "r.*")


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, size)


def _directions(vectors: DataFrame) -> np.ndarray:
    """Unit vectors of up to REFERENCES rows, picked by hash among rows of one size."""
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).select("size", "vector").toArrow()
    sizes = picked.column("size").to_numpy()
    if not len(sizes):
        return np.zeros((0, 0))
    size = int(np.bincount(sizes).argmax())
    found = np.unique(_matrix(picked.filter(pa.array(sizes == size)).column("vector"), size), axis=0)
    found = found[np.abs(found).max(axis=1) > 0]
    return found / _norms(found)[:, None]


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of every row to every direction; none where sizes differ."""
    if not len(directions) or vectors.shape[1] != directions.shape[1]:
        return np.zeros((len(vectors), 0))
    cosines = vectors @ directions.T / np.maximum(_norms(vectors), 1e-300)[:, None]
    return np.arccos(np.clip(cosines, -1, 1))


def windows(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    """All rows in windows of neighbours (see the module's description)."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            near, angle = np.zeros(len(sizes), np.int32), np.zeros(len(sizes))
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                angles = _angles(_matrix(batch.column("vector").take(pa.array(own)), size), directions)
                if angles.shape[1]:
                    near[own], angle[own] = angles.argmin(axis=1), angles.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near), pa.array(angle)], [*batch.schema.names, "near", "angle"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, start = batch.column("size").to_numpy(), 0
            while start < len(sizes):
                size = int(sizes[start])
                stop = start + min(max(1, WINDOW_BYTES // (8 * size)), int(np.searchsorted(sizes[start:], size, side="right")))
                part, start = batch.slice(start, stop - start), stop
                matrix = _matrix(part.column("vector"), size)
                angles, norms = _angles(matrix, directions), _norms(matrix)
                row = {"size": size, "ids": part.column("vec_id").to_pylist(), "labels": part.column("label").to_pylist(), "vectors": matrix.tobytes(),
                       "low_angles": angles.min(axis=0).tolist(), "high_angles": angles.max(axis=0).tolist(), "low_norm": float(norms.min()), "high_norm": float(norms.max())}
                yield pa.RecordBatch.from_pylist([row], pa.schema([
                    ("size", pa.int32()), ("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())), ("vectors", pa.binary()),
                    ("low_angles", pa.list_(pa.float64())), ("high_angles", pa.list_(pa.float64())), ("low_norm", pa.float64()), ("high_norm", pa.float64())]))

    cores, n = vectors.sparkSession.sparkContext.defaultParallelism, vectors.count()
    tasks = max(1, -(-n // ROWS_PER_TASK), min(4 * cores, n // 1024))
    order = ["size", "near", "angle", "vec_id"]
    placed = vectors.mapInArrow(place, "vec_id bigint, label bigint, size int, vector binary, near int, angle double")
    return placed.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(cut, _WINDOW)


@dataclass
class Asks:
    """What a block of anchors looks for: per ask an anchor's position, the range
    of scores, and whether the label must be the same.  Asks of one anchor are
    neighbours; anchors are of one vector size."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray
    of: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool
    most: int

    def part(self, anchors: slice) -> Asks:
        own = slice(*np.searchsorted(self.of, (anchors.start, anchors.stop)))
        return Asks(self.ids[anchors], self.labels[anchors], self.vectors[anchors], self.angles[anchors],
                    self.of[own] - anchors.start, self.low[own], self.high[own], self.same, self.most)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; beyond 64 bits, the nearest 64-bit integer."""
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return a @ b.T
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, -_FAR, _FAR).astype(np.int64)


def _best(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Positions of the first ``most`` of each group: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -scores, groups))
    ordered = groups[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    rank = np.arange(len(ordered)) - np.repeat(starts, np.diff(np.r_[starts, len(ordered)]))
    return order[rank < most]


class Search:
    """The best rows so far for the asks of some anchors."""

    def __init__(self, asks: Asks):
        self.asks, self.bar = asks, asks.low.copy()
        self.firsts = np.flatnonzero(np.r_[True, asks.of[1:] != asks.of[:-1]])
        self.anchors, self.counts = asks.of[self.firsts], np.diff(np.r_[self.firsts, len(asks.of)])
        self.top = np.maximum.reduceat(asks.high, self.firsts)
        self.norms = _norms(asks.vectors)
        self.found = tuple(np.zeros(0, np.int64) for _ in range(3))  # ask, score, id

    def overlapping(self, window: dict, least: np.ndarray) -> np.ndarray:
        """Positions in ``anchors`` whose bounds for the window overlap the scores still looked for."""
        low, high = np.array(window["low_angles"]), np.array(window["high_angles"])
        angles = self.asks.angles[self.anchors]
        nearest, farthest = np.zeros(len(angles)), np.full(len(angles), np.pi)
        if angles.shape[1] and len(low):
            nearest = np.maximum(0, np.maximum(low - angles, angles - high).max(axis=1) - ANGLE_SLACK)
            farthest = np.minimum(np.pi, np.minimum(angles + high, 2 * np.pi - angles - low).min(axis=1) + ANGLE_SLACK)
        upper, lower = np.cos(nearest), np.cos(farthest)
        upper = upper * np.where(upper > 0, window["high_norm"], window["low_norm"]) * self.norms[self.anchors]
        lower = lower * np.where(lower > 0, window["low_norm"], window["high_norm"]) * self.norms[self.anchors]
        slack = 1 + SCORE_SLACK * self.norms[self.anchors] * window["high_norm"]
        return np.flatnonzero((upper + slack >= least) & (lower - slack <= self.top))

    def see(self, window: dict, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        asks, least = self.asks, np.minimum.reduceat(self.bar, self.firsts)
        live = self.overlapping(window, least)
        if not len(live):
            return
        anchors = self.anchors[live]
        scores = _scores(asks.vectors[anchors], vectors)
        hit = (scores >= least[live][:, None]) & (scores <= self.top[live][:, None])
        row, column = np.nonzero(hit)
        right = ((asks.labels[anchors[row]] == labels[column]) == asks.same) & (asks.ids[anchors[row]] != ids[column])
        row, column = row[right], column[right]
        times = self.counts[live[row]]
        ask = np.repeat(self.firsts[live[row]], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        score, name = (np.repeat(x, times) for x in (scores[row, column].astype(np.int64), ids[column]))
        fits = (score >= self.bar[ask]) & (score <= asks.high[ask])
        if not fits.any():
            return
        merged = [np.r_[old, new[fits]] for old, new in zip(self.found, (ask, score, name), strict=True)]
        kept = _best(*merged, asks.most)
        self.found = tuple(x[kept] for x in merged)
        ask, score, _ = self.found
        last = np.flatnonzero(np.r_[ask[1:] != ask[:-1], True])
        full = np.diff(np.r_[-1, last]) == asks.most
        self.bar[ask[last[full]]] = score[last[full]]


def _found(stored: DataFrame, asks: list[Asks]) -> DataFrame:
    """(anchor_id, ask, score, id): the best rows of every task for every ask.
    ``ask`` numbers the asks of an anchor."""
    held = stored.sparkSession.sparkContext.broadcast(asks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches: dict[int, list[Search]] = {}
        for batch in batches:
            for k in range(batch.num_rows):
                window = {c: batch.column(c)[k].as_py() for c in batch.schema.names if c != "vectors"}
                size, ids, labels = window["size"], np.array(window["ids"]), np.array(window["labels"])
                vectors = np.frombuffer(batch.column("vectors")[k].as_buffer(), np.float64).reshape(-1, size)
                if size not in searches:
                    step = max(1, SCORES_AT_ONCE * 8 * size // WINDOW_BYTES)
                    parts = (a.part(slice(s, min(s + step, len(a.ids)))) for a in held.value if a.vectors.shape[1] == size for s in range(0, len(a.ids), step))
                    searches[size] = [Search(part) for part in parts if len(part.of)]
                for search in searches[size]:
                    search.see(window, ids, labels, vectors)
        for search in (s for own in searches.values() for s in own):
            ask, score, name = search.found
            of = search.asks.of[ask]
            number = ask - np.searchsorted(search.asks.of, of)
            yield pa.RecordBatch.from_arrays([pa.array(search.asks.ids[of]), pa.array(number.astype(np.int32)), pa.array(score), pa.array(name)], ["anchor_id", "ask", "score", "id"])

    return stored.mapInArrow(run, "anchor_id bigint, ask int, score bigint, id bigint")


def _ranked(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "ask").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def _anchors_by_size(anchors: pa.Table, directions: np.ndarray) -> Iterator[tuple]:
    sizes = anchors.column("size").to_numpy()
    for size in np.unique(sizes):
        own = anchors.filter(pa.array(sizes == size)).sort_by("vec_id")
        vectors = _matrix(own.column("vector"), int(size))
        yield own.column("vec_id").to_numpy(), own.column("label").to_numpy(), vectors, _angles(vectors, directions)


def hard_negatives(rows: DataFrame, is_anchor: str) -> DataFrame:
    """For each anchor and each of its POSITIVES best rows of the same label, the
    NEGATIVES best rows of another label that score between LEAST_SHARE and
    MOST_SHARE per cent of the positive: anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score.

    ``rows`` has vec_id, label and embedding; ``is_anchor`` is a condition on
    vec_id.  Rows without an id, a label or a vector of finite numbers take no part,
    nor do empty vectors; vectors meet only vectors of their own size.  Ties go
    to the smaller vec_id.
    """
    spark, folder = rows.sparkSession, new_scratch_dir(rows.sparkSession, "hard_negatives")
    usable_vectors(rows).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    directions = _directions(vectors)
    windows(vectors, directions).write.parquet(f"{folder}/windows")
    stored, anchors = spark.read.parquet(f"{folder}/windows"), vectors.filter(is_anchor)
    blocks = max(1, -(-anchors.count() // ANCHORS_AT_ONCE))
    for block in range(blocks):
        own = list(_anchors_by_size(anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow(), directions))
        everything = [Asks(*a, np.arange(len(a[0])), np.full(len(a[0]), -_FAR), np.full(len(a[0]), _FAR), True, POSITIVES) for a in own]
        _ranked(_found(stored, everything), POSITIVES).write.parquet(f"{folder}/positives/{block}")
        positives = spark.read.parquet(f"{folder}/positives/{block}")
        near = positives.select("anchor_id", "rank", "score").toArrow().sort_by([("anchor_id", "ascending"), ("rank", "ascending")])
        of, score = near.column("anchor_id").to_numpy(), near.column("score").to_pylist()
        low, high = np.array([-(-LEAST_SHARE * s // 100) for s in score], np.int64), np.array([MOST_SHARE * s // 100 for s in score], np.int64)
        asks = []
        for ids, *rest in own:
            mine = np.flatnonzero(np.isin(of, ids))
            if len(mine):
                asks.append(Asks(ids, *rest, np.searchsorted(ids, of[mine]), low[mine], high[mine], False, NEGATIVES))
        negatives = _ranked(_found(stored, asks), NEGATIVES).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        known = positives.select("anchor_id", (F.col("rank") - 1).alias("ask"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        negatives.join(known, ["anchor_id", "ask"]).select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.parquet(f"{folder}/negatives/block={block}")
    return spark.read.parquet(f"{folder}/negatives").drop("block")


"""Stretches of text that also stand in an earlier document, found by shards.

A window is a run of ``size`` symbols (bytes or words) of one document.  Its
anchor is the smallest hash among the shorter runs inside it, so equal windows
have equal anchors wherever they stand, and neighbouring windows mostly share
one.  Documents are dealt to batches; each batch tells the shards its anchors,
and learns which occur in more documents than one.  Only for those it sends the
text around them, each distinct stretch once, with the smallest doc_id that has
it.  The shard's index then finds the windows that an earlier document has too.

No message grows with the number of copies of a text within a batch, and the
documents themselves are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.llm.bytetext import U64, Texts, all_run_hashes, mix, pieces, prefix_hashes, span_hashes
from eventlane.llm.columns import ddl

BATCH_BYTES, SHARD_BYTES = 4 << 20, 16 << 20
#: Texts are hashed in pieces that fit into a processor's cache.
PIECE_BYTES = 1 << 19
#: A shard's stretches are indexed in so many parts, one after another.
PARTS = 32
LAST = 2**63 - 1


@dataclass
class Windows:
    """What is searched: ``size`` symbols, anchored by runs of ``anchor``."""

    size: int
    anchor: int
    words: bool


@dataclass
class Stretches:
    """Runs of neighbouring windows with one anchor, over the texts of a batch."""

    anchor: np.ndarray
    name: np.ndarray  # hash of the stretch's symbols
    text: np.ndarray  # number of its text in the batch
    first: np.ndarray  # its first window's place among the text's symbols
    count: np.ndarray  # windows
    begin: np.ndarray  # its bytes in the text
    end: np.ndarray


def stretches(texts: Texts, kind: Windows) -> Stretches:
    sums = prefix_hashes(texts.data)
    if kind.words:
        starts, ends, first = texts.words()
        sums = prefix_hashes(span_hashes(sums, starts, ends))
    else:
        first = texts.offsets
    low = all_run_hashes(sums, kind.anchor)
    span, reach = kind.size - kind.anchor + 1, 1
    while reach < span and len(low):  # smallest of ever longer neighbourhoods
        step = min(reach, span - reach)
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
        reach += step
    # a stretch begins where the anchor changes or a text begins, and ends with
    # the last window of its text at the latest
    changes = np.flatnonzero(low[1:] != low[:-1]) + 1
    begin = np.union1d(changes, first[:-1][np.diff(first) >= kind.size])
    text = np.searchsorted(first, begin, side="right") - 1
    count = np.minimum(np.r_[begin[1:], len(low)], first[text + 1] - kind.size + 1) - begin
    some = count > 0
    begin, text, count = begin[some], text[some], count[some]
    end, anchor = begin + count + kind.size - 1, mix(low[begin])  # smallest hashes are small; spread them over the shards
    name = span_hashes(sums, begin, end)
    place = begin - first[text]
    if kind.words:
        begin, end = starts[begin], ends[end - 1]
    return Stretches(anchor, name, text, place, count, begin - texts.offsets[text], end - texts.offsets[text])


class Batch:
    """The documents of one batch in a fixed order, with their stretches."""

    def __init__(self, table: pa.Table, kind: Windows):
        keys = pa.table({"doc_id": table.column("doc_id").fill_null(LAST), "text": table.column("text")})
        table = table.take(pa.compute.sort_indices(keys, [("doc_id", "ascending"), ("text", "ascending")]))
        self.table, self.ids = table, table.column("doc_id")
        self.order = self.ids.fill_null(LAST).to_numpy()
        self.texts, found, base = [], [], 0
        for part, texts in pieces(table.combine_chunks().to_batches(), limit=PIECE_BYTES):
            own = stretches(texts, kind)
            own.text = own.text + base
            found.append(own)
            self.texts.append((part.column("text"), texts))
            base += len(texts)
        for name in Stretches.__dataclass_fields__:
            setattr(self, name, np.concatenate([getattr(s, name) for s in found]) if found else np.zeros(0, np.int64))

    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        """The texts of the batch end to end, and where each begins."""
        data = np.concatenate([t.data for _, t in self.texts])
        sizes = np.concatenate([np.diff(t.offsets) for _, t in self.texts])
        return data, np.cumsum(sizes) - sizes

    def bytes_of(self, chosen: np.ndarray, data: np.ndarray, starts: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The texts of chosen stretches one after another, and their lengths."""
        begin, sizes = starts[self.text[chosen]] + self.begin[chosen], self.end[chosen] - self.begin[chosen]
        at = np.arange(sizes.sum()) + np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)
        return data[at].tobytes(), sizes


def _rows(columns: dict[str, list], kinds: dict[str, pa.DataType]) -> pa.Table:
    return pa.table({name: pa.array(values, kinds[name]) for name, values in columns.items()})


_ASKED = {"batch": pa.int32(), "shard": pa.int32(), "keys": pa.binary(), "docs": pa.binary(), "sizes": pa.binary(), "parts": pa.binary(), "text": pa.binary(), "length": pa.int64()}
_ASKED_DDL = "batch int, shard int, keys binary, docs binary, sizes binary, parts binary, text binary, length long"


def _shard_slices(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's part of the sorted anchors begins, and the end."""
    limits = (np.arange(1, shards, dtype=object) * 2**64 // shards).astype(U64)
    return np.r_[0, np.searchsorted(keys, limits), len(keys)].astype(np.int64)


def _anchors(batch: Batch) -> tuple[np.ndarray, np.ndarray]:
    """Distinct anchors, and whether each stands in two of the batch's documents."""
    order = np.argsort(batch.anchor, kind="stable")  # stretches come by rising doc_id
    keys, docs = batch.anchor[order], batch.order[batch.text[order]]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    last = np.r_[first[1:], len(keys)] - 1 if len(keys) else first
    return keys[first], docs[first] != docs[last]


def _compare_stretches(names: list[np.ndarray], docs: np.ndarray, sizes: np.ndarray, counts: np.ndarray, text: np.ndarray, find: Callable) -> list[tuple]:
    """For each batch's stretches: the names of those with windows that an
    earlier document has, a bit for each of their windows, and the windows' number."""
    everything = np.concatenate(names)
    order = np.lexsort((docs, everything))
    new = np.r_[True, everything[order][1:] != everything[order][:-1]]
    distinct, which = order[new], np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    long, ends = sizes[distinct], np.cumsum(sizes)
    at = np.arange(long.sum()) + np.repeat((ends - sizes)[distinct] - (np.cumsum(long) - long), long)
    column = pa.LargeStringArray.from_buffers(len(distinct), pa.py_buffer(np.r_[0, np.cumsum(long)].astype(np.int64)), pa.py_buffer(text[at]))
    least = find(column, counts[distinct], docs[distinct])
    heads, out, base = np.cumsum(counts[distinct]) - counts[distinct], [], 0
    for own in names:
        rows = slice(base, base + len(own))
        base += len(own)
        n = counts[rows]
        windows = least[np.arange(n.sum()) + np.repeat(heads[which[rows]] - (np.cumsum(n) - n), n)] < np.repeat(docs[rows], n)
        some = np.add.reduceat(windows, np.cumsum(n) - n, dtype=np.int64) > 0 if len(n) else np.zeros(0, bool)
        out.append((own[some], np.packbits(windows[np.repeat(some, n)]), n[some].astype(np.int32)))
    return out


def mark_repeats(docs: DataFrame, kind: Windows, find: Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray],
                 finish: Callable[[Texts, np.ndarray, np.ndarray, np.ndarray], list], added: str) -> DataFrame:
    """The documents (doc_id, text, and any others) with their columns but the
    text, and new ones.

    ``find`` gets distinct stretches (their texts, numbers of windows, smallest
    doc_ids) and returns for each of their windows the smallest doc_id that has
    it.  ``finish`` gets texts and the windows to remove, as number of the text,
    first window and number of windows, and returns the ``added`` columns.
    """
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    batches, shards = (max(1, -(-size // most)) for most in (BATCH_BYTES, SHARD_BYTES))
    kept = [c for c in docs.columns if c != "text"]
    dealt = docs.select("text", *kept, F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int").alias("batch")).repartition(batches, "batch")

    def tell(table: pa.Table) -> pa.Table:
        number = table.column("batch")[0].as_py()
        keys, twice = _anchors(Batch(table, kind))
        cut = _shard_slices(keys, shards)
        filled = np.flatnonzero(np.diff(cut)).tolist()
        parts = [slice(cut[k], cut[k + 1]) for k in filled]
        return _rows({"batch": [number] * len(filled), "shard": filled, "keys": [keys[p].tobytes() for p in parts], "twice": [np.packbits(twice[p]).tobytes() for p in parts]},
                     _ASKED | {"twice": pa.binary()})

    def compare(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, U64) for k in table.column("keys").to_pylist()]
        twice = np.concatenate([np.unpackbits(np.frombuffer(t, np.uint8), count=len(k)) for t, k in zip(table.column("twice").to_pylist(), keys, strict=True)]).astype(bool)
        everything = np.concatenate(keys)
        ranked = np.sort(np.r_[everything, everything[twice]])
        again = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
        answers = []
        for own in keys:
            at = np.searchsorted(again, own)
            answers.append(np.packbits(again[np.minimum(at, len(again) - 1)] == own if len(again) else np.zeros(len(own), bool)).tobytes())
        return _rows({"batch": table.column("batch").to_pylist(), "shard": table.column("shard").to_pylist(), "again": answers}, _ASKED | {"again": pa.binary()})

    def send(key, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _rows({name: [] for name in _ASKED}, _ASKED)
        batch, number = Batch(table, kind), table.column("batch")[0].as_py()
        keys, _ = _anchors(batch)
        cut = _shard_slices(keys, shards)
        again = np.zeros(len(keys), bool)
        for shard, bits in zip(answers.column("shard").to_pylist(), answers.column("again").to_pylist(), strict=True):
            again[cut[shard] : cut[shard + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=cut[shard + 1] - cut[shard])
        chosen = np.flatnonzero(again[np.searchsorted(keys, batch.anchor)]) if len(keys) else np.zeros(0, np.int64)
        _, first = np.unique(batch.name[chosen], return_index=True)  # the first has the smallest doc_id
        chosen = chosen[first]
        chosen = chosen[np.argsort(batch.anchor[chosen], kind="stable")]
        cut = _shard_slices(batch.anchor[chosen], shards * PARTS)
        whole = batch.whole()
        out: dict[str, list] = {name: [] for name in _ASKED}
        for shard in range(shards):
            inside = cut[shard * PARTS : (shard + 1) * PARTS + 1]
            own = chosen[inside[0] : inside[-1]]
            if len(own):
                text, sizes = batch.bytes_of(own, *whole)
                for name, value in zip(_ASKED, (number, shard, batch.name[own].tobytes(), batch.order[batch.text[own]].tobytes(), np.stack([sizes, batch.count[own]]).astype(np.int32).tobytes(), np.diff(inside).astype(np.int32).tobytes(), pa.compress(text, "zstd", asbytes=True), len(text)), strict=True):
                    out[name].append(value)
        return _rows(out, _ASKED)

    def search(table: pa.Table) -> pa.Table:
        held = {name: table.column(name).to_pylist() for name in ("keys", "docs", "sizes", "parts", "text", "length")}
        names, docs = ([np.frombuffer(k, t) for k in held[name]] for name, t in (("keys", U64), ("docs", np.int64)))
        sizes = [np.frombuffer(k, np.int32).reshape(2, -1).astype(np.int64) for k in held["sizes"]]
        cuts = [np.r_[0, np.cumsum(np.frombuffer(k, np.int32))] for k in held["parts"]]
        texts = [np.frombuffer(pa.decompress(t, n, "zstd", asbytes=True), np.uint8) for t, n in zip(held["text"], held["length"], strict=True)]
        offsets = [np.r_[0, np.cumsum(s[0])] for s in sizes]
        out: dict[str, list] = {"batch": [], "keys": [], "bits": [], "counts": []}
        numbers = table.column("batch").to_pylist()
        for part in range(PARTS):
            cut = [slice(c[part], c[part + 1]) for c in cuts]
            if sum(c.stop - c.start for c in cut) == 0:
                continue
            own = [n[c] for n, c in zip(names, cut, strict=True)]
            text = np.concatenate([t[o[c.start] : o[c.stop]] for t, o, c in zip(texts, offsets, cut, strict=True)])
            answers = _compare_stretches(own, np.concatenate([d[c] for d, c in zip(docs, cut, strict=True)]), *np.concatenate([s[:, c] for s, c in zip(sizes, cut, strict=True)], 1), text, find)
            for number, answer in zip(numbers, answers, strict=True):
                if len(answer[0]):
                    for name, value in zip(out, (number, *(a.tobytes() for a in answer)), strict=True):
                        out[name].append(value)
        return _rows(out, _ASKED | {"bits": pa.binary(), "counts": pa.binary()})

    def remove(key, table: pa.Table, answers: pa.Table) -> pa.Table:
        batch = Batch(table, kind)
        names = np.concatenate([np.zeros(0, U64), *(np.frombuffer(k, U64) for k in answers.column("keys").to_pylist())])
        counts = np.concatenate([np.zeros(0, np.int32), *(np.frombuffer(k, np.int32) for k in answers.column("counts").to_pylist())]).astype(np.int64)
        flags = np.concatenate([np.zeros(0, np.uint8), *(np.unpackbits(np.frombuffer(b, np.uint8), count=int(np.frombuffer(c, np.int32).sum())) for b, c in zip(answers.column("bits").to_pylist(), answers.column("counts").to_pylist(), strict=True))])
        heads, order = np.cumsum(counts) - counts, np.argsort(names)
        _, first, same = np.unique(batch.name, return_index=True, return_inverse=True)
        docs = batch.order[batch.text]
        later = docs > docs[first][same] if len(docs) else np.zeros(0, bool)  # an earlier document of the batch has the stretch
        at = np.minimum(np.searchsorted(names[order], batch.name), max(0, len(names) - 1))
        told = np.flatnonzero(~later & (names[order][at] == batch.name)) if len(names) else np.zeros(0, np.int64)
        whole = np.flatnonzero(later)
        n, from_ = counts[order[at[told]]] if len(told) else np.zeros(0, np.int64), heads[order[at[told]]] if len(told) else np.zeros(0, np.int64)
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        hit = np.flatnonzero(flags[step + np.repeat(from_, n)]) if len(told) else np.zeros(0, np.int64)
        text = np.r_[batch.text[whole], np.repeat(batch.text[told], n)[hit]]
        start = np.r_[batch.first[whole], (np.repeat(batch.first[told], n) + step)[hit]]
        length = np.r_[batch.count[whole], np.ones(len(hit), np.int64)]
        columns, base = [], 0
        for _, texts in batch.texts:
            own = (text >= base) & (text < base + len(texts))
            columns.append(finish(texts, text[own] - base, start[own], length[own]))
            base += len(texts)
        added_names = [part.split()[0] for part in added.split(", ")]
        return pa.table({name: batch.table.column(name) for name in kept} | {name: pa.chunked_array([c[k] for c in columns]) for k, name in enumerate(added_names)})

    asked = dealt.groupBy("batch").applyInArrow(tell, "batch int, shard int, keys binary, twice binary")
    answers = asked.groupBy("shard").applyInArrow(compare, "batch int, shard int, again binary")
    sent = dealt.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(send, _ASKED_DDL)
    found = sent.groupBy("shard").applyInArrow(search, "batch int, keys binary, bits binary, counts binary")
    return dealt.groupBy("batch").cogroup(found.groupBy("batch")).applyInArrow(remove, f"{ddl(docs.select(*kept))}, {added}")


def covered(symbols: int, first: np.ndarray, text: np.ndarray, start: np.ndarray, count: np.ndarray, size: int) -> np.ndarray:
    """Which symbols the given windows cover, over all texts of a piece."""
    change = np.zeros(symbols + 1, np.int64)
    np.add.at(change, first[text] + start, 1)
    np.add.at(change, first[text] + start + count + size - 1, -1)
    return np.cumsum(change[:-1]) > 0

"""Fill-in-the-middle training texts from seekable compressed documents.

A document is stored as independent zstandard frames that know how many units
and characters come before them.  A unit is a word with the white space before
it, or white space at the end of the text.  To cut a text after some unit, only
the frame with that unit is unpacked; to write or digest the new text, its
frames are unpacked one after the other.  So after the first step a task holds
a compressed document and one frame, however long the text is.

A null text counts as empty.  Rows are independent: repeated or null ids give
as many rows as there are documents, and further columns are left aside.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.sources.tables import read_table

FRAME_BYTES = 1 << 18
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The markers of each form in the order of its output.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Per cent of documents that are cut, and of those the per cent that start with the suffix.
CUT_RATE, SUFFIX_FIRST_RATE = 50, 80

_BLANK = np.zeros(256, bool)
_BLANK[list(b"\x20\x09\x0a\x0b\x0c\x0d")] = True
_FRAME = pa.struct([("units_before", pa.int64()), ("chars_before", pa.int64()), ("bytes_before", pa.int64()),
                    ("in_word", pa.bool_()), ("data", pa.binary())])
_FRAMES_DDL = "array<struct<units_before: bigint, chars_before: bigint, bytes_before: bigint, in_word: boolean, data: binary>>"


def _unit_ends(data: np.ndarray, in_word: bool) -> np.ndarray:
    """Where white space follows a word, which may have begun in the frame before."""
    blank = _BLANK[data]
    after_word = np.empty_like(blank)
    after_word[:1], after_word[1:] = in_word, ~blank[:-1]
    return np.flatnonzero(blank & after_word)


def _n_chars(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def packed(docs: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """doc_id, n_units, n_bytes, ``reserved`` (whether the text contains a marker
    itself) and the frames of each whole text; may be written and used again."""
    markers = [F.contains(F.col("text"), F.lit(m.decode())) for m in (PREFIX, SUFFIX, MIDDLE)]
    rows = docs.select("doc_id", F.coalesce(markers[0] | markers[1] | markers[2], F.lit(False)).alias("reserved"),
                       F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for batch in batches:
            frames, ends, n_units, n_bytes = [], [0], [], []
            for text in batch.column("text"):
                text = text.as_buffer()
                units, chars, in_word = 0, 0, False
                for start in range(0, text.size, frame_bytes):
                    part = text.slice(start, min(frame_bytes, text.size - start))
                    data = np.frombuffer(part, np.uint8)
                    frames.append((units, chars, start, in_word, compress(part)))
                    units, chars, in_word = units + len(_unit_ends(data, in_word)), chars + _n_chars(data), not _BLANK[data[-1]]
                ends.append(len(frames))
                n_units.append(units + (text.size > 0))
                n_bytes.append(text.size)
            columns = zip(*frames, strict=True) if frames else [()] * len(_FRAME)
            children = [pa.array(values, field.type) for values, field in zip(columns, _FRAME, strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(children, fields=list(_FRAME)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("reserved"), pa.array(n_units, pa.int64()), pa.array(n_bytes, pa.int64()), lists],
                ["doc_id", "reserved", "n_units", "n_bytes", "frames"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(pack, f"doc_id {kind}, reserved boolean, n_units bigint, n_bytes bigint, frames {_FRAMES_DDL}")


class Frames:
    """Random access to one packed text; the frame read last stays unpacked."""

    def __init__(self, frames: list[dict], size: int):
        self.frames, self.size, self.held = frames, size, (-1, b"")
        self.decompress = zstandard.ZstdDecompressor().decompress

    def _data(self, k: int) -> bytes:
        if self.held[0] != k:
            self.held = k, self.decompress(self.frames[k]["data"])
        return self.held[1]

    def cut(self, unit: int, n_units: int) -> tuple[int, int]:
        """Bytes and characters before the end of a unit that is not the last."""
        if unit == 0:
            return 0, 0
        if unit == n_units:
            last = len(self.frames) - 1
            return self.size, self.frames[last]["chars_before"] + _n_chars(np.frombuffer(self._data(last), np.uint8))
        k = bisect_left(self.frames, unit, key=lambda f: f["units_before"]) - 1
        frame, data = self.frames[k], np.frombuffer(self._data(k), np.uint8)
        end = int(_unit_ends(data, frame["in_word"])[unit - frame["units_before"] - 1])
        return frame["bytes_before"] + end, frame["chars_before"] + _n_chars(data[:end])

    def read(self, start: int, stop: int) -> Iterator[bytes]:
        k = bisect_left(self.frames, start + 1, key=lambda f: f["bytes_before"]) - 1
        while start < stop:
            before, data = self.frames[k]["bytes_before"], self._data(k)
            yield data[start - before : stop - before]
            start, k = before + len(data), k + 1


def _written(text: Frames, form: str, first: int, second: int) -> Iterator[bytes]:
    """The output text, piece by piece."""
    spans = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, text.size)}
    if form == "plain":
        yield from text.read(0, text.size)
    for marker in FORMS.get(form, ()):
        yield marker
        yield from text.read(*spans[marker])


def _sections(pieces: Iterator[bytes], markers: tuple[bytes, ...]) -> Iterator[tuple[bytes, bytes]]:
    """The pieces between markers that come in this order, each with its marker."""
    held, k = b"", -1
    for piece in pieces:
        held += piece
        while k + 1 < len(markers):
            at = held.find(markers[k + 1])
            found, end = at >= 0, at if at >= 0 else max(0, len(held) - len(markers[k + 1]) + 1)
            if k >= 0:
                yield markers[k], held[:end]
            held = held[end + len(markers[k + 1]) * found :]
            if not found:
                break
            k += 1
        else:
            yield markers[k], held
            held = b""
    yield markers[k], held


def restored(output: Callable[[], Iterator[bytes]], form: str) -> Iterator[bytes]:
    """The original text from an output text and its form.  ``output`` gives the
    pieces anew at every call, as the sections stand in another order."""
    if form == "plain":
        yield from output()
    else:
        for wanted in (PREFIX, MIDDLE, SUFFIX):
            yield from (piece for marker, piece in _sections(output(), FORMS[form]) if marker == wanted)


def _cuts(texts: DataFrame, seed: int) -> DataFrame:
    """Add the form and the two units after which the text is cut.  All are
    drawn from a digest of seed and id, so that reruns agree."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw: list[Column] = [F.conv(F.substring("_digest", 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]
    ends = [draw[k] % (F.col("n_units") + 1) for k in (0, 1)]
    form = (F.when((F.col("n_bytes") == 0) | F.col("reserved") | (draw[2] % 100 >= CUT_RATE), "plain")
             .when(draw[3] % 100 < SUFFIX_FIRST_RATE, "spm").otherwise("psm"))
    return texts.withColumn("_digest", digest).select(
        "doc_id", F.col("n_units").alias("n"), form.alias("form"), F.least(*ends).alias("first"), F.greatest(*ends).alias("second"), "n_bytes", "frames")


def _rewritten(texts: DataFrame, seed: int, result: Callable[[Callable[[], Iterator[bytes]], str], tuple], ddl: str) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and what ``result`` makes of each output text."""
    names = re.findall(r"(\w+) \w+", ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = []
                for n, form, first, second, size, frames in zip(*(part.column(c).to_pylist() for c in ("n", "form", "first", "second", "n_bytes", "frames")), strict=True):
                    text, ends, chars = Frames(frames, size), (0, 0), (None, None)
                    if form != "plain":
                        (a, a_chars), (b, b_chars) = text.cut(first, n), text.cut(second, n)
                        ends, chars = (a, b), (a_chars, b_chars - a_chars)
                    rows.append((*chars, *result(lambda text=text, form=form, ends=ends: _written(text, form, *ends), form)))
                made = [pa.array(values) if k > 1 else pa.array(values, pa.int64()) for k, values in enumerate(zip(*rows, strict=True))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "n", "form")), *made], ["doc_id", "n", "form", "prefix_chars", "middle_chars", *names])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return _cuts(texts, seed).mapInArrow(run, f"doc_id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, {ddl}")


def training_texts(texts: DataFrame, seed: int = 42) -> DataFrame:
    """The output text of every packed document, with its form and cuts (null if plain)."""
    return _rewritten(texts, seed, lambda output, form: (b"".join(output()).decode("utf-8", "replace"),), "text string")


def training_digests(texts: DataFrame, seed: int = 42) -> DataFrame:
    """As training_texts(), but only SHA-256 digests of the output text and of
    the text restored from it."""

    def digest(pieces: Iterator[bytes]) -> str:
        out = hashlib.sha256()
        for piece in pieces:
            out.update(piece)
        return out.hexdigest()

    return _rewritten(texts, seed, lambda output, form: (digest(output()), digest(restored(output, form))), "output_sha256 string, restored_sha256 string")


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forms, cuts and digests of the training texts made from ``documents``."""
    return training_digests(packed(read_table(spark, folder, "documents")))

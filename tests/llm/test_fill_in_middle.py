"""Fill-in-the-middle texts against string slices, on small made-up texts."""

import hashlib
import re

import pytest

from eventlane.llm import fill_in_middle

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "one", " \t\nleads and trails \n", "a<P>b c", "x < S> <S", "é😀 　 ü ö word", "la " * 500, "long" * 300, "<", *(f"text {k} has <some {'more ' * k} words" for k in range(60))]


def expected(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    return [*enumerate(TEXTS), (5, TEXTS[5]), (None, "no id")]


@pytest.mark.parametrize("frame_bytes", [1, 7, 1 << 18])
def test_texts_and_digests(spark, rows, frame_bytes):
    docs = spark.createDataFrame([(k, t, "extra") for k, t in rows], "doc_id long, text string, frames string")
    packed = fill_in_middle.packed(docs, frame_bytes)
    wanted = sorted(((k, *expected(k, t)) for k, t in rows), key=str)
    assert {w[2] for w in wanted} == {"plain", "psm", "spm"}
    assert sorted(map(tuple, fill_in_middle.training_texts(packed).collect()), key=str) == wanted
    sha = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    originals = {k: t for k, t in rows}
    assert sorted(map(tuple, fill_in_middle.training_digests(packed).collect()), key=str) == sorted(
        ((*w[:5], sha(w[5]), sha(originals[w[0]])) for w in wanted), key=str)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.training_digests(fill_in_middle.packed(empty)).collect() == []

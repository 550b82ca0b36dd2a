"""Benchmark passages and archives against plain Python, on small made-up texts and pages."""

import base64
import hashlib
import random
import re

import pytest

from eventlane.llm import decontamination, warc_archives

WORDS = re.compile("[^\x00-/:-`{-\x7f]+")


def lowered(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block", [500_000, 7])
def test_items_are_found_in_every_block(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK", block)
    draw = random.Random(6)
    text = lambda n: " ".join(draw.choices(["Ab", "b", "c", "dé", "e"], k=n))
    items = [(f"i{k}", text(draw.choice([4, 10, 14]))) for k in range(12)] + [(None, text(5)), (None, text(4)), ("i0", text(11)), ("empty", "!"), ("null", None)]
    docs = []
    for k in range(60):
        passage = draw.choice(items[:15])[1]
        docs.append((k, f"{text(draw.randint(0, 60))}. {passage.upper()}" if k % 3 else text(40)))
    docs += [(60, None), (61, "")]
    windows = {}
    for item, words in ((i, lowered(t)) for i, t in items):
        for s in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[s : s + 10]), set()).add(item)
    want = {}
    for k, t in docs:
        words, hit, found = lowered(t), set(), set()
        for size in {len(w) for w in windows}:
            for s in range(len(words) - size + 1):
                if own := windows.get(tuple(words[s : s + size])):
                    hit |= set(range(s, s + size))
                    found |= own
        want[k] = (len(words), len(hit), sorted(found, key=lambda i: (i is not None, i)))
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = decontamination.find_items(table, spark.createDataFrame(items, "item_id string, text string"), "found").collect()
    assert {r.doc_id: (r.found.n_words, r.found.n_hit, r.found["items"]) for r in got} == want
    assert any(None in items for _, _, items in want.values()) and any(n for _, n, _ in want.values())


def test_no_documents_or_items(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert decontamination.find_items(docs.limit(0), items, "found").collect() == []
    assert [r.found.n_hit for r in decontamination.find_items(docs, items.limit(0), "found").collect()] == [0]


def test_archives_of_several_shards_and_files(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(warc_archives, "SHARD_BYTES", 4000)
    draw = random.Random(4)
    payload = lambda: "".join(draw.choices("<p>é \n\r", k=draw.randint(0, 120)))
    common = [payload() for _ in range(5)]
    pages = [(draw.randint(-(2**63), 2**63 - 1), f"http://h/{k}", draw.choice(common) if k % 2 else payload()) for k in range(400)]
    pages += [(None, "http://none", common[0]), (None, None, None)]
    manifest = warc_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/new")
    assert manifest.select("archive").distinct().count() > 3
    largest = {}
    for page_id, _, html in pages:
        if page_id is not None:
            largest[html or ""] = max(largest.get(html or "", page_id), page_id)
    want = []
    for page_id, _, html in pages:
        data, refers = (html or "").encode(), largest.get(html or "")
        refers = None if page_id is None or refers == page_id else refers
        want.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if refers is None else "revisit", refers))
    got = warc_archives.read_archives(spark, f"{tmp_path}/new").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_no_pages(spark, tmp_path):
    warc_archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/new")
    assert warc_archives.read_archives(spark, f"{tmp_path}/new").collect() == []

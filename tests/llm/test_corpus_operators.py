"""The corpus operators against plain Python, on small made-up texts."""

import base64
import hashlib
import os
import random
import re

import pytest

from eventlane.llm import decontamination, fm_index, language_id, mixing, near_duplicates, perplexity_rules, prefix_free, quality_model, token_counts, warc_archives

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdeéo") for _ in range(draw.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    passage, base = text(40), text(200).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (10, 90, 150)]
    return [None, "", " \n", "one", text(60) + "\n" + passage, passage + " " + text(50), passage, passage, " ".join(base), *near, "la " * 400, text(5000), "\0 \u3000 😀 x", text(30)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, ("en", "fr", None)[k % 3], ("a", None, "b")[k % 3], 1.5) for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, Mixed double")


def removed(symbols: dict, size: int) -> dict:
    first = {}
    for k in sorted(symbols):
        for s in range(len(symbols[k]) - size + 1):
            first.setdefault(tuple(symbols[k][s : s + size]), k)
    out = {}
    for k, own in symbols.items():
        gone = [False] * len(own)
        for s in range(len(own) - size + 1):
            if first[tuple(own[s : s + size])] < k:
                gone[s : s + size] = [True] * size
        out[k] = gone
    return out


@pytest.mark.parametrize("batch_bytes", [4 << 20, 4000])
def test_repeated_words_and_bytes(docs, monkeypatch, batch_bytes):
    monkeypatch.setattr("eventlane.llm.repeats.BATCH_BYTES", batch_bytes)
    monkeypatch.setattr("eventlane.llm.repeats.SHARD_BYTES", batch_bytes)
    texts = dict(enumerate(t or "" for t in made_up_texts()))
    words = {k: SPACED.findall(t) for k, t in texts.items()}
    gone = removed(words, 13)
    got = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept).decode()) for r in fm_index.remove_repeated_words(docs).collect()}
    assert got == {k: (len(w), sum(gone[k]), " ".join(x for x, g in zip(w, gone[k]) if not g)) for k, w in words.items()}
    data = {k: t.encode() for k, t in texts.items()}
    gone = removed(data, 50)
    got = {r.doc_id: r.text for r in prefix_free.remove_repeated_bytes(docs).collect()}
    left = {k: bytes(x for x, g in zip(d, gone[k]) if not g).decode(errors="ignore") for k, d in data.items()}
    assert got == {k: t for k, t in left.items() if t or not data[k]}


def test_near_duplicates(docs):
    sets = {k: {tuple(w[s : s + 5]) for s in range(max(1, len(w) - 4))} for k, t in enumerate(made_up_texts()) if (w := SPACED.findall(t or ""))}
    links = {k: {j for j in sets if j != k and 5 * len(sets[k] & sets[j]) >= 4 * len(sets[k] | sets[j])} for k in sets}
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {k: r.n_links for k, r in got.items()} == {k: len(links.get(k, ())) for k in range(docs.count())}
    assert all(r.class_id == k for k, r in got.items() if k not in sets)
    assert got[9].class_id == got[10].class_id == 8 and got[7].class_id == 6
    kept = near_duplicates.keep_one_of_each(docs.unionAll(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [k for k in range(docs.count()) if k not in got or got[k].class_id == k]


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    text = lambda k: " ".join(f"w{k}x{j}" for j in range(60))
    near = text(1) + " end"
    rows = [(1, text(1)), (5, text(2)), (5, near), (5, text(3)), (None, text(2)), (None, text(4)), (7, text(4)), (7, text(4)), (None, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.class_id or 0, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()))
    assert got == sorted([(1, 1, 1), (5, 5, 1), (5, 1, 1), (5, 5, 0), (0, 5, 1), (0, 7, 2), (7, 7, 2), (7, 7, 2), (0, 0, 0), (8, 8, 0)])
    kept = [tuple(r) for r in near_duplicates.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[1], rows[3], rows[6], rows[8], rows[9]], key=str)


def test_decontamination(spark, docs):
    texts = made_up_texts()
    items = spark.createDataFrame([("q1", re.sub("[a-z]", lambda m: m[0].upper(), texts[6])), ("q2", None), ("q3", "One!"), ("q4", "not there")], "item_id string, text string")
    got = {r.doc_id: (r.found.n_hit, r.found["items"]) for r in decontamination.find_items(docs, items, "found").collect()}
    assert {k for k, v in got.items() if v[0]} == {3, 4, 5, 6, 7}
    assert got[3] == (1, ["q3"]) and got[4] == (40, ["q1"])


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/é b", "<p>x</p>"), (2, None, "<p>x</p>"), (-3, "http://c", None), (4, "http://d\r\nX: y", "\r\n\r\nWARC/1.1"), (5, "", "")]
    warc_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/new")
    got = {r.page_id: r for r in warc_archives.read_archives(spark, f"{tmp_path}/new").collect()}
    assert {k: r.refers_to for k, r in got.items()} == {1: 2, 2: None, -3: 5, 4: None, 5: None}
    for page_id, _, html in pages:
        digest = base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
        assert (got[page_id].payload_digest, got[page_id].payload_bytes) == (digest, len(html or ""))


def test_mix_reaches_its_targets(spark, docs):
    rows = spark.createDataFrame([(k, "w " * (k % 50 + 1), "xyz"[k % 3]) for k in range(3000)], "doc_id long, text string, source string")
    sums = mixing.mix(rows, mixing.word_count()).selectExpr("source", "mixed.*").groupBy("source").agg({"size": "sum", "target": "max", "copies": "max"})
    taken = {r.source: r.t for r in mixing.mix(rows, mixing.word_count()).selectExpr("source", "mixed.size * mixed.copies AS w").groupBy("source").sum("w").toDF("source", "t").collect()}
    for r in sums.collect():
        assert abs(taken[r.source] - r["max(target)"]) <= 0.01 * r["max(target)"] and r["max(copies)"] <= 2
    assert mixing.take(docs).columns == docs.columns


def test_token_counts_match_the_tokenizer(spark, docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    exact, model = SentencePieceProcessor(model_file=path), token_counts.read_model(path)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, model).collect()}
    assert got == {k: len(exact.encode(t or "")) for k, t in enumerate(made_up_texts())}
    known = {"the": 1, "international": 1, "the international  text\n\tx": 7}
    rows = spark.createDataFrame([(t, t) for t in known], "doc_id string, text string")
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(rows, model).collect()} == known


def test_quality_and_language(spark):
    draw = random.Random(1)
    text = lambda letters, n: " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(n))
    rows = [(k, text("abcde" if k % 2 else "vwxyz", 120), "ab" if k % 2 else "vw") for k in range(120)] + [(900, "#### " * 5 + text("QRS$", 150), "ab"), (901, None, None), (902, "12 34", "ab")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in perplexity_rules.judge(docs).collect()}
    assert all(kept[k] for k in range(120)) and not (kept[900] or kept[901] or kept[902])
    kept = {r.doc_id: r.kept for r in quality_model.classify(docs, docs.filter("doc_id < 60").select("doc_id")).collect()}
    assert all(kept[k] for k in range(120)) and not (kept[900] or kept[901])
    model = language_id.learn(docs.filter("doc_id < 60").select("lang", "text"))
    got = {r.doc_id: r.lang_pred for r in language_id.predict(docs, model).collect()}
    assert all(got[k] == ("ab" if k % 2 else "vw") for k in range(120)) and got[901] == got[902] == "und"


def test_every_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_BYTES", 1000)
    draw = random.Random(4)
    text = lambda letters, n: " ".join("".join(draw.choice(letters) for _ in range(4)) for _ in range(n))
    groups = ["abcde", "fghij", "klmno", "pqrst", "uvwxy"]
    rows = [(g, text(g, 60_000 if k == 0 else 20)) for g in groups for k in range(20)] + [("fghij", "12 " * 3000 + "fghi")] * 50
    model = language_id.learn(spark.createDataFrame(rows, "lang string, text string"))
    assert sorted(model["tables"]) == groups
    docs = spark.createDataFrame([(g, text(g, 30)) for g in groups], "doc_id string, text string")
    assert all(r.doc_id == r.lang_pred for r in language_id.predict(docs, model).collect())


def test_toxic_and_odd_texts_are_not_kept(spark):
    draw = random.Random(2)
    word = lambda letters: "".join(draw.choice(letters) for _ in range(3))
    text = lambda odd: " ".join(word("vwxyz" if draw.random() < odd else "abcde") for _ in range(150))
    # made up for the test: "grunk" and "blarf" stand for insults
    insult = lambda k: f"{text(0)} {('Grunk!', 'blarf')[k % 2]} {text(0)}"
    rows = [(k, text(0), "ab") for k in range(200)] + [(k, insult(k), "ab") for k in range(200, 260)] + [(k, text(0.12), "ab") for k in range(300, 320)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    ids = docs.select("doc_id")
    trusted, toxic = ids.filter("doc_id < 150"), ids.filter("doc_id BETWEEN 200 AND 239")
    kept = {r.doc_id for r in quality_model.classify(docs, trusted, toxic).filter("kept").collect()}
    assert len(kept & set(range(200))) >= 195 and not kept & set(range(200, 320))
    assert {r.doc_id for r in quality_model.keep_good(docs, trusted, toxic).collect()} == kept


def test_empty_tables(docs):
    empty = docs.limit(0)
    for result in (fm_index.remove_repeated_words(empty), prefix_free.remove_repeated_bytes(empty), near_duplicates.near_duplicates(empty), perplexity_rules.judge(empty),
                   quality_model.keep_good(empty, empty.select("doc_id")), mixing.take(empty), language_id.predict(empty, language_id.learn(empty))):
        assert result.count() == 0

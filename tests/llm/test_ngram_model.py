"""The n-gram model and the rules built on it, on small made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from eventlane.llm import ngram_model, perplexity_rules, quality_model
from eventlane.llm.bytetext import Texts, parts


@pytest.fixture(scope="module")
def prose():
    """Texts in which each word may be followed by only a few others, and the same with their words shuffled."""
    draw = random.Random(11)
    words = ["".join(draw.choices("aeioubcdlmnrst", k=draw.randint(2, 8))) for _ in range(400)]
    after = {w: draw.sample(words, 5) for w in words}

    def text():
        out = [draw.choice(words)]
        while len(out) < 150:
            out.append(draw.choice(after[out[-1]]))
        return out

    texts = [text() for _ in range(500)]
    return [" ".join(t) for t in texts], [" ".join(draw.sample(t, len(t))) for t in texts[:100]]


@pytest.mark.parametrize("entries", [8_000_000, 1500])
def test_shuffled_words_are_rejected(spark, prose, monkeypatch, entries):
    monkeypatch.setattr(ngram_model, "SHARD_ENTRIES", entries)  # the smaller makes several shards
    good, shuffled = prose
    docs = spark.createDataFrame([(k, t, "xx") for k, t in enumerate(good + shuffled)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality_model.classify(docs, docs.filter("doc_id < 400").select("doc_id")).filter("kept").collect()}
    assert len([k for k in kept if k < len(good)]) >= 0.97 * len(good)
    assert len([k for k in kept if k >= len(good)]) <= 0.1 * len(shuffled)


def test_shards_add_up(spark, prose, monkeypatch):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*prose[0][:50], None, "", "é\n\n zz"])], "doc_id long, text string")
    model = ngram_model.train(docs)
    scores = []
    for entries in (8_000_000, 900):
        monkeypatch.setattr(ngram_model, "SHARD_ENTRIES", entries)
        scores.append({r.doc_id: r.log_perplexity for r in ngram_model.with_log_perplexity(docs, model).collect()})
    assert scores[0][50] is None and scores[0][51] is None and scores[1][50] is None
    np.testing.assert_allclose(*([s[k] for k in range(53) if k not in (50, 51)] for s in scores), rtol=1e-6)


def test_what_is_counted_grows_with_the_text(spark, prose):
    docs = spark.createDataFrame([(t,) for t in prose[1]], "text string")  # any word may follow any other here
    small, large = (ngram_model.train(d).pairs.n_pairs for d in (docs.limit(10), docs))
    assert large > 5 * small


def test_long_texts_are_cut_at_white_space():
    text = "word é" * 50 + "x" * 300 + " end \n"
    texts = Texts(pa.array([text]))
    cut = [bytes(p.data) for p in parts(texts, 64)]
    assert b"".join(cut) == text.encode() and len(cut) > 3 and max(map(len, cut)) <= 128
    assert all(p[:1] in b" \n" or len(before) == 128 for before, p in zip(cut, cut[1:]))


def expected_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = {}
    for k in range(len(words) - 2):
        windows.setdefault(tuple(words[k : k + 3]), []).append(k)
    repeated = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(3)}
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated)


def test_counts_of_the_quality_rules(spark, monkeypatch):
    monkeypatch.setattr(perplexity_rules, "LONG_BYTES", 100)  # for the call below; tasks keep theirs
    draw = random.Random(2)
    texts = [None, "", "\n\n", "a b c a b c", "x\r\ny\nx\r\nx", " é# é#\n é#", "a\n\na\n \n \nb"]
    texts += ["".join(draw.choices(["a", "b", "é", "#", "<", " ", "\n", "\t", "\x0b", "　", "😀"], k=draw.randint(1, 600))) for _ in range(80)]
    texts += [" ".join(draw.choices(["one", "two", "three"], k=70)), " ".join(f"w{k}" for k in range(70))]
    docs = spark.createDataFrame([(k, t, "xx") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in perplexity_rules.judge(docs).collect()}
    for k, text in enumerate(texts):
        want = expected_measures(text)
        assert (got[k].n_words, got[k].word_chars, got[k].n_symbols, got[k].n_dup_lines, got[k].n_repeat_words) == want, text
        assert tuple(int(x[0]) for x in perplexity_rules.text_measures(Texts(pa.array([text or ""])))) == want, text
        assert got[k].base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (got[k].base_failed and got[k].kept)

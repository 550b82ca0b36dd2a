"""The stages from documents to a training mix, on made-up texts with one case for each stage."""

import random

import corpus_pipeline


def without_repeats(texts):
    """The ASCII texts without what any 50 characters have in common with a text of a smaller id."""
    first = {}
    for k in sorted(texts):
        for at in range(len(texts[k]) - 49):
            first.setdefault(texts[k][at : at + 50], k)
    out = {}
    for k, text in texts.items():
        gone = {at + j for at in range(len(text) - 49) if first[text[at : at + 50]] < k for j in range(50)}
        out[k] = "".join(c for at, c in enumerate(text) if at not in gone)
    return out


def test_each_stage_takes_out_its_own(spark, monkeypatch, tmp_path):
    draw = random.Random(12)
    words = ["".join(draw.choices("aeioubcdlmnrst", k=draw.randint(2, 8))) for _ in range(300)]
    after = {w: draw.sample(words, 5) for w in words}

    def prose(n):
        out = [draw.choice(words)]
        while len(out) < n:
            out.append(draw.choice(after[out[-1]]))
        return " ".join(out)

    texts = [prose(150) for _ in range(300)]
    item, passage = prose(14), texts[7][200:320]
    near_copy, copy, junk, leaked, missing, empty, borrowed = range(300, 307)
    texts += [texts[5] + " again", texts[6], "".join(draw.choices("#%&0123456789XQ@", k=900)), f"{prose(70)} {item} {prose(70)}", None, "",
              f"{prose(70)}{passage}{prose(70)}"]
    rows = [(k, t, "xx", "ab"[k % 2], k, "extra") for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row long, found string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("i", item.upper()), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    monkeypatch.setattr(corpus_pipeline, "new_scratch_dir", lambda spark, job: f"{tmp_path}/{job}")
    mix = corpus_pipeline.run(spark, str(tmp_path))
    stages = {name: spark.read.parquet(f"{tmp_path}/corpus_pipeline/{name}") for name, _ in corpus_pipeline.STAGES[:-1]}
    kept = {name: {r.doc_id: r.text for r in stage.collect()} for name, stage in stages.items()}
    good = set(kept["quality"])
    assert not good & {junk, missing, empty} and len(good) >= 0.95 * 304 and good >= {5, 6, 7, near_copy, copy, leaked, borrowed}
    assert set(kept["near_duplicates"]) == good - {near_copy, copy}
    assert kept["repeated_text"] == without_repeats(kept["near_duplicates"])
    assert passage[:50] in kept["repeated_text"][7] and passage[:50] not in kept["repeated_text"][borrowed]
    assert set(kept["decontamination"]) == set(kept["repeated_text"]) - {leaked}
    columns = spark.read.parquet(f"{tmp_path}/documents.parquet").columns
    assert all(stage.columns == columns for stage in stages.values())
    taken = {r.doc_id for r in mix.select("doc_id").collect()}
    assert taken and taken <= set(kept["decontamination"])

"""The whole corpus pipeline on a small corpus with odd rows. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, row_hash string, row_id int, words int"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghé") for _ in range(rng.randint(2, 6))) for _ in range(n))


def write_tables(spark, folder, docs, benchmark, labels):
    spark.createDataFrame([(i, t, "en", "other", 1, None) for i, t in docs], DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    clean = [prose(rng, 80) for _ in range(120)]
    toxic = [prose(rng, 30) + " dunderhead nincompoop " + prose(rng, 30) for _ in range(30)]
    item, passage = prose(rng, 40), prose(rng, 60)
    near = clean[0].split(" ")
    docs = list(enumerate([*clean, *toxic]))
    docs += [(200, clean[1]), (201, clean[0].rsplit(" ", 1)[0]), (202, f"{prose(rng, 60)}\n{item}"), (203, f"{prose(rng, 70)}\n{passage}"),
             (204, f"{prose(rng, 70)}\n{passage}"), (205, None), (206, ""), (207, "one line"), (207, "one line"), (None, "no id"),
             (None, "no id"), (None, None)]
    assert len(near) == 80
    labels = [(i, 1, int(120 <= i < 150)) for i in range(0, 150) if i % 10] + [(None, 1, 1), (3, None, None), (999, 1, 1)]
    return docs, [(1, item), (2, None), (None, "")], labels


def test_each_stage_keeps_what_it_should(spark, tmp_path, corpus):
    write_tables(spark, str(tmp_path), *corpus)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, texts = docs.columns, dict(corpus[0])
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, str(tmp_path)).collect()
        docs = spark.createDataFrame(rows, docs.schema)
        assert docs.columns == columns
        kept[name] = Counter(r.doc_id for r in rows), {r.doc_id: r.text for r in rows}
    everything = Counter(i for i, _ in corpus[0])
    assert kept["toxicity"][0] == everything - Counter(range(120, 150))
    ids, lines = kept["line_dedup"]
    assert ids == kept["toxicity"][0]
    assert lines[200] == "" and lines[203] == texts[203] and lines[204] == texts[204].split("\n")[0]
    near = kept["simhash_near_dedup"][0]
    assert near[0] == 1 and not near[201] and near[207] == 1 and near[None] == 1 and near[205] + near[206] + near[200] == 1
    assert kept["decontamination"][0] == near - Counter([202])
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in packed if r.piece == 0) == kept["decontamination"][0]


def test_empty_corpus(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""The stages of the corpus pipeline on small documents with nulls, repeated rows and clashing column names."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, score string, text string, n_chars int, component_id int, found string"


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(3000)}" for _ in range(n))


def broken(text, first):
    """The same words on other lines."""
    words = text.split()
    return "\n".join(" ".join(words[max(i, 0) : i + 10]) for i in range(first - 10, len(words), 10) if i + 10 > 0)


@pytest.fixture(scope="module")
def tables(spark):
    """Documents and labels made up for the test; `foul` marks the toxic ones."""
    foul = {i: f"{prose(i, 30)} foul{i % 3} words {prose(i + 500, 10)}" for i in range(100, 130)}
    fine = {i: prose(i, 60) for i in range(200, 240)}
    line, passage = prose(1, 12), prose(2, 70)
    texts = {1: f"{line}\n{prose(3, 40)}", 2: f"{prose(4, 40)}\n{line}", 3: broken(prose(5, 80), 0), 4: broken(prose(5, 80), 5), 5: None, 6: "", 7: f"{prose(6, 30)} {passage} {prose(7, 30)}",
             8: f"{prose(8, 30)} {passage} {prose(9, 30)}", 9: prose(10, 50)} | foul | fine
    rows = [(i, "s", t, None if t is None else len(t), 0, "f") for i, t in texts.items()] + [(9, "s", texts[9], len(texts[9]), 0, "f"), (None, "s", prose(11, 20), 0, 0, None)]
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/lodestar-tests/pipeline-{random.getrandbits(64)}"
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in foul)) for i in [*foul, *fine]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


def test_each_stage_does_its_work_and_keeps_the_columns(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.dtypes == docs.dtypes
        after.write.parquet(f"{folder}/{name.replace(' ', '_')}.parquet")
        docs = spark.read.parquet(f"{folder}/{name.replace(' ', '_')}.parquet")
        kept[name] = [(r.doc_id, r.text) for r in docs.collect()]
    ids = {name: sorted(str(i) for i, _ in rows) for name, rows in kept.items()}
    assert ids["toxicity"] == sorted(str(i) for i in [*(i for i in texts if not 100 <= i < 130), 9, None])
    lines = dict(kept["line dedup"])
    assert lines[1] == texts[1] and lines[2] == texts[2].split("\n")[0] and lines[5] is None and lines[6] == ""
    assert ids["n-gram Jaccard join"] == sorted(str(i) for i in [*(i for i in texts if not 100 <= i < 130 and i != 4), None])
    cut = dict(kept["substring dedup"])
    assert cut[7] == texts[7] and len(cut[8].split()) <= 62 and cut[3] == texts[3]


def test_whole_run_and_empty_documents(spark, tables):
    folder, _ = tables
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} >= {1, 2, 3, 5, 6, 7, 8, 9} and not {r.doc_id for r in packed} & {4, *range(100, 130)}
    empty = f"{folder}/empty"
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0

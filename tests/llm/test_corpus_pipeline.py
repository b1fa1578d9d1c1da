"""The corpus pipeline over a small made-up corpus: what each stage drops, changes and keeps."""

import random

import pytest

import corpus_pipeline
from playmart.sources.tables import table_path

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _corpus():
    random.seed(4)
    vocabulary = ["".join(random.choices("abcdeimnorst", k=random.randint(2, 8))) for _ in range(900)]

    def prose(words=60):
        return " ".join(random.choices(vocabulary, k=words)).capitalize() + "."

    texts = {i: prose() for i in range(40)}
    texts[40] = texts[3].replace(" ", "  ")
    texts[41] = texts[5] + " More."
    item = " ".join(random.choices(vocabulary, k=14))
    texts[42] = f"{prose(30)} {item} {prose(30)}"
    texts[43] = f"{prose(30)} write to someone@mail.example or call {prose(30)}"
    texts |= {44: None, 45: "", 60: texts[7]}
    texts |= {i: "".join(random.choices("#$%&*<>|0123456789", k=300)) for i in range(100, 120)}
    return texts, item


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    texts, item = _corpus()
    rows = [(i, t, "en", "x", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(table_path(root, "documents"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(table_path(root, "benchmark"))
    labels = [(i, int(i < 100), 0) for i in texts if texts[i]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(table_path(root, "labels"))
    return root, texts


def test_stages(spark, corpus):
    root, texts = corpus
    docs = spark.read.parquet(table_path(root, "documents"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = docs.cache()
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert not any(i >= 100 for i in kept["quality"])
    assert set(range(44)) <= set(kept["quality"])
    assert set(kept["quality"]) - set(kept["near_duplicates"]) == {40, 41, 60}
    assert set(kept["near_duplicates"]) - set(kept["decontamination"]) == {42}
    assert set(kept["personal_data"]) == set(kept["decontamination"])
    assert {i for i, t in kept["personal_data"].items() if t != texts[i]} == {43}
    assert "<email>" in kept["personal_data"][43]


def test_whole_run(spark, corpus):
    root, texts = corpus
    pieces = corpus_pipeline.run(spark, root).collect()
    ids = {r["doc_id"] for r in pieces}
    assert set(range(40)) | {43} <= ids
    assert not ids & {40, 41, 42, 60, *range(100, 120)}

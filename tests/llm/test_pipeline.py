"""The stages of the corpus pipeline on made-up documents: their decisions take effect, and all columns stay."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, row_id string, kept_row string"


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Documents with toxic ones (invented insults), copies, an address, and null and empty texts."""
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(240)]
    toxic = [int(i % 4 == 0) for i in range(200)]
    texts = [t + " you grumblok snarfel" * t_ for t, t_ in zip(texts, toxic + [0] * 40)]
    texts += [texts[201], texts[202] + " more", "write to jo@mail.example now " + texts[3][:50], None, ""]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, f"s{i % 2}", f"r{i}", f"k{i}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_take_effect_and_keep_columns(spark, base, tmp_path):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    seen = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, base).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == SCHEMA.replace(",", "").split()[::2]
        seen.append({r.doc_id: r for r in docs.collect()})
        assert all((r.row_id, r.kept_row) == (before[i].row_id, before[i].kept_row) for i, r in seen[-1].items())
    clean, unique, masked, _ = seen
    assert set(before) - set(clean) == {i for i in range(200) if i % 4 == 0}
    assert set(clean) - set(unique) == {240, 241}
    assert masked[242].text != unique[242].text and "jo@mail.example" not in masked[242].text
    assert (masked[243].text or "", masked[244].text) == ("", "")


def test_whole_run_gives_token_ids(spark, base):
    tokens = corpus_pipeline.run(spark, base)
    assert tokens.columns == ["doc_id", "ids"]
    assert tokens.filter("doc_id < 200 and doc_id % 4 = 0").count() == 0 < tokens.filter("size(ids) > 50").count()

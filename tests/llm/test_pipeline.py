from conftest import data_dir
from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_drop_only_what_they_should(spark):
    texts = [
        "a clean text about rivers and boats in the north", "a clean text about rivers and boats in the north",
        "another text on its own", None, "", " ".join(f"word{i}" for i in range(200)), " ".join(f"word{i}" for i in range(199)),
        "tail " + " ".join(f"word{i}" for i in range(60)) + " other " * 90,
    ]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    tables = data_dir("sf0.01")
    kept = []
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = docs.checkpoint()
        kept.append({r.doc_id for r in docs.collect()})
    assert kept[1] == kept[0] - {1, 4}
    assert kept[2] == kept[1] - {6}
    assert kept[3] == kept[2]
    assert "word30" not in next(r.text for r in docs.collect() if r.doc_id == 7)


def test_every_kept_document_is_packed(spark):
    packed = run(spark, data_dir("sf0.001"))
    whole = packed.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert whole and all(r[1] == r[2] for r in whole)

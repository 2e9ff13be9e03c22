import corpus_pipeline
from fathomline.llm import mixing


def test_stages_hand_on_documents(spark, data_root):
    base = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, base).cache()
        sizes.append(docs.count())
        if name != "tokens":
            assert docs.columns == columns
            assert docs.filter("n_chars <> length(text)").isEmpty()
    assert sizes[0] > sizes[1] >= sizes[2] == sizes[3] and sizes[-1] == sizes[-2] > 0
    assert {"ids", "text", "doc_id"} <= set(docs.columns)
    assert docs.filter("size(ids) = 0 and text <> ''").isEmpty()


def test_tokens_keep_the_training_order(spark, tmp_path):
    rows = [(i, f"text {i} " * (1 + i % 7), "abc"[i % 3]) for i in range(600)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).cache()
    # Files of different sizes, which are read largest first.
    mixed.write.option("maxRecordsPerFile", 70).parquet(str(tmp_path / "mixed"))
    _, stage = corpus_pipeline.STAGES[-1]
    found = stage(spark, spark.read.parquet(str(tmp_path / "mixed")), "")
    found.write.parquet(str(tmp_path / "tokens"))
    again = spark.read.parquet(str(tmp_path / "tokens")).orderBy("training_place").collect()
    assert [r["doc_id"] for r in again] == [r["doc_id"] for r in mixed.collect()]
    assert len({r["training_place"] for r in again}) == len(again)

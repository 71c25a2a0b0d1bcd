"""The corpus pipeline over whole small tables."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    before = docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema.names == before.schema.names
    kept = docs.count()
    assert before.count() / 2 < kept < before.count()


def test_run_packs_what_is_kept(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert packed.count() > 0


def test_documents_without_id_are_cleaned_and_kept(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(50)
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("text is not null").first()["text"]
    # Made-up texts, the last with a benchmark item.
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abc"]
    texts[2] += f" {item}"
    nameless = spark.createDataFrame([(None, text) for text in texts], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs.select("doc_id", "text").unionByName(nameless), folder)
    assert {r["text"] for r in kept.where("doc_id is null").collect()} == set(texts)
    clean = corpus_pipeline.drop_leaked(spark, kept, folder)
    assert {r["text"] for r in clean.where("doc_id is null").collect()} == set(texts[:2])
    assert corpus_pipeline.pack(spark, clean, folder).where("doc_id is null").count() >= 2


def test_stages_take_any_column_and_missing_values(spark, data_root):
    folder = f"{data_root}/sf0.001"
    line = "A line made up for this test that six documents and a nameless one share"
    rows = [(i, f"own words {i}\n{line}", 7, "mine", "a", "b") for i in range(6)] + [(None, f"nameless\n{line}", 8, None, None, None), (9, None, 9, "x", "y", "z"), (10, "", 1, "x", "y", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int, n_dropped string, _key string, line_keep string").coalesce(1)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.schema == before.schema or docs.columns == before.columns
    found = {r["doc_id"]: tuple(r)[1:] for r in docs.collect()}
    assert found[0] == ("own words 0", 7, "mine", "a", "b")
    assert found[5] == (f"own words 5\n{line}", 7, "mine", "a", "b")
    assert found[None] == (f"nameless\n{line}", 8, None, None, None)
    assert found[9] == (None, 9, "x", "y", "z") and 10 in found
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, before.limit(0), folder).count() == 0

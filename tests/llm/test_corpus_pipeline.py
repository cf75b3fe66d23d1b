"""Stages of the corpus pipeline on small made-up documents whose ids are missing or repeated."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"
PASSAGE = "one two three four five six seven eight nine ten eleven"


def texts(frame):
    return sorted(row.text for row in frame.collect())


def benchmark(spark, folder, *items):
    rows = [(str(n), text) for n, text in enumerate(items)]
    spark.createDataFrame(rows, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_rows_that_share_an_id_are_judged_one_by_one(spark, scratch):
    folder = benchmark(spark, scratch, PASSAGE)
    story = " ".join(f"word{n}" for n in range(100))
    for doc_id in (None, 3):
        docs = lambda *found: spark.createDataFrame([(doc_id, text, "en") for text in found], SCHEMA)
        assert texts(corpus_pipeline.no_benchmark(spark, docs("clean", "also clean", f"has {PASSAGE}"), folder)) == ["also clean", "clean"]
        assert texts(corpus_pipeline.known_language(spark, docs("the house and the garden", "123"), folder)) == ["the house and the garden"]
        assert len(texts(corpus_pipeline.one_per_text(spark, docs("a b", "ab", "c", "c"), folder))) == 2
        assert len(texts(corpus_pipeline.one_per_near_text(spark, docs(story, story + " end", "other"), folder))) == 2


def test_short_benchmark_items_reject_no_document(spark, scratch):
    folder = benchmark(spark, scratch, "yes", "What is it?", PASSAGE)
    docs = spark.createDataFrame([(1, "yes, what is it", "en"), (2, f"has {PASSAGE}", "en")], SCHEMA)
    assert texts(corpus_pipeline.no_benchmark(spark, docs, folder)) == ["yes, what is it"]


def test_stages_keep_every_column_and_accept_empty_tables(spark, scratch):
    folder = benchmark(spark, scratch, PASSAGE)
    story = "the house and the garden with that thing " * 9
    rows = [(1, story, "en", 1, 2), (2, story, "en", 3, 4), (2, story, "en", 5, 6), (None, None, None, None, None), (4, "", "en", 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, key long, row long")
    for (name, stage), left in zip(corpus_pipeline.STAGES[:-1], (3, 2, 3, 5)):
        kept = stage(spark, docs, folder)
        assert (name, kept.schema, kept.count()) == (name, docs.schema, left)
        assert stage(spark, docs.limit(0), folder).count() == 0

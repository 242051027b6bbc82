"""The corpus pipeline and its queries over small tables."""

import corpus_pipeline
from eventide.llm import queries


def test_stages_keep_clean_documents(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").cache()
    columns = docs.columns
    clean = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_tables).cache()
        assert docs.columns == columns, name
        assert docs.count() > 0.6 * clean, name
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small_tables)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_queries_return_a_row_for_each_document(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").count()
    for query in (queries.license_notices, queries.personal_data, queries.corpus_shards, queries.text_quality,
                  queries.near_duplicate_groups, queries.token_id_files, queries.toxicity_scores):
        assert query(spark, small_tables).count() == docs, query.__name__


def test_stages_treat_odd_rows_one_by_one(spark, small_tables, odd_docs, no_docs):
    # Made-up texts with null, repeated and shared ids, and columns whose names the stages use themselves.
    (item,) = spark.read.parquet(f"{small_tables}/benchmark.parquet").where("length(text) > 150").head(1)
    rows = [(None, "one text that stands here twice in equal words"), (None, "one text that stands here twice in equal words"),
            (7, "a text of its own about rivers and mills and houses"), (7, "one text that stands here twice in equal words"),
            (8, f"before it {item['text']} after it"), (None, f"something else {item['text']} and more"),
            (8, "quite another text about stones and birds and trees"), (9, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "length(text) AS n_chars", "'x' AS row_number", "'y' AS toxicity", "1 AS _id", "2 AS _toxic")
    texts = [t for _, t in rows]
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small_tables)
        assert out.columns == docs.columns, name
        assert {(r["row_number"], r["toxicity"], r["_id"], r["_toxic"]) for r in out.collect()} == {("x", "y", 1, 2)}
        kept[name] = sorted(r["text"] or "" for r in out.collect())
        assert stage(spark, docs.limit(0), small_tables).count() == 0
    everything = sorted(t or "" for t in texts)
    assert kept["toxicity"] == kept["personal_data"] == everything
    assert kept["near_duplicates"] == sorted({t or "" for t in texts})
    assert kept["decontamination"] == sorted(t or "" for t in texts if item["text"] not in (t or ""))
    assert corpus_pipeline.packed(spark, docs, small_tables).select("doc_id").count() == len(rows)

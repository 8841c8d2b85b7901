import os
import tempfile

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_what_they_should(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {row.doc_id: row for row in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    ids = {row.doc_id for row in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, folder)
        assert kept.schema.names == docs.schema.names
        rows = {row.doc_id for row in kept.collect()}
        assert rows and rows <= ids, name
        ids, docs = rows, kept
        if name == "toxicity":
            known = [labels[i] for i in rows if i in labels]
            assert sum(row.toxic == 1 or row.quality == 0 for row in known) < 0.05 * len(known)
    packed = corpus_pipeline.STAGES[4][1](spark, docs, folder).collect()
    assert {row.doc_id for row in packed} == ids


def test_columns_of_any_name_pass_through_unchanged(spark, odd_docs):
    own = {"quality_score": F.lit("mine"), "toxicity": F.lit(7), "severity": F.array(F.lit(1)), "tokens": F.lit("t"), "topic": F.col("doc_id"), "probability": F.lit(None).cast("date"), "document": F.lit(0)}
    docs = odd_docs.withColumns(own)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    labels.write.parquet(folder := f"{tempfile.mkdtemp()}/labels.parquet")
    before = {row.doc_id: row for row in docs.collect()}
    for table in (docs, docs.limit(0)):
        kept = table
        for _, stage in corpus_pipeline.STAGES[:4]:
            kept = stage(spark, kept, folder.removesuffix("/labels.parquet"))
            assert kept.schema == docs.schema
            assert all(before[row.doc_id] == row for row in kept.collect())
        packed = corpus_pipeline.STAGES[4][1](spark, kept, "")
        assert packed.select("doc_id").distinct().count() == kept.count()

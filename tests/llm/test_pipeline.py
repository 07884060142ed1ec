"""The whole pipeline over documents that share an id or have none."""

import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from kiln.llm import decontaminate


def texts(df):
    return Counter(r.text for r in df.select("text").collect())


def test_each_text_is_judged_by_itself(spark, sf0001, tmp_path):
    tables = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "labels", "benchmark")}
    docs, labels = tables["documents"], tables["labels"]
    marked = docs.join(labels.select("doc_id", F.lit(True).alias("known")), "doc_id", "left")
    shared = F.when(F.col("known"), F.col("doc_id")).otherwise(F.when(F.length("text") % 2 == 0, F.lit(-1)))
    unnamed = marked.withColumn("doc_id", shared.cast("bigint")).select(docs.columns)
    for name, frame in {**tables, "documents": unnamed}.items():
        frame.write.parquet(str(tmp_path / f"{name}.parquet"))
    folder = str(tmp_path)
    unnamed = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.good_quality(spark, unnamed, folder)
    assert texts(good) == texts(corpus_pipeline.good_quality(spark, docs, sf0001))
    assert 0 < good.where("doc_id is null").count() < unnamed.where("doc_id is null").count()
    clean = corpus_pipeline.no_benchmark_text(spark, unnamed, folder)
    assert texts(clean) == texts(corpus_pipeline.no_benchmark_text(spark, docs, sf0001)) != texts(docs)
    packed = corpus_pipeline.run(spark, folder)
    rows = packed.collect()
    assert any(r.doc_id is None for r in rows) and all(len(r.ids) == 4 * r.length for r in rows)
    filled = Counter()
    for r in rows:
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048 and np.mean(list(filled.values())) > 1500


def test_rows_with_one_id_lose_only_their_own_passages(spark):
    passage = "one two three four five six seven eight nine ten"  # an item made up for the test
    docs = spark.createDataFrame([(1, f"start {passage} end"), (1, "start two words end and more of them to come here"), (None, passage)], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, passage), (8, "lonely"), (9, "two three"), (10, None)], "item_id bigint, text string")
    assert texts(decontaminate.without_passages(docs, items)) == Counter(["start end", "start two words end and more of them to come here", ""])
    assert texts(decontaminate.drop_contaminated(docs, items)) == Counter(["start two words end and more of them to come here"])
    found = decontaminate.find_passages(spark.createDataFrame([(3, "a lonely two three"), (4, "two")], "doc_id bigint, text string"), items).collect()
    assert {r.doc_id: [tuple(h) for h in r.hits] for r in found} == {3: [(1, 1), (2, 2)], 4: []}
    assert decontaminate.find_passages(docs.limit(0), items).collect() == []
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == 3

"""Large contents are read, moved and handed to Python no more than needed."""

import pyarrow as pa
from pyspark.sql import functions as F

from termwise.llm.steps import written
from termwise.operators.analysis import stop_word_set
from termwise.plans import index as ix


def _listing(spark, texts):
    rows = [(f"corpus/{i}.txt", f"{i}.txt", len(t), bytearray(t, "ascii")) for i, t in enumerate(texts)]
    made = spark.createDataFrame(rows, "path string, file_name string, size_bytes long, content binary")
    return made.select("path", "file_name", "size_bytes", F.current_timestamp().alias("modified_at"), "content")


def test_stop_words_are_looked_up_once_per_distinct_token(spark):
    docs = spark.createDataFrame([("a", bytearray(b"The hen, the HEN"), 16), ("b", bytearray(b""), 0)], "doc_id string, content binary, size_bytes long")
    counts = ix.token_count_rows(docs, stop_word_set(spark.createDataFrame([("the",)], "word string")))
    assert sorted(map(tuple, counts.collect()), key=str) == [("a", "hen", False, 2, 16), ("a", "the", True, 2, 16), ("b", None, False, 0, 0)]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")


def test_written_steps_hand_long_texts_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)]), pa.array([batch.nbytes])], ["rows", "bytes"])

    long_texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("text "), 4000).alias("text"))
    found = written(long_texts.mapInArrow(sizes, "rows long, bytes long"), "sizes").agg(F.sum("rows"), F.max("bytes")).first()
    assert found[0] == 2000 and found[1] < 8 << 20

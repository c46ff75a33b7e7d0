import pyarrow as pa
from pyspark.sql.functions import col, repeat

from loadloom.llm.arrays import parts
from loadloom.llm.frames import with_computed_columns


def test_parts_respect_size_limits_and_isolate_oversized_rows():
    column = pa.array(["ab", None, "cd", "too long", "", "", "", "e"])
    assert [(part.start, part.stop) for part in parts(column, 4, rows=3)] == [
        (0, 3),
        (3, 4),
        (4, 7),
        (7, 8),
    ]


def test_udf_is_evaluated_once_and_receives_long_texts_in_small_batches(spark, capsys):
    def get_batch_bytes(texts: pa.Array) -> list:
        return [pa.array([texts.get_total_buffer_size()] * len(texts))]

    texts_df = spark.range(300, numPartitions=1).select(
        repeat(col("id").cast("string"), 30_000).alias("text")
    )
    batch_sizes_df = (
        with_computed_columns(texts_df, col("text"), get_batch_bytes, "size bigint")
        .filter("size > 0")
        .select("size")
    )
    batch_sizes_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert max(row.size for row in batch_sizes_df.collect()) < 10_000_000

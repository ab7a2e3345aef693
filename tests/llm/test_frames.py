"""Test that blocks respect size limits, groups are never split, and sampling is deterministic."""

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tillworks.llm.frames import map_blocks, map_groups
from tillworks.llm.samples import hash_sample


def test_blocks_respect_size_limit_unless_single_row(spark):
    def measure_block(block):
        return {"rows": [len(block)], "bytes": [block.nbytes]}

    df = spark.range(300).selectExpr("repeat('x', if(id = 7, 9000, 50)) AS text")
    sizes = map_blocks(
        df, measure_block, "rows int, bytes int", block_bytes=1000
    ).collect()
    assert sum(n_rows for n_rows, _ in sizes) == 300
    assert all(n_bytes <= 1000 or n_rows == 1 for n_rows, n_bytes in sizes)


def test_groups_are_not_split_across_batches_or_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = session.range(900).selectExpr("bigint(sqrt(id)) AS key")

    def count_by_key(block):
        return dict(zip(("key", "count"), block["key"].value_counts().flatten()))

    counts = map_groups(
        df, "key", count_by_key, "key bigint, count bigint", block_bytes=30
    )
    assert_same_rows(counts, df.groupBy("key").count())


def test_hash_sample_selects_lowest_hashes(spark):
    ids = spark.range(100_000)
    assert_same_rows(
        hash_sample(ids, ["id"], 50), ids.orderBy(F.xxhash64("id")).limit(50)
    )

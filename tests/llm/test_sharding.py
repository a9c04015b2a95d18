import random
import zlib

import pytest
from pyspark.sql.functions import col, lit

from rinkline.llm.jobs import shard_manifest
from rinkline.llm.sharding import (
    Boundary,
    SplitTarget,
    assign_shards,
    content_key,
    find_splitters,
    write_shards,
)
from tests.comparing import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    make_documents_df,
    make_dataframe,
    generate_text,
)

TEXTS = [generate_text(seed, 1 + seed % 30) for seed in range(4000)]


def assert_contiguous_slots(sharded_pdf):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )


@pytest.mark.parametrize("spread", [2**63, 1000])
def test_splitters_with_zero_tolerance_are_nearest_boundaries(spark, spread):
    rng = random.Random(spread)
    keys = [-spread, spread - 1, *(rng.randrange(-spread, spread) for _ in range(400))]
    rows = [(key, rng.randint(1, 50)) for key in keys]
    end = Boundary(2**63, sum(size for _, size in rows), len(rows))
    targets = [
        SplitTarget("bytes", end.bytes * fraction, 0)
        for fraction in (0.0, 0.1, 0.5, 0.501, 0.9999)
    ]
    cumulative_sizes = [
        sum(size for key, size in rows if key < bound)
        for bound, _ in [*rows, (2**63, 0)]
    ]
    splitters = find_splitters(
        make_dataframe(spark, rows, "key long, size long"), end, targets
    )
    for target, splitter in zip(targets, splitters, strict=True):
        sizes_below = [size for key, size in rows if key < splitter.key]
        assert (splitter.bytes, splitter.rows) == (sum(sizes_below), len(sizes_below))
        assert abs(splitter.bytes - target.amount) == min(
            abs(total - target.amount) for total in cumulative_sizes
        )


@pytest.mark.parametrize("copies", [0, 2000])
def test_shards_are_balanced_key_ranges_despite_duplicates(spark, copies):
    docs = make_documents_df(spark, TEXTS + [generate_text("copied", 20)] * copies)
    sharded_df = assign_shards(docs, 8, tolerance=0.005).withColumn(
        "key", content_key()
    )
    sharded_pdf = sharded_df.toPandas()
    assert (
        len(sharded_pdf) == len(TEXTS) + copies
        and sharded_pdf.sort_values(["shard", "slot"]).key.is_monotonic_increasing
    )
    assert sharded_pdf.groupby("shard")["size"].sum().tolist() == pytest.approx(
        [sharded_pdf["size"].sum() / 8] * 8, rel=0.01
    )
    assert_contiguous_slots(sharded_pdf)
    assert values(assign_shards(docs.repartition(5), 8)) == values(
        sharded_df.drop("key")
    )


@pytest.mark.parametrize("shards", [1, 8])
def test_assigns_slots_to_null_duplicate_and_oversized_rows(spark, shards):
    docs = make_dataframe(
        spark,
        [document(None, None)] * 3
        + [document(1, "a")] * 4
        + [document(2, "x" * 3_000_000)],
    )
    conflicting_df = docs.withColumns(
        {
            name: lit("old")
            for name in ("size", "shard", "slot", "sort_key", "key_range")
        }
    )
    for key in (None, col("doc_id")):
        sharded_pdf = (
            assign_shards(conflicting_df, shards, key=key).drop("text").toPandas()
        )
        assert sorted(sharded_pdf["size"]) == [1] * 3 + [2] * 4 + [3_000_001] and set(
            sharded_pdf.sort_key
        ) == {"old"}
        assert sharded_pdf.shard.between(0, shards - 1).all()
        assert_contiguous_slots(sharded_pdf)


def test_write_shards_round_trips_documents(spark, tmp_path):
    docs = make_documents_df(spark, TEXTS[:300] + EDGE_CASE_TEXTS)
    write_shards(docs, str(tmp_path / "shards"), shards=3)
    assert {shard_dir.name for shard_dir in tmp_path.glob("shards/shard=*")} == {
        "shard=0",
        "shard=1",
        "shard=2",
    }
    assert values(
        spark.read.parquet(str(tmp_path / "shards")), *docs.columns
    ) == values(docs)


def test_manifest_uses_one_exchange_and_no_python_udfs(spark, corpus):
    texts = TEXTS[:100] + EDGE_CASE_TEXTS
    manifest_df = shard_manifest(
        spark, corpus(documents=[document(*row) for row in enumerate(texts)])
    )
    plan = manifest_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    encoded = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in enumerate(encoded)
    ]
    assert values(manifest_df.drop("shard", "slot")) == expected

"""Tests for DataFrame operator results, query plans and skew handling."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    get,
    lit,
    repeat,
    sequence,
    size,
    spark_partition_id,
    split,
    when,
)

from reeltally.operators import aggregates, filters, joins, ranking, reshape
from reeltally.operators.screen import bloom_might_contain
from reeltally.operators.sequences import with_lag_lead
from reeltally.operators.skew import find_hot_keys, is_small
from reeltally.session import settings
from tests.support import assert_rows, get_final_plan, collect_sorted_rows, table

N_FACTS = 60_000
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the keys are 7 and another third are null."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 1000)
    return spark.range(N_FACTS, numPartitions=32).withColumn("key", key)


@pytest.fixture
def dimension(spark):
    return spark.range(500).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )


def max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_find_hot_keys_returns_only_frequent_keys(spark, facts):
    assert find_hot_keys(facts, "key") == {}
    with settings(spark, NO_BROADCAST_CONF):
        assert set(find_hot_keys(facts, "key")) == {7, None}
        assert find_hot_keys(facts, "id") == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffle_lookup_matches_plain_join_without_skew(spark, facts, dimension, how):
    expected = collect_sorted_rows(facts.join(dimension, "key", how))
    with settings(spark, NO_BROADCAST_CONF):
        joined = joins.lookup(facts, dimension, "key", how)
        assert collect_sorted_rows(joined) == expected
        assert "Broadcast" not in get_final_plan(joined)
        assert max_partition_size(joined) < N_FACTS / 5


def test_dimension_is_broadcast_only_within_threshold(spark, facts, dimension):
    assert "BroadcastHashJoin" in get_final_plan(
        joins.join_lookup(facts, dimension, "key")
    )
    assert is_small(dimension)
    assert not is_small(spark.range(10**7).groupBy(col("id") % 2).count())


def test_repeated_lookup_releases_cache(spark, facts, dimension):
    expected = collect_sorted_rows(facts.join(dimension, "key"))
    with settings(spark, NO_BROADCAST_CONF), joins.repeated_lookup(
        facts, "key"
    ) as join:
        assert collect_sorted_rows(join(dimension)) == expected
        assert max_partition_size(join(dimension)) < N_FACTS / 5
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_rows_are_numbered_across_partitions(spark):
    with settings(spark, NO_BROADCAST_CONF):
        numbered = ranking.number_rows(
            ranking.sort_by_text_key(spark.range(3000), "id", "M")
        )
        assert len(numbered.inputFiles()) > 1
        assert "SinglePartition" not in get_final_plan(numbered)
    sorted_ids = sorted(range(3000), key=lambda row_id: f"{row_id}M")
    assert_rows(
        numbered, [(row_id, position) for position, row_id in enumerate(sorted_ids, 1)]
    )


def test_top_k_limit_is_applied_before_shuffle(facts):
    assert "TakeOrderedAndProject" in get_final_plan(
        ranking.bottom_k(facts, "key", 5, ["id"])
    )
    plan = get_final_plan(ranking.first_k_per_group(facts, ["key"], ["id"], 5))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_top_k_keeps_all_tied_rows_without_skew(spark, by):
    score = when(col("id") < 3, 9).otherwise(1).alias("score")
    df = spark.range(N_FACTS, numPartitions=16).select(
        "id", score, lit("g").alias("group")
    )
    with settings(spark, NO_BROADCAST_CONF):
        top = ranking.top_k_with_ties(df, "score", 4, by)
        assert Counter(collect_sorted_rows(top.select("rank"))) == {
            (1,): 3,
            (4,): N_FACTS - 3,
        }
        assert max_partition_size(top) < N_FACTS / 3
        assert ranking.top_k_with_ties(df, "score", 3, by).count() == 3


def test_bucketed_lag_lead_matches_unbucketed(spark):
    rng = random.Random(1)
    rows = [
        (key, time, rng.random())
        for key in (1, 2)
        for time in rng.sample(range(500), 120)
    ]
    df = table(spark, "key int, time int, value double", rows)
    bucket = when(col("key") == 1, floor(col("time") / 7))
    expected = with_lag_lead(df, ["key"], "time", "value")
    assert collect_sorted_rows(
        with_lag_lead(df, ["key"], "time", "value", bucket)
    ) == collect_sorted_rows(expected)


def test_dedupe_last_keeps_last_row_including_nulls(spark):
    rows = [(1, 5, None, 30), (1, 2, "M", 20), (1, 4, "F", None), (2, 1, "M", None)]
    df = table(spark, "id int, line_no int, gender string, age int", rows).repartition(
        3
    )
    deduped = aggregates.dedupe_last(df, ["id"], "line_no", "n")
    assert_rows(deduped, [(1, 5, None, 30, 3), (2, 1, "M", None, 1)])


def test_aggregates_preserve_attributes_and_duplicate_values(spark):
    rows = [(1, "M", 10), (1, "M", 2), (1, "M", 10), (1, "M", None), (2, None, None)]
    df = table(spark, "id int, gender string, movie int", rows)
    assert_rows(
        aggregates.count_with_attrs(df, ["id"], ["gender"]), [(1, "M", 4), (2, None, 1)]
    )
    assert_rows(aggregates.collect_by(df, ["id"], "movie"), [(1, [2, 10, 10])])
    totals = aggregates.sum_count_avg(df, ["id"], "movie")
    assert_rows(totals, [(1, 22, 3, 22 / 3), (2, None, 0, None)])


def test_tag_filter_matches_substring_within_single_tag(spark):
    df = table(
        spark, "tags string", [("Live-Action",), ("Docudrama",), ("a|b",), (None,)]
    )
    matched = filters.filter_any_tag(df, "tags", ["Action", "Live", "Drama", "a|b"])
    assert_rows(matched, [("Live-Action",)])


def test_format_measures_uses_pattern_or_full_precision(spark):
    df = table(
        spark, "a double, b double", [(4.625, 35.0), (1234.5, 1 / 3), (None, None)]
    )
    expected = [("4.62", "35.0"), ("1234.50", "0.3333333333333333"), (None, None)]
    assert_rows(reshape.format_measures(df, {"a": "0.00", "b": None}), expected)


def test_computed_column_is_not_inlined_into_filters(spark):
    df = reshape.with_computed(
        spark.range(9), parts=split(col("id").cast("string"), "x")
    )
    filtered = df.filter((size("parts") > 0) & (get("parts", 0) != "3"))
    assert get_final_plan(filtered).count("split(") == 1


def test_dimension_with_underestimated_size_is_not_broadcast(
    spark, facts, dimension, tmp_path
):
    dimension.withColumn("title", repeat(lit("long"), 50_000)).write.parquet(
        f"{tmp_path}/titles"
    )
    compressed = spark.read.parquet(f"{tmp_path}/titles")
    exploded = dimension.withColumn("copy", explode(sequence(lit(1), lit(5000))))
    for df in (compressed, exploded):
        assert is_small(df)
        assert "Broadcast" not in get_final_plan(
            joins.join_lookup(facts.limit(2), df, "key")
        )


def test_bloom_filter_matches_all_keys_with_few_false_positives(spark):
    matched = spark.range(1_000_000).filter(
        bloom_might_contain(spark.range(0, 1_000_000, 100))
    )
    assert matched.filter("id % 100 = 0").count() == 10_000 and matched.count() < 10_500
    assert spark.range(9).filter(bloom_might_contain(spark.range(0))).count() == 0


def test_tag_filter_is_pushed_down_to_scan(spark, awkward_dir):
    movies = spark.read.parquet(f"{awkward_dir}/movies.parquet")
    assert "StringContains(genres" in get_final_plan(
        filters.filter_any_tag(movies, "genres", ["War"])
    )


def test_ranks_are_broadcast_above_replication_limit(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_FEW_COPIES", 0)
    df = spark.range(10).selectExpr("id % 2 AS side", "id")
    ranked = ranking.top_k_with_ties(df, "id", 1, ["side"])
    assert_rows(ranked, [(0, 8, 1), (1, 9, 1)])
    assert "Generate" not in get_final_plan(ranked)

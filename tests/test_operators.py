"""Tests for the generic operators: correctness against brute-force results and partition balance under skew."""

from collections import defaultdict
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from orderloom.operators import (
    KeyFilter,
    concatenate_sorted,
    connected_components,
    following,
    in_order,
    latest_per_key,
    lookup,
    missing_keys,
    previous,
    row_number,
    running_sum,
)
from orderloom.operators.lookup import HOT_KEY_ROWS_SETTING
from orderloom.sources.scratch import stage
from tests.support import create_df, get_query_plan, sorted_tuples, tuples


@pytest.fixture
def rigid(spark):
    """Return a session with AQE and automatic broadcast joins disabled, so Spark does not mitigate skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(HOT_KEY_ROWS_SETTING, "1000")
    return session


def create_skewed_df(spark):
    """Create a DataFrame of 90,000 rows, a third of which share one key."""
    return spark.range(90_000, numPartitions=32).withColumn(
        "key", F.expr("IF(id % 3 = 0, 0, id div 5)")
    )


def get_max_partition_share(df):
    sizes = [
        size
        for (size,) in tuples(
            df.groupBy(F.spark_partition_id()).agg(F.count("value").alias("n")), "n"
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("session", ["spark", "crowded"])
@pytest.mark.parametrize("per", [[], ["team"]])
@pytest.mark.parametrize("n_rows", [0, 1, 40, 3_000])
def test_window_functions_match_python_reference(request, session, per, n_rows):
    rng = Random(n_rows)
    teams = ["hot"] * 8 + [None] * 4 + ["", *"abcdefg"]
    labels = [None, "", "a", 'b"\\', "é", "ｚ", "📦"]
    rows = [
        (rng.choice(teams), rng.choice(labels), n, rng.choice([None, -5, 0, 7]))
        for n in range(n_rows)
    ]

    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[1] is not None, row[1] or "", -row[2])
    ):
        groups[row[0] if per else None].append(row)
    expected = []
    for group_rows in groups.values():
        ids = [row[2] for row in group_rows]
        sums = accumulate(row[3] or 0 for row in group_rows)
        expected += zip(
            ids,
            range(1, len(ids) + 1),
            sums,
            [None, *ids[:-1]],
            [*ids[1:], None],
            strict=True,
        )

    result_df = in_order(
        create_df(
            request.getfixturevalue(session),
            "team string, label string, id bigint, amount decimal(10,0)",
            rows,
        ),
        per=per,
        by=["label", F.negate("id")],
        position=row_number(),
        so_far=running_sum("amount"),
        before=previous("id"),
        after=following("id"),
    )
    flattened_df = result_df.selectExpr(
        "id", "position", "so_far", "before.id AS before", "after.id AS after"
    )
    assert sorted_tuples(flattened_df) == sorted(expected)


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_concatenated_lists_are_complete_and_sorted_regardless_of_partitioning(
    request, session
):
    hot_values = [
        f"{letter}.{number}"
        for letter in ("a", "B", "ｚ", "📦")
        for number in range(500)
    ] + [""]
    rows = [("hot", text) for text in hot_values] + [
        ("cold", "b"),
        ("cold", None),
        ("cold", "a"),
        (None, "c"),
    ]
    df = create_df(request.getfixturevalue(session), "key string, text string", rows)
    result_df = concatenate_sorted(df, "text", per=["key"], separator=",")
    assert sorted_tuples(result_df) == [
        (None, "c"),
        ("cold", "a,b"),
        ("hot", ",".join(sorted(hot_values))),
    ]


def test_row_number_partitions_by_timestamp_with_microsecond_precision(crowded):
    df = crowded.range(600).withColumn(
        "at", F.timestamp_micros((F.col("id") >= 10).cast("bigint"))
    )
    numbered_df = in_order(
        df, per=["at"], by=[F.col("id") % 10, "id"], position=row_number()
    )
    assert sorted_tuples(
        numbered_df.groupBy("at").agg(F.count_distinct("position").alias("n")), "n"
    ) == [(10,), (590,)]


@pytest.mark.parametrize("per", [[], ["key"]])
def test_in_order_distributes_skewed_group_across_partitions(rigid, per):
    assert (
        get_max_partition_share(
            in_order(
                create_skewed_df(rigid), per=per, by=["id"], value=running_sum("id")
            )
        )
        < 0.12
    )


def test_in_order_handles_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    numbered_df = in_order(
        session.range(1, 200_001), by=[F.negate("id")], position=row_number()
    )
    assert (
        numbered_df.filter(F.col("id") + F.col("position") == 200_001).count()
        == 200_000
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(crowded, how):
    rng = Random(2)
    keys = [1] * 30 + [None] * 10 + [99] * 10 + list(range(40))
    df = create_df(
        crowded,
        "key int, note string",
        [(rng.choice(keys), rng.choice("xy")) for _ in range(300)],
    )
    lookup_df = create_df(
        crowded,
        "key bigint, value bigint",
        [(None, 0), (1, -1), *((key, key) for key in range(25))],
    )
    salted_df = lookup(df, lookup_df, "key", how)
    assert "_salt" in get_query_plan(salted_df)
    assert sorted_tuples(salted_df) == sorted_tuples(df.join(lookup_df, "key", how))


def test_lookup_distributes_hot_key_across_partitions(rigid):
    lookup_df = rigid.range(18_000).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    assert (
        get_max_partition_share(create_skewed_df(rigid).join(lookup_df, "key", "left"))
        > 1 / 3
    )
    assert (
        get_max_partition_share(lookup(create_skewed_df(rigid), lookup_df, "key"))
        < 0.12
    )


def test_hot_key_is_distributed_regardless_of_compressed_size(rigid):
    rigid.conf.set("spark.sql.autoBroadcastJoinThreshold", "1g")
    df = stage(create_skewed_df(rigid))
    assert (
        get_max_partition_share(
            in_order(df, per=["key"], by=["id"], value=running_sum("id"))
        )
        < 0.12
    )
    assert "_salt" in get_query_plan(lookup(df, rigid.range(10).toDF("key"), "key"))


def test_lookup_broadcasts_small_table(spark):
    plan = get_query_plan(
        lookup(spark.range(10**7), spark.range(10), "id", "left_semi")
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="join type"):
        lookup(spark.range(1), spark.range(1), "id", "full")


def test_latest_per_key_returns_entire_latest_row(spark):
    df = create_df(
        spark,
        "key string, day int, id int, note string",
        [("a", 1, 9, "old"), ("a", 2, 1, "x"), ("a", 2, 2)],
    )
    assert tuples(latest_per_key(df, ["key"], ["day", "id"])) == [("a", 2, 2, None)]


@pytest.mark.parametrize("session", ["spark", "rigid"])
def test_connected_components_handles_chain_star_cycle_and_pairs(request, session):
    chain = range(1_000)
    star = range(2_000, 2_500)
    cycle = range(3_000, 3_010)
    edges = [
        *pairwise(chain),
        *((leaf, star[-1]) for leaf in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    edges += [(-1, -2), (-2, -1), (-1, -2), (-7, -7), (None, 5)]
    labels_df = connected_components(
        create_df(request.getfixturevalue(session), "a bigint, b bigint", edges)
    )

    nodes_by_component = defaultdict(list)
    for node, component in sorted_tuples(labels_df):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        [-2, -1],
        list(chain),
        list(star),
        list(cycle),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize(("n_bits", "most_marked"), [(1 << 25, 101), (100, 1_000)])
def test_key_filter_has_no_false_negatives_even_when_saturated(
    crowded, n_bits, most_marked
):
    df = crowded.range(1_000).selectExpr(
        "id", "nullif(string(id), '0') AS name", "nullif(id % 3, 0) AS part"
    )
    keys_df = df.filter("id % 10 = 0").drop("id")
    flags = tuples(
        KeyFilter(keys_df.union(keys_df), n_bits).mark(df, "marked"), "id", "marked"
    )
    assert sorted(row_id for row_id, _ in flags) == list(range(1_000))
    assert all(marked for row_id, marked in flags if row_id % 10 == 0)
    assert sum(marked for _, marked in flags) <= most_marked


def test_missing_keys_are_distinct_and_null_key_columns_never_match(crowded):
    df = create_df(
        crowded,
        "seq int, ref string",
        [(1, "a"), (1, "a"), (2, "a"), (2, "a"), (None, "a")],
    )
    lookup_df = create_df(
        crowded, "ref string, seq bigint", [("a", 1), ("a", 1), ("b", 2), ("a", None)]
    )
    assert sorted(tuples(missing_keys(df, lookup_df, ["seq", "ref"])), key=str) == [
        (2, "a"),
        (None, "a"),
    ]

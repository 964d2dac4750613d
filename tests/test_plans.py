"""Check that skew-safe query plans return correct results and balance work across partitions."""

import re
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from cardwarden.operators import injection
from cardwarden.operators.feedback import score_with_feedback
from cardwarden.operators.profiles import (
    merge_states,
    aggregate_profile_states,
    states_to_profiles,
)
from cardwarden.operators.scoring import score
from cardwarden.operators.windows import CardWindows
from cardwarden.plans.components import connected_components
from cardwarden.plans.hot_keys import HotKeys
from cardwarden.plans.reshape import top_n_per_group, repeat_rows
from cardwarden.plans.scratch import BatchScratch, RollingScratch, materialize
from cardwarden.plans.sequences import Sequences
from cardwarden.plans.sizes import ensure_parallelism
from cardwarden.queries import detection, inputs, intake
from cardwarden.session import CHECKPOINT_SETTING
from cardwarden.sources.folders import Folder
from tests.builders import make_df, settings

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
ROW_COUNT = 900_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with key -1 on a third of its rows, using enough shuffle partitions to expose the skew."""
    with settings(
        spark, {**NO_BROADCAST_SETTINGS, "spark.sql.shuffle.partitions": "16"}
    ):
        yield spark.range(ROW_COUNT).selectExpr(
            "id", "IF(id % 3 = 0, -1, id % 5000) AS key"
        )


def get_max_partition_fraction(df, column: str) -> float:
    partition_counts = df.groupBy(spark_partition_id()).agg(F.count(column)).collect()
    return max(count for _, count in partition_counts) / ROW_COUNT


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_hot_key_join_balances_partitions(spark, skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    assert skewed.filter(hot_keys.is_hot).select("key").distinct().collect() == [(-1,)]
    lookup_df = spark.range(-1, 5000).selectExpr("int(id) AS key", "2 * id AS twice")
    joined_df = hot_keys.join(skewed, lookup_df, spread_by="id", how="left")
    assert joined_df.selectExpr("count(*)", "count_if(twice = 2 * key)").first() == (
        ROW_COUNT,
        ROW_COUNT,
    )
    assert get_max_partition_fraction(joined_df, "twice") < 0.12


def test_hot_key_running_sum_balances_partitions(skewed):
    numbered_df = (
        Sequences.per_key(skewed, ["key"], ["id"]).with_running("sum", row_no="1").rows
    )
    assert (
        numbered_df.filter("key = -1 AND row_no = id / 3 + 1").count() == ROW_COUNT / 3
    )
    assert get_max_partition_fraction(numbered_df, "row_no") < 0.2


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_sequences_match_sequential_scan(spark, split_everything, keys):
    rng = Random(0)
    rows = [
        {
            "key": rng.choice([0, 0, 1, n]),
            "time": rng.randrange(5),
            "id": n,
            "value": rng.randrange(-9, 9),
        }
        for n in range(400)
    ]
    df = make_df(spark, rows, dict.fromkeys(rows[0], "bigint"))
    order_by = ["time", "id"]
    sequences = (
        Sequences.per_key(df, keys, order_by) if keys else Sequences.whole(df, order_by)
    )
    assert sequences.sliced.select("_slice").distinct().count() > 5
    result_df = (
        sequences.with_previous("id")
        .with_running("sum", total="value")
        .with_running("max", peak="total")
        .rows
    )

    expected = []
    sorted_rows = sorted(rows, key=lambda row: [row[name] for name in keys + order_by])
    for _, group_rows in groupby(
        sorted_rows, key=lambda row: [row[name] for name in keys]
    ):
        ids, values = zip(*((row["id"], row["value"]) for row in group_rows))
        expected += zip(
            ids, (None, *ids), accumulate(values), accumulate(accumulate(values), max)
        )
    assert sorted(
        result_df.select("id", "previous.id", "total", "peak").collect()
    ) == sorted(expected)


def test_connected_components_on_chain_star_and_pair(spark, split_everything):
    chain = Random(0).sample(range(-20, 40), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((130, leaf) for leaf in range(100, 130)),
        (201, 200),
        (200, 201),
        (300, 300),
    ]
    edges_df = make_df(
        spark, [{"a": a, "b": b} for a, b in edges], {"a": "bigint", "b": "bigint"}
    )
    expected = [
        *((node, -20) for node in chain),
        *((node, 100) for node in range(100, 131)),
        (200, 200),
        (201, 200),
    ]
    assert sorted(connected_components(edges_df).collect()) == sorted(expected)


def test_repeat_rows_in_chunks(spark):
    counts_df = spark.range(-1, 8).selectExpr("id", "id AS n")
    assert dict(
        repeat_rows(counts_df, "n", chunk=3).groupBy("id").count().collect()
    ) == {n: n for n in range(1, 8)}


def test_top_n_per_group(spark):
    ranked_df = top_n_per_group(
        spark.range(1000).selectExpr("id", "id < 2 AS small"),
        ["small"],
        "id DESC",
        3,
        spread_by="id",
    )
    assert sorted(ranked_df.select("id", "rank_no").collect()) == [
        (0, 2),
        (1, 1),
        (997, 3),
        (998, 2),
        (999, 1),
    ]


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "test")
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_batch_scratch_deletes_only_its_own_tables_on_exit(spark):
    retained_df = materialize(spark.range(3), "test")
    with BatchScratch() as scratch:
        batch_df = scratch.materialize(spark.range(3), "test")
        assert batch_df.count() == 3
    assert not any(Folder(spark, path).exists() for path in batch_df.inputFiles())
    assert retained_df.count() == 3


def test_rolling_scratch_keeps_only_latest_table(spark):
    scratch = RollingScratch("test")
    first_df = scratch.advance(spark.range(3))
    second_df = scratch.advance(first_df.selectExpr("id + 1 AS id"))
    assert not any(Folder(spark, path).exists() for path in first_df.inputFiles())
    assert sorted(row.id for row in second_df.collect()) == [1, 2, 3]


@pytest.mark.parametrize("n_files, is_shuffled", [(1, True), (4, False)])
def test_repartitions_only_inputs_with_too_few_row_groups(
    spark, capsys, n_files, is_shuffled
):
    df = spark.range(0, 100_000, numPartitions=n_files).selectExpr(
        "id AS seq", "sha(string(id)) AS payload"
    )
    result_df = ensure_parallelism(materialize(df, "test"))
    assert (
        "Exchange" in capture_plan(result_df, capsys)
    ) == is_shuffled and result_df.count() == 100_000


def test_skewed_window_scoring_balances_partitions(spark, skewed, capsys):
    transactions_df = skewed.selectExpr(
        "id AS seq",
        "timestamp_seconds(IF(key = -1, 0, id)) AS arrived_at",
        "key AS card_id",
        "key AS user_id",
        "50D AS location_1",
        "20D AS location_2",
        "double(id % 7 + 20) AS amount",
        "1500 AS card_limit",
        "double(id) AS transaction_time",
    )
    verdicts_df = score_with_feedback(CardWindows(transactions_df))
    arrow_nodes = re.findall(
        r"^\(\d+\) MapInArrow", capture_plan(verdicts_df, capsys), re.MULTILINE
    )
    assert (
        len(arrow_nodes) == 1
    ), "only the ordinary cards' walk: the hot card's profiles are read three times, so are stored"
    label_counts = dict(verdicts_df.groupBy("anomaly_name").count().collect())
    assert label_counts == {
        "freq_anomaly_flag": ROW_COUNT / 3,
        "none": 2 * ROW_COUNT / 3,
    }
    assert get_max_partition_fraction(verdicts_df, "no_trx") < 0.2


def test_scoring_shuffles_transactions_once_and_pushes_down_filters(
    spark, sample_data, capsys
):
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = capture_plan(
            score(
                inputs.windows(spark, sample_data), inputs.profiles(spark, sample_data)
            ),
            capsys,
        )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2
    assert "EqualTo(anomaly_flag,N)" in plan and "LessThan(amount," in plan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def count_plan_nodes(plan: str, *node_types: str) -> list[int]:
    return [
        len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))
        for node_type in node_types
    ]


def test_feedback_and_snapshot_plans_have_same_scan_shuffle_and_window_counts(
    spark, sample_data, capsys
):
    windows = inputs.windows(spark, sample_data)
    states_df = aggregate_profile_states(inputs.history(spark, sample_data))
    with settings(spark, NO_BROADCAST_SETTINGS):
        scored_dfs = score_with_feedback(
            windows, states_df
        ), inputs.scored_transactions(spark, sample_data)
        plans = [capture_plan(df, capsys) for df in scored_dfs]
    assert [count_plan_nodes(plan, "Scan", "Exchange", "Window") for plan in plans] == [
        [2, 2, 3]
    ] * 2


def test_profiles_are_built_and_merged_without_a_sort(spark, sample_data, capsys):
    states_df = aggregate_profile_states(inputs.history(spark, sample_data))
    assert "Sort" not in capture_plan(
        states_to_profiles(merge_states(states_df.union(states_df))), capsys
    )


def test_anomaly_injection_scans_transactions_once(spark, sample_data, capsys):
    assigned_df = injection.assign_cyclic_anomalies(inputs.archive(spark, sample_data))
    injected_df = injection.plant(
        assigned_df, inputs.table(spark, sample_data, "cards")
    )
    assert capture_plan(injected_df, capsys).count("card_transactions.parquet") == 1


def test_single_rule_plan_excludes_other_rules(spark, sample_data, capsys):
    plan = capture_plan(detection.rule_limit(spark, sample_data), capsys)
    assert len(re.findall(r"^\(\d+\) (Exchange|Window)$", plan, re.MULTILINE)) == 2


def test_filters_do_not_duplicate_json_parsing(spark, sample_data, capsys):
    decoded_df = intake.decode_transactions(spark, sample_data).filter(
        "amount > 1 AND card_limit > 1"
    )
    assert capture_plan(decoded_df, capsys).count("from_json(") == 2

"""Tests for query plans and skew handling at cluster scale, where tables are too large to broadcast."""

import re
from collections.abc import Iterator
from itertools import pairwise, takewhile

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from duewatch import Sources
from duewatch.named_queries import NAMED_QUERIES
from duewatch.operators.joins import lookup, filter_by_keys, salted_left_join
from duewatch.operators.ordered import with_running_aggregate
from duewatch.streaming.payments import CloseErrors, PaymentLedger
from tests.support import make_arrow_table, make_sources, write_tables

ROW_COUNT = 60_000


@pytest.fixture(autouse=True)
def nothing_is_small(set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which every third row has key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(ROW_COUNT, numPartitions=16).withColumn("key", key)


def largest_task_share(df):
    """Return the fraction of rows produced by the largest task in the final stage."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def executed(spark):
    """Return a function listing the final plans executed in this test, including scratch writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions_newest_first() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    baseline_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )

    def get_plans() -> list[str]:
        new_executions = takewhile(
            lambda execution: execution.executionId() > baseline_id,
            iter_executions_newest_first(),
        )
        return [
            re.split("== Initial Plan|\n\n", execution.physicalPlanDescription())[0]
            for execution in new_executions
        ]

    return get_plans


def write_to_noop_sink(df):
    df.write.format("noop").mode("overwrite").save()


def test_lookup_of_group_totals_splits_hot_key(skewed):
    totals_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(totals_df, "key")) > 1 / 3
    assert largest_task_share(lookup(skewed, totals_df, ["key"])) < 0.05


def test_salted_left_join_splits_hot_key_on_right_side(spark, skewed):
    keys_df = spark.range(ROW_COUNT).toDF("key")
    assert largest_task_share(keys_df.join(skewed, "key", "left")) > 0.2
    assert largest_task_share(salted_left_join(keys_df, skewed, ["key"])) < 0.05


def test_running_aggregate_splits_hot_key(skewed):
    assert (
        largest_task_share(
            with_running_aggregate(skewed, ["key"], ["id"], "sum", "sum", "id")
        )
        < 0.05
    )


def test_filter_by_keys_deduplicates_keys_before_join(spark, skewed, capsys):
    plan = physical_plan(
        filter_by_keys(spark.range(ROW_COUNT).toDF("key"), skewed, ["key"]), capsys
    )
    assert "HashAggregate" in plan


def test_latest_requests_reduces_rows_before_each_shuffle(spark, messy_folder, capsys):
    plan = physical_plan(NAMED_QUERIES["latest_requests"](spark, messy_folder), capsys)
    nodes = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    pre_shuffle_nodes = [
        node for node, next_node in pairwise(nodes) if next_node == "Exchange"
    ]
    assert pre_shuffle_nodes == ["HashAggregate", "WindowGroupLimit"]


def test_scans_prune_unused_columns(spark, messy_folder, capsys):
    plan = physical_plan(
        NAMED_QUERIES["open_invoice_aging"](spark, messy_folder), capsys
    )
    assert "ReadSchema: struct<msg_id:bigint,inv_id:string>" in plan
    assert "inv_key" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "classified_issues",
        "accounting_attributes",
        "overdue_details",
        "near_duplicate_invoices",
        "unanswered_request_files",
        "daily_unpaid_backlog",
        "accounting_chain_audit",
        "linked_check_clusters",
        "error_message_clusters",
        "issue_changes_between_runs",
    ],
)
def test_plans_use_only_equi_joins_and_built_in_functions(
    spark, messy_folder, executed, set_conf, capsys, name
):
    set_conf({"spark.sql.shuffle.partitions": "2"})
    result_plan = physical_plan(NAMED_QUERIES[name](spark, messy_folder), capsys)
    plans = "".join([*executed(), result_plan])
    assert not re.search(
        "Cartesian|NestedLoop|BroadcastExchange|Python|SinglePartition", plans
    )


def test_classified_issues_scans_each_table_once_with_limited_shuffles(
    spark, messy_folder, executed
):
    write_to_noop_sink(NAMED_QUERIES["classified_issues"](spark, messy_folder))
    join_plan, reduce_plan = executed()
    assert reduce_plan.count("Scan parquet") == 5
    assert (reduce_plan.count(" Exchange"), join_plan.count(" Exchange")) == (4, 6)


def test_reconciled_stages_splits_skewed_invoice_across_tasks(spark, tmp_path):
    inv_ids = [str(n if n % 3 else 0) for n in range(ROW_COUNT // 3)]
    tables = dict.fromkeys(
        ["invoice", "payment_request"], [dict(inv_id=inv_id) for inv_id in set(inv_ids)]
    )
    tables["post_confirmation"] = [
        dict(inv_id=inv_id, isa=str(index)) for index, inv_id in enumerate(inv_ids)
    ]
    stages_df = NAMED_QUERIES["reconciled_stages"](
        spark, write_tables(tmp_path, tables)
    )
    assert stages_df.count() == len(inv_ids)
    assert largest_task_share(stages_df) < 0.06


def test_accounting_uses_skew_joins_for_hot_invoice_copy_and_bill_keys(
    spark, tmp_path, set_conf, executed
):
    keys = [str(n) for n in range(ROW_COUNT // 30)]
    key_groups = [("0", key, key, "0", key, key) for key in 10 * keys]
    tables = dict(
        invoice=[dict(inv_id=key) for key in keys],
        invoice_ext=[dict(inv_id=key, inv_nid=int(key)) for key in keys],
        invoice_master=[dict(master_nid=int(key), inv_nid=int(key)) for key in keys],
        payer_detail=[
            dict(
                inv_id=copy_id, fb_id=bill_id, booking_tag=f"Accept|{hash((index, 1))}"
            )
            for index, key_group in enumerate(key_groups)
            for copy_id, bill_id in zip(key_group[::2], key_group[1::2])
        ],
        **dict.fromkeys(
            ["freight_bill", "cost_element"], [dict(fb_id=key) for key in keys]
        ),
    )
    folder = write_tables(tmp_path, tables)
    detail_path = tmp_path / "payer_detail.parquet"
    # AQE can only split a hot key at map task boundaries, so write multiple row groups.
    pq.write_table(
        pq.read_table(detail_path), detail_path, row_group_size=ROW_COUNT // 16
    )
    set_conf({"spark.sql.files.maxPartitionBytes": "100k"})
    write_to_noop_sink(NAMED_QUERIES["accounting_attributes"](spark, folder))
    assert executed()[0].count("(skew=true)") == 2


def test_close_errors_splits_skewed_payments_across_output_files(spark, tmp_path):
    inv_ids = [str(n if n % 3 else 0) for n in range(3000)]
    tables = dict(
        close_confirmation=[
            dict(inv_id=inv_id, msg_id=index) for index, inv_id in enumerate(inv_ids)
        ],
        task_error=[
            dict(inv_id=inv_id, error_message="mismatch") for inv_id in set(inv_ids)
        ],
    )
    for table, records in tables.items():
        pq.write_to_dataset(make_arrow_table(table, records), tmp_path / table)
    CloseErrors(spark, str(tmp_path / "job")).run(str(tmp_path), make_sources(spark))
    file_row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("job/failures/*.parquet")
    ]
    assert sum(file_row_counts) == len(inv_ids)
    assert max(file_row_counts) < len(inv_ids) / 9


def test_payment_ledger_does_not_shuffle_invoices(spark, tmp_path, set_conf, executed):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    tables = dict(invoice=[dict(inv_id=str(hash((n, 1)))) for n in range(ROW_COUNT)])
    sources = Sources.from_folder(spark, write_tables(tmp_path / "sources", tables))
    payments = make_arrow_table("close_confirmation", tables["invoice"][:1])
    pq.write_to_dataset(payments, tmp_path / "close_confirmation")
    PaymentLedger(spark, str(tmp_path / "job")).run(str(tmp_path), sources)
    assert set(re.findall(r"\w+Join", "".join(executed()))) == {"BroadcastHashJoin"}

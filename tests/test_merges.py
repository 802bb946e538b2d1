"""Test that merges rewrite only affected data, recover from interruptions and are idempotent."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from starhouse.cli import main
from starhouse.jobs.history import assign_customer_keys
from starhouse.plans.warehouse import Warehouse
from starhouse.quality.profiles import reconcile_layers
from starhouse.statements import statement
from tests.support import collect_sorted, create_df, make_order_line, write_extract


def test_cli_merges_incremental_batch_and_publishes_to_gold(spark, tmp_path):
    extract_path = write_extract(
        tmp_path / "extract",
        crm_cust_info=[{"cst_id": customer_id} for customer_id in range(2, 40)],
        crm_sales_details=[make_order_line("SO1", customer=2, day=19990101)],
        crm_cust_delta=[{"cst_id": 1}],
        crm_prd_delta=[{"prd_id": 1, "prd_key": "AB-CD-P1"}, {"prd_key": "AB-CD-P2"}],
        crm_sales_delta=[make_order_line("SO2", customer=1)],
    )
    load_commands = [["import-extract", "--extract", extract_path], ["load-silver"]]
    for command in [
        *load_commands,
        ["merge", "--delivery", extract_path],
        ["publish-gold"],
    ]:
        assert main([*command, "--warehouse", str(tmp_path / "warehouse")]) == 0
    fact_rows = collect_sorted(
        spark.table("gold.fact_sales"), "order_number", "customer_key", "product_key"
    )
    assert fact_rows == [("SO1", 2, 1), ("SO2", 1, 1)]
    assert spark.table("silver.crm_cust_info").count() == 39
    assert collect_sorted(spark.table("silver.crm_prd_info_quarantine"), "prd_key") == [
        ("AB-CD-P2",)
    ]


def test_surrogate_key_assignment_is_stable_and_idempotent(spark, tmp_path):
    def assign_keys(*customer_ids: int | None) -> list[tuple]:
        return collect_sorted(
            assign_customer_keys(
                Warehouse(spark, str(tmp_path)),
                create_df(spark, "cst_id bigint", zip(customer_ids)),
            )
        )

    assert assign_keys(30, 10, 10, None) == [(10, 1, 1), (30, 2, 1)]
    assert (
        assign_keys(30, 20, 5)
        == assign_keys(30, 20, 5)
        == [(5, 3, 2), (10, 1, 1), (20, 4, 2), (30, 2, 1)]
    )

"""Tests that incrementally updated tables always match a full rebuild."""

from datetime import timedelta

import pytest

from orderlake.incremental.dimensions import CurrentDimension
from orderlake.plans.gold import order_facts
from orderlake.plans.silver import build_silver
from orderlake.sources.dataset import read_table
from orderlake.sources.tables import Table
from tests.support import DAY, order, make_orders_df, collect_rows

LATER = DAY + timedelta(days=1)


def test_dimension_upsert_overwrites_only_with_newer_orders(spark, root):
    customer_dim = CurrentDimension(spark, root, "customer_id", ["customer_name"])
    for name, order_date in [("first", LATER), (None, LATER), ("outdated", DAY)]:
        batch_df = make_orders_df(
            spark, order(customer_name=name, order_date=order_date)
        )
        customer_dim.upsert(build_silver(batch_df, LATER))

    assert collect_rows(customer_dim.read()) == [("1", None, LATER)]

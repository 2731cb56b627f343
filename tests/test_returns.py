"""Compare return matching with a plain Python LIFO reference implementation."""

from itertools import groupby

import pyarrow as pa

from demandcast.plans.panels import match_returns_to_sales
from demandcast.statements import load_statement
from tests.compare import assert_same_rows, run_sql


def test_returns_offset_prior_sales_in_lifo_order(spark, data_dir):
    sort_keys = [(name, "ascending") for name in ("store_id", "product_id", "day")]
    rows = (
        run_sql(load_statement("daily_rollup"), data_dir).sort_by(sort_keys).to_pylist()
    )
    for _, series_rows in groupby(
        rows, lambda row: (row["store_id"], row["product_id"])
    ):
        prior_sales = []
        for row in series_rows:
            row.update(demand=max(row["qty"], 0.0), unmatched=max(-row["qty"], 0.0))
            for sale in reversed(prior_sales):
                matched_qty = min(sale["demand"], row["unmatched"])
                sale["demand"] -= matched_qty
                row["unmatched"] -= matched_qty
            prior_sales.append(row)
    assert any(0 < row["demand"] < row["qty"] for row in rows)
    assert any(row["unmatched"] for row in rows)

    result = match_returns_to_sales(spark, data_dir).toArrow()
    assert_same_rows(result, pa.Table.from_pylist(rows, result.schema))

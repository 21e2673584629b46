"""Feed files as delivered, in batch and stream, and the daily fact's nulls. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from starloom.sources.feeds import ONLINE, read_feed_files
from starloom.warehouse import mart


def write_file(folder, day: str, names: list[str], width: int = len(ONLINE.names)) -> None:
    folder.mkdir(exist_ok=True)
    at = ONLINE.names.index("store_name")
    lines = [",".join(ONLINE.names)]
    for i, name in enumerate(names):
        row = [str(i)] * width
        row[0] = "2024-01-01"
        row[at] = '"' + name.replace('"', '""') + '"'
        lines.append(",".join(row))
    (folder / f"online_{day}.csv").write_text("\n".join(lines) + "\n")


def test_batch_reader_keeps_quotes_and_rejects_short_lines(spark, tmp_path):
    write_file(tmp_path / "good", "20240108", ['Joe "The Best", Inc', "Plain"])
    rows = read_feed_files(spark, str(tmp_path / "good"), ONLINE).select("store_name", "feed_file").collect()
    assert sorted(map(tuple, rows)) == [('Joe "The Best", Inc', "online_20240108.csv"), ("Plain", "online_20240108.csv")]
    write_file(tmp_path / "short", "20240108", ["Plain"], width=20)
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        read_feed_files(spark, str(tmp_path / "short"), ONLINE).select("date", "store_id").collect()


def test_sales_add_to_fact_groups(spark):
    def groups(rows):
        keys = {name: "long" for name in mart.FACT_KEY if name != "event_dt"}
        types = {"event_dt": "date", "sale_month": "date", "ta_insert_dt": "date", "date_id": "long", **keys,
                 "fct_bottles_sold_qty": "int", **{m: "decimal(15,3)" for m in mart.MEASURES[1:]}}
        data = [(dt.date(2024, 1, day), dt.date(2024, 1, 1), dt.date(2024, 2, since), 20240100 + day, 1, 1, 1, 1, bottles, *[Decimal(x) for x in sums])
                for day, since, bottles, sums in rows]
        return spark.createDataFrame(data, ", ".join(f"{k} {v}" for k, v in types.items()))

    # Stored on February 1; new sales come on February 2: none for day 1, an empty one for day 2.
    stored = groups([(1, 1, None, (2, 1, 1)), (2, 1, 5, (2, 1, 1)), (3, 1, 5, (2, 1, 1))])
    new = groups([(2, 2, None, (0, 0, 0)), (3, 2, 1, (4, 0, -1)), (4, 2, 0, (0, 0, 0))])
    found = {r.date_id % 100: (r.changed, r.ta_insert_dt.day, r.fct_bottles_sold_qty, int(r.fct_sale_amt_usd), int(r.fct_profit_amt_usd)) for r in mart.add_to_groups(stored, new).collect()}
    assert found == {1: (False, 1, None, 2, 1), 2: (False, 1, 5, 2, 1), 3: (True, 2, 6, 6, 0), 4: (True, 2, 0, 0, 0)}
    assert mart.add_to_groups(None, new).filter("changed").count() == 3

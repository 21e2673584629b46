"""Warehouse loads on small hand-made feeds (all rows are made up for the tests)."""

from __future__ import annotations

import copy
import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.plans.sales_warehouse import REFERENCES, UNIQUE_KEYS, integrity_checks, load_core_keymap_history
from starloom.sources.feeds import OFFLINE, ONLINE
from starloom.warehouse import core
from starloom.warehouse.pipeline import StepFailed, Warehouse, _in_months
from starloom.warehouse.staging import new_staged_rows, prepare_batch_rows

BASE = {
    "date": "2022-01-03", "day": "3", "month": "1", "quarter": "1", "year": "2022", "day_of_week": "Monday",
    "is_weekend": "false", "store_id": "10", "store_name": "OAK LIQUOR", "address": "100 MAIN ST",
    "city_id": "5", "city_name": "AMES", "zip_code": "50010", "store_type": "LIQUOR", "county_id": " 85",
    "county_name": "STORY", "category_id": "1001", "category_name": "VODKA", "vendor_id": "260",
    "vendor_name": "DIAGEO", "item_id": "777", "item_name": "Vodka 750", "promo_id": "5",
    "promo_name": "SPRING5", "discount_pct": "5", "pack": "12", "bottle_volume_ml": "750",
    "state_bottle_cost": "10.00", "state_bottle_retail": "15.00", "bottles_sold": "2",
    "sale_dollars": "30.00", "volume_sold_liters": "1.500", "volume_sold_gallons": "0.396",
}


def feed_rows(spark, spec, rows):
    data = [tuple({**BASE, **r}.get(c) for c in spec.names) + (r["feed_file"],) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in spec.names) + ", feed_file string")


def test_staging_rules(spark):
    a, b = "offline_20220103.csv", "offline_20220110.csv"
    rows = [
        {"feed_file": a},                                       # r1
        {"feed_file": a},                                       # exact repeat in the file: once
        {"feed_file": a, "bottles_sold": "3", "sale_dollars": "45.00"},
        {"feed_file": a, "bottles_sold": "3", "sale_dollars": "45.00", "item_name": "Other"},  # same 7, differs
        {"feed_file": b},                                       # delivered again later: not staged
        {"feed_file": b, "promo_id": None, "date": "2022-01-04"},
        {"feed_file": b, "bottles_sold": "3", "sale_dollars": "45.00", "store_name": "X"},   # key staged before
    ]
    staged = new_staged_rows(None, feed_rows(spark, OFFLINE, rows), OFFLINE)
    got = sorted((r.batch, r.bottles_sold, r.item_name, r.promo_id) for r in staged.collect())
    assert got == sorted([(a, "2", "Vodka 750", "5"), (a, "3", "Vodka 750", "5"), (a, "3", "Other", "5"),
                          (b, "2", "Vodka 750", None)])


def test_staging_many_batches_equals_one_by_one(spark):
    files = ["offline_20220103.csv", "offline_20220110.csv", "offline_20220117.csv"]
    rows = [{"feed_file": f, "bottles_sold": str(b), "promo_id": p}
            for f in files for b in (1, 2, 3) for p in ("5", None)]
    rows += [{"feed_file": files[2], "bottles_sold": "9"}, {"feed_file": files[0], "bottles_sold": "9"}]
    all_rows = feed_rows(spark, OFFLINE, rows)
    at_once = sorted((tuple(r) for r in new_staged_rows(None, all_rows, OFFLINE).select(*OFFLINE.names, "batch")
                      .collect()), key=repr)
    staged = None
    for f in files:
        step = new_staged_rows(staged, all_rows.filter(F.col("feed_file") == f), OFFLINE).cache()
        staged = step if staged is None else staged.unionByName(step)
    one_by_one = sorted((tuple(r) for r in staged.select(*OFFLINE.names, "batch").collect()), key=repr)
    assert at_once == one_by_one


def _two_batch_feeds(spark):
    first, second = "offline_20220103.csv", "offline_20220110.csv"
    off = [
        {"feed_file": first},
        {"feed_file": first, "store_id": "11", "store_name": " ELM SPIRITS", "address": "12-14 OAK RD",
         "item_id": "888", "bottles_sold": "1", "sale_dollars": "#VALUE!"},
        {"feed_file": second, "date": "2022-01-09", "state_bottle_retail": "16.00", "state_bottle_cost": "11.00"},
        {"feed_file": second, "date": "2022-01-08", "item_name": "Renamed", "item_id": "888",
         "bottles_sold": "4", "sale_dollars": "1,000.00"},
    ]
    on = [{"feed_file": "online_20220110.csv", "store_id": "400010", "store_name": "oak liquor ",
           "date": "2022-01-07", "promo_id": None, "promo_name": None, "discount_pct": None}]
    return {"offline": feed_rows(spark, OFFLINE, off), "online": feed_rows(spark, ONLINE, on)}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    wh = Warehouse(spark, root)
    feeds = _two_batch_feeds(spark)
    wh.stage(feeds)
    core_log = wh.load_core()
    mart_log = wh.load_mart(dt.date(2022, 1, 10), calendar=(dt.date(2022, 1, 1), dt.date(2022, 1, 31)))
    return wh, feeds, core_log, mart_log


def test_item_history_closes_and_opens(loaded):
    wh, *_ = loaded
    offline = F.col("ta_source_system") == "sa_offline_sales"
    items = wh.core_table("items").filter((F.col("item_src_id") == "777") & offline).orderBy("ta_start_dt").collect()
    assert [(r.ta_start_dt, r.ta_end_dt, r.ta_is_active, str(r.state_bottle_retail)) for r in items] == [
        (dt.date(2022, 1, 3), dt.date(2022, 1, 9), "N", "15.00"),
        (dt.date(2022, 1, 10), dt.date(9999, 12, 31), "Y", "16.00")]
    renamed = wh.core_table("items").filter(F.col("item_src_id") == "888").collect()
    assert len(renamed) == 1  # a name change alone makes no version


def test_sales_keep_the_version_of_their_load(loaded):
    wh, *_ = loaded
    items = {r.item_id: r.ta_start_dt for r in wh.core_table("items").collect()}
    sales = wh.core_sales().filter(F.col("source") == "offline").collect()
    by_batch = {}
    for r in sales:
        by_batch.setdefault(r.batch, set()).add(items.get(r.item_id))
    assert dt.date(2022, 1, 10) not in by_batch["offline_20220103.csv"]
    assert wh.core_sales().count() == 5


def test_store_key_map_conforms_names_across_feeds(loaded):
    wh, *_ = loaded
    km = {(r.source_system, r.store_src_id): r.store_id for r in wh.keymap().collect()}
    assert km[("sa_offline_sales", 10)] == km[("sa_online_sales", 400010)]
    assert km[("sa_offline_sales", 11)] != km[("sa_offline_sales", 10)]
    stores = wh.core_table("stores").filter(F.col("store_id") > 0).collect()
    assert len(stores) == 2
    assert {r.ta_source_system for r in stores} == {"sa_offline_sales"}


def test_unknown_members_and_parsed_addresses(loaded):
    wh, *_ = loaded
    for entity in ("dates", "counties", "cities", "streets", "addresses", "stores", "vendors", "categories",
                   "promotions", "items"):
        key = wh.core_table(entity).columns[0]
        assert wh.core_table(entity).filter(F.col(key) == -1).count() == 1
    addr = {r.address_src_id: r.house_number for r in wh.core_table("addresses").collect()}
    assert addr["12-14 OAK RD"] == 1214
    assert {r.county_src_id for r in wh.core_table("counties").collect()} >= {"85"}


def test_mart_totals_match_core_per_day(loaded):
    wh, *_ = loaded
    dates = wh.core_table("dates").select("date_id", "date_dt")
    core = {r.date_dt: (r.b, r.s) for r in wh.core_sales().join(dates, "date_id").groupBy("date_dt")
            .agg(F.sum("bottles_sold").alias("b"), F.sum("sale_dollars").alias("s")).collect()}
    mart = {r.event_dt: (r.b, r.s) for r in wh.mart_fact().groupBy("event_dt")
            .agg(F.sum("fct_bottles_sold_qty").alias("b"), F.sum("fct_sale_amt_usd").alias("s")).collect()}
    assert core == mart


def test_rerun_changes_nothing(loaded):
    wh, feeds, _, _ = loaded
    before = {e: wh.core_table(e).count() for e in ("items", "stores", "dates")}
    wh.stage(feeds)
    log = wh.load_core()
    assert log.filter(F.col("rows_affected") > 0).count() == 0
    assert {e: wh.core_table(e).count() for e in before} == before
    mart = wh.load_mart(dt.date(2022, 1, 10), calendar=(dt.date(2022, 1, 1), dt.date(2022, 1, 31)))
    assert [r.rows_affected for r in mart.collect()] == [0] * 6


def test_core_log_counts_rows_per_batch_and_step(loaded):
    _, _, core_log, _ = loaded
    rows = {(r.batch, r.step): r.rows_affected for r in core_log.collect()}
    assert rows[("offline_20220103.csv", "sales")] == 2
    assert rows[("offline_20220110.csv", "items")] == 2  # one closed, one opened
    assert {r.outcome for r in core_log.collect()} == {"SUCCESS"}


def test_failed_step_logs_and_rerun_finishes(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.stage(_two_batch_feeds(spark))
    with pytest.raises(StepFailed):
        wh.load_core(fail_on="items")
    log = wh.store.read_appended("core/log")
    assert log.filter((F.col("step") == "items") & (F.col("outcome") == "FAILED")).count() > 0
    assert wh.core_sales() is None
    wh.load_core()
    assert wh.core_sales().count() == 5
    assert wh.core_table("dates").filter(F.col("date_id") > 0).count() == 4


def test_unreadable_file_holds_up_only_itself_and_later_ones(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    names = [f"offline_202201{day}.csv" for day in ("03", "10", "17", "24")]
    # The third file's bottle count is made up to be wrong.
    rows = [{"feed_file": n, "item_id": str(i), "bottles_sold": "two" if i == 2 else "2"} for i, n in enumerate(names)]
    wh.stage({"offline": feed_rows(spark, OFFLINE, rows)})
    with pytest.raises(StepFailed, match=names[2]):
        wh.load_core()
    assert sorted(r.batch for r in wh.core_sales().collect()) == names[:2]
    failed = wh.store.read_appended("core/log").filter("outcome = 'FAILED'").collect()
    assert [(r.batch, r.rows_affected) for r in failed] == [(names[2], 0)]
    wh.restage("offline", feed_rows(spark, OFFLINE, [rows[2] | {"bottles_sold": "2"}]))
    wh.load_core()
    assert sorted(r.batch for r in wh.core_sales().collect()) == names


def test_later_file_reads_and_rebuilds_only_its_months(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.stage({"offline": feed_rows(spark, OFFLINE, [
        {"feed_file": "offline_20220103.csv"}, {"feed_file": "offline_20220103.csv", "date": None}])})
    wh.load_core()
    wh.load_mart(dt.date(2022, 1, 3))
    facts = lambda: sorted((r.date_id, r.fct_bottles_sold_qty, str(r.ta_insert_dt)) for r in wh.mart_fact().collect())
    assert facts() == [(-1, 2, "2022-01-03"), (20220103, 2, "2022-01-03")]
    wh.stage({"offline": feed_rows(spark, OFFLINE, [{"feed_file": "offline_20220207.csv", "date": "2022-02-05"}])})
    wh.load_core()
    log = {r.step: r.rows_affected for r in wh.load_mart(dt.date(2022, 2, 7)).collect()}
    assert log["fact"] == 1 and facts()[:2] == [(-1, 2, "2022-01-03"), (20220103, 2, "2022-01-03")]
    history = wh.core_sales().filter(_in_months([dt.date(2022, 2, 1)]))
    assert "PartitionFilters: [(coalesce(sale_month" in history._jdf.queryExecution().toString()


def test_integrity_checks_pass_on_a_load_and_find_planted_faults(loaded):
    wh, *_ = loaded
    clean = {(r.table_name, r.check_name, r.columns): r.violations for r in integrity_checks(wh).collect()}
    assert len(clean) == len(UNIQUE_KEYS) + len(REFERENCES) and set(clean.values()) == {0}

    # Faults made up for the test: one vendor row twice, one sale naming a missing store.
    bad = copy.copy(wh)
    bad.core_table = lambda e: (wh.core_table(e).unionByName(wh.core_table(e).filter("vendor_id > 0").limit(1))
                                if e == "vendors" else wh.core_table(e))
    bad.core_sales = lambda: wh.core_sales().unionByName(
        wh.core_sales().limit(1).withColumn("store_id", F.lit(987654).cast("long")))
    got = {(r.table_name, r.check_name, r.columns): r.violations for r in integrity_checks(bad).collect()}
    faults = {k: v for k, v in got.items() if v}
    assert faults == {("core.vendors", "unique", "vendor_id"): 1, ("core.sales", "reference", "store_id"): 1}


def test_file_with_only_undated_rows_of_an_item_opens_no_version(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.stage({"offline": feed_rows(spark, OFFLINE, [
        {"feed_file": "offline_20220103.csv"}, {"feed_file": "offline_20220110.csv", "date": None, "bottles_sold": "7"},
        {"feed_file": "offline_20220110.csv", "date": None, "item_id": "9", "bottles_sold": "1"}])})
    wh.load_core()
    items = wh.core_table("items").filter("item_id > 0").collect()
    assert sorted((r.item_src_id, r.item_name, str(r.state_bottle_cost), r.ta_is_active) for r in items) == [
        ("777", "Vodka 750", "10.00", "Y"), ("9", "Vodka 750", "10.00", "Y")]
    wh.load_mart(dt.date(2022, 1, 10))
    # 30.00 for seven bottles that cost 10.00 each.
    assert sorted((r.fct_bottles_sold_qty, str(r.fct_profit_amt_usd)) for r in wh.mart_fact().collect()) == [(1, "20.000"), (2, "10.000"), (7, "-40.000")]


def test_fact_load_that_stops_is_finished_without_adding_twice(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path))
    total = lambda: sorted((r.event_dt, r.fct_bottles_sold_qty) for r in wh.mart_fact().collect())

    def load(day, **row):
        wh.stage({"offline": feed_rows(spark, OFFLINE, [{"feed_file": f"offline_202201{day}.csv", **row}])})
        wh.load_core()
        wh.load_mart(dt.date(2022, 1, int(day)))

    load("03")
    append = wh.store.append

    def stop(name, *args, **kwargs):
        if name == "mart/batches":
            raise OSError("stopped on purpose")
        append(name, *args, **kwargs)

    monkeypatch.setattr(wh.store, "append", stop)
    with pytest.raises(StepFailed):  # the months are replaced, but the file isn't noted as done
        load("10", bottles_sold="3")
    monkeypatch.undo()
    load("17", bottles_sold="4", date="2022-01-16")
    assert total() == [(dt.date(2022, 1, 3), 5), (dt.date(2022, 1, 16), 4)]
    wh.load_mart(dt.date(2022, 1, 18))
    assert total() == [(dt.date(2022, 1, 3), 5), (dt.date(2022, 1, 16), 4)]


def test_key_map_history_equals_maps_made_file_by_file(spark, tmp_path):
    stores = {  # file: store id and name
        "offline_20220103.csv": [("10", "Oak"), ("11", " Elm"), ("11", "Elm B"), ("12", None), (None, "Ash")],
        "online_20220103.csv": [("510", "OAK "), ("511", "Birch")],
        "offline_20220110.csv": [("12", "ash"), ("10", "Aspen"), ("13", "birch")],
        "online_20220117.csv": [("512", "Ash")], "offline_20220124.csv": [(None, None)]}
    rows = {spec.name: [{"feed_file": f, "store_id": i, "store_name": n, "item_id": str(k)} for f, named in stores.items() if f.startswith(spec.name)
                        for k, (i, n) in enumerate(named)] for spec in (OFFLINE, ONLINE)}
    for spec in (OFFLINE, ONLINE):
        feed_rows(spark, spec, rows[spec.name]).write.parquet(f"{tmp_path}/tables/{spec.name}_feed.parquet")
    found = load_core_keymap_history(spark, f"{tmp_path}/tables", f"{tmp_path}/maps").collect()
    entries, ids, expected = {}, {}, set()
    for name in sorted(stores, key=lambda f: (f.split("_")[1], f)):
        new = {}
        for number, store in sorted((i, n.strip()) for i, n in stores[name] if i and n):
            if (name[:2], number) not in entries:
                new.setdefault((name[:2], number), store)
        for store in sorted({n.upper() for n in new.values()} - set(ids)):
            ids[store] = len(ids) + 1
        entries |= new
        expected |= {(name, feed, int(i), store, ids[store.upper()]) for (feed, i), store in entries.items()}
    assert {(r.batch, r.source_system[3:5], r.store_src_id, r.store_name, r.store_id) for r in found} == expected and len(found) == len(expected)


def test_item_versions_read_the_sales_once(spark):
    files = ["offline_20220103.csv", "offline_20220110.csv"]
    feed = feed_rows(spark, OFFLINE, [{"feed_file": f, "state_bottle_retail": f"{15 + i}.00"} for i, f in enumerate(files)])
    read = spark.sparkContext.accumulator(0)

    def count(value):
        read.add(1)
        return value

    sales = core.sales_rows({"offline": prepare_batch_rows(feed, OFFLINE)}).withColumn(
        "item_id", F.udf(count, "string").asNondeterministic()("item_id"))
    members = [core.seeded(spark, entity, None) for entity in ("items", "categories", "vendors")]
    new, closes = core.load_items(members[0], sales, *members[1:])
    assert sorted((str(r.state_bottle_retail), r.ta_is_active) for r in new.collect()) == [("15.00", "N"), ("16.00", "Y")]
    assert closes.count() == 0 and read.value == 2


def test_staging_does_not_deal_out_whole_rows_again_to_find_repeats(spark):
    feed = feed_rows(spark, OFFLINE, [{"feed_file": f} for f in ("offline_20220103.csv", "offline_20220110.csv")])
    new = new_staged_rows(None, feed, OFFLINE)
    assert [r.batch for r in new.collect()] == ["offline_20220103.csv"]
    assert "REPARTITION_BY_COL" not in new._jdf.queryExecution().executedPlan().toString()


def test_first_load_of_each_value_is_found_without_sorting_the_sales(spark):
    files = ["offline_20220110.csv", "offline_20220103.csv"]
    feed = feed_rows(spark, OFFLINE, [{"feed_file": f, "promo_name": n} for f, n in zip(files, ("A", "B"))])
    rows, loads = core.number_loads(core.sales_rows({"offline": prepare_batch_rows(feed, OFFLINE)}))
    assert [name for _, name in loads] == files[::-1]
    found = core._combinations(rows.select("address", *core.LOAD))
    assert [tuple(r) for r in found.collect()] == [("100 MAIN ST", dt.date(2022, 1, 3), 0)]
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_rows_whose_values_occur_once_are_staged_where_they_are_read(spark):
    feed = feed_rows(spark, OFFLINE, [{"feed_file": "offline_20220103.csv", "bottles_sold": str(i)} for i in (1, 2, 2)])
    new = new_staged_rows(None, feed, OFFLINE)
    assert sorted(r.bottles_sold for r in new.collect()) == ["1", "2"]
    assert "LeftAnti, BuildRight" in new._jdf.queryExecution().executedPlan().toString()


def test_item_values_of_one_day_are_decided_by_the_remaining_text(spark):
    name = "offline_20220103.csv"
    feed = feed_rows(spark, OFFLINE, [
        {"feed_file": name, "store_id": "2", "state_bottle_cost": "8.00"}, {"feed_file": name, "store_id": "1", "state_bottle_cost": "9.00"},
        {"feed_file": name, "store_id": "0", "state_bottle_cost": "7.00", "date": "2022-01-02"},
        {"feed_file": name, "item_id": "8"}, {"feed_file": name, "item_id": "8", "date": None, "state_bottle_cost": "1.00"}])
    rows, _ = core.number_loads(core.sales_rows({"offline": prepare_batch_rows(feed, OFFLINE)}))
    new, _ = core.load_items(*[core.seeded(spark, "items", None), rows, core.seeded(spark, "categories", None), core.seeded(spark, "vendors", None)])
    assert sorted((r.item_src_id, str(r.state_bottle_cost)) for r in new.collect()) == [("777", "9.00"), ("8", "10.00")]


def test_sales_are_not_dealt_out_to_find_the_keys_of_small_tables(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path)).store
    dates = store.write("core/dates", core.seeded(spark, "dates", None))
    feed = feed_rows(spark, OFFLINE, [{"feed_file": "offline_20220103.csv"}])
    found = core._lookup(feed.withColumn("_d", F.to_date("date")), core.seeded(spark, "dates", dates), {"_d": "date_dt"}, "date_id", "date_id")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert [r.date_id for r in found.collect()] == [-1] and "SortMergeJoin" not in plan


def test_item_versions_leave_the_remaining_text_alone_when_it_decides_nothing(spark):
    feed = feed_rows(spark, OFFLINE, [{"feed_file": "offline_20220103.csv", "store_id": i} for i in ("1", "2")])
    read = spark.sparkContext.accumulator(0)

    def count(value):
        read.add(1)
        return value

    sales = core.sales_rows({"offline": prepare_batch_rows(feed, OFFLINE)}).withColumn("address", F.udf(count, "string")("address"))
    new, _ = core.load_items(core.seeded(spark, "items", None), sales, core.seeded(spark, "categories", None), core.seeded(spark, "vendors", None))
    assert new.count() == 1 and read.value == 0


def test_entities_with_the_same_columns_read_the_sales_once(spark, tmp_path):
    feed = feed_rows(spark, OFFLINE, [{"feed_file": "offline_20220103.csv", "address": a} for a in ("100 MAIN ST", "7 ELM ST")])
    read = spark.sparkContext.accumulator(0)

    def count(value):
        read.add(1)
        return value

    rows, _ = core.number_loads(core.sales_rows({"offline": prepare_batch_rows(feed, OFFLINE)}))
    rows = rows.withColumn("address", F.udf(count, "string").asNondeterministic()("address"))
    wh, done = Warehouse(spark, str(tmp_path)), {}
    for step in ("streets", "addresses"):
        assert [r["n"] for r in wh._core_step(step, rows, done)] == [2]
    assert read.value == 2


def test_a_file_is_staged_without_dealing_out_the_staged_rows(spark):
    first, second = "offline_20220103.csv", "offline_20220110.csv"
    staged = new_staged_rows(None, feed_rows(spark, OFFLINE, [{"feed_file": first, "bottles_sold": str(i)} for i in (1, 2)]), OFFLINE).checkpoint()
    feed = feed_rows(spark, OFFLINE, [{"feed_file": second, "bottles_sold": i} for i in ("2", "3", "3", "", None)])
    limit = "spark.sql.autoBroadcastJoinThreshold"
    kept = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        new = new_staged_rows(staged, feed, OFFLINE, single_batch=True)
        assert sorted((r.bottles_sold for r in new.collect()), key=repr) == ["", "3", None]
        assert "LeftAnti, BuildRight" in new._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, kept)

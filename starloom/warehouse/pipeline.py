"""The warehouse job: stage feeds, load the core layer, load the mart.

``Warehouse`` ties the layers to a :class:`~starloom.warehouse.store.TableStore`.
Each load step reads its inputs, computes what changes with DataFrame
operations, writes its table (a new version, an append or replaced
partitions) and logs rows inserted plus updated. A failing step logs
``FAILED`` with 0 rows, stops the run and raises; the tables already
written stay, and a rerun finishes the load without adding anything twice
(every step is insert-if-missing or compare-then-write).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import UNKNOWN_DATE, month_start, parse_date
from starloom.sources.feeds import FEEDS
from starloom.warehouse import core as C
from starloom.warehouse import mart as M
from starloom.warehouse.staging import new_staged_rows, stage_feed
from starloom.warehouse.store import TableStore

# Default calendar range; it grows to cover every sale date.
CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


class StepFailed(RuntimeError):
    """A load step failed; the run stopped after logging it."""


def _in_months(months: list[dt.date | None]) -> Column:
    """Partition filter for these months; sales without a date have none, or that of the unknown day."""
    return F.coalesce("sale_month", F.lit(UNKNOWN_DATE)).isin([m or UNKNOWN_DATE for m in months])


class Warehouse:
    """Staging, core and mart tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    # -- staging -------------------------------------------------------------
    def stage(self, feeds: dict[str, DataFrame], single_batch: bool = False) -> DataFrame:
        """Stage delivered rows of each feed; log and return rows added per batch.

        ``single_batch`` promises each feed's rows come from one file.
        """
        counts = []
        for name, rows in feeds.items():
            added = stage_feed(self.store, rows, FEEDS[name], single_batch).select(
                F.lit(name).alias("feed"), "batch", "as_of", "rows")
            # One log folder per feed: the two feeds may stage concurrently.
            self.store.append(f"staging_log/{name}", added.withColumn("log_ts", F.current_timestamp()))
            counts.append(added)
        return reduce(DataFrame.unionByName, counts)

    def staged(self, name: str) -> DataFrame | None:
        return self.store.read_appended(f"staging/{name}")

    def restage(self, name: str, rows: DataFrame) -> None:
        """Replace what staged files hold by their corrected rows, before the core has loaded them."""
        files = rows.select(F.col("feed_file").alias("batch")).distinct()
        others = self.staged(name).join(files, "batch", "left_anti")
        # Written to the checkpoint first: the partitions to replace are read here.
        fixed = new_staged_rows(others, rows, FEEDS[name]).checkpoint()
        self.store.replace_partitions(f"staging/{name}", fixed, ["batch"])

    # -- core -----------------------------------------------------------------
    def _pending(self) -> dict[str, DataFrame]:
        """Staged rows of batches the core has not finished loading."""
        done = self.store.read_appended("core/batches")
        out = {}
        for name in FEEDS:
            st = self.staged(name)
            if st is None:
                continue
            if done is not None:
                st = st.join(done.filter(F.col("source") == name).select("batch"), "batch", "left_anti")
            out[name] = st
        return out

    def core_table(self, entity: str) -> DataFrame:
        return C.seeded(self.spark, entity, self.store.read(f"core/{entity}"))

    def keymap(self) -> DataFrame | None:
        return self.store.read("core/keymap")

    def core_sales(self) -> DataFrame | None:
        return self.store.read_appended("core/sales")

    def _write_dim(self, entity: str, table: DataFrame) -> DataFrame:
        cols = [f.name for f in C.SCHEMAS[entity].fields]
        return self.store.write(f"core/{entity}", table.select(*cols))

    def load_core(self, as_of: dt.date | None = None, fail_on: str | None = None,
                  rows: DataFrame | None = None) -> DataFrame:
        """Load every pending staged batch into the core layer.

        With ``as_of=None`` each delivered file is its own load batch (dated
        by its file), which matches loading the files one at a time; with a
        date, everything pending loads as one batch on that date. A file with
        an unreadable value is logged as failed and holds up only itself and
        later files; :meth:`restage` takes its corrected rows. Returns this
        run's log rows. ``fail_on`` names a step to fail on purpose.
        ``rows`` (shaped by :func:`~starloom.warehouse.core.sales_rows`)
        loads the given rows instead of the pending staged batches.
        """
        pending = self._pending() if rows is None else None
        if rows is None:
            pending = {n: df for n, df in pending.items() if not df.isEmpty()}
            if not pending:
                return self._log("core/log", self.spark.createDataFrame([], "batch string, as_of date"), {}, None)
            rows = C.sales_rows(pending, as_of)
        # Not cached: each step reads only its columns of the stored rows.
        unreadable = C.first_unreadable_batch(rows) if pending and as_of is None else None
        if unreadable:
            day, name = unreadable
            rows = rows.filter((F.col("load_as_of") < F.lit(day))
                               | ((F.col("load_as_of") == F.lit(day)) & (F.col("load_batch") < name)))
        numbered, loads = C.number_loads(rows)
        batches = self.spark.createDataFrame([(name, day) for day, name in loads], "batch string, as_of date")
        counts: dict[str, DataFrame] = {}
        t = {}
        try:
            for step in C.CORE_STEPS:
                if step == fail_on:
                    raise StepFailed(f"step {step} was asked to fail")
                if step == "sales":
                    counts[step] = self._load_sales(rows)
                    continue
                # One row per load batch of this run, named again.
                n = self._core_step(step, numbered, t)
                counts[step] = self.spark.createDataFrame([(loads[r["load_batch"]][1], r["n"]) for r in n], "load_batch string, n long")
        except Exception as err:
            failed = next(s for s in C.CORE_STEPS if s not in counts)
            self._log("core/log", batches, counts, failed)
            raise StepFailed(f"core load stopped at step {failed}: {err}") from err
        log = self._log("core/log", batches, counts, None)
        if pending:
            self.store.append("core/batches", rows.select("source", "batch").distinct())
        if unreadable:
            self._log("core/log", self.spark.createDataFrame([(name, day)], "batch string, as_of date"), {}, "sales")
            raise StepFailed(f"{name} holds a value that can't be read; the files before it are loaded")
        return log

    def _core_step(self, step: str, rows: DataFrame, t: dict) -> list[Row]:
        """Run one core step on numbered rows; return rows inserted plus updated per load batch."""
        kind = C.MEMBERS_OF.get(step)
        if kind:
            # Found once for all entities that are made from the same columns.
            if kind not in t:
                t[kind] = C.members(rows, kind).checkpoint()
            rows = t[kind]

        def insert(entity, new):
            new = new.persist(StorageLevel.MEMORY_AND_DISK)
            n = new.groupBy("load_batch").agg(F.count(F.lit(1)).alias("n")).collect()
            # A table with nothing new keeps its current version.
            if n or self.store.read(f"core/{entity}") is None:
                table = self.core_table(entity).unionByName(new.select(*[f.name for f in C.SCHEMAS[entity].fields]))
                t[entity] = self._write_dim(entity, table)
            new.unpersist()
            return n

        if step == "dates":
            return insert("dates", C.load_dates(self.core_table("dates"), rows))
        if step == "counties":
            return insert("counties", C.load_counties(self.core_table("counties"), rows))
        if step == "categories":
            return insert("categories", C.load_categories(self.core_table("categories"), rows))
        if step == "vendors":
            return insert("vendors", C.load_vendors(self.core_table("vendors"), rows))
        if step == "promotions":
            return insert("promotions", C.load_promotions(self.core_table("promotions"), rows))
        if step == "streets":
            return insert("streets", C.load_streets(self.core_table("streets"), rows))
        if step == "cities":
            return insert("cities", C.load_cities(self.core_table("cities"), rows, self.core_table("counties")))
        if step == "addresses":
            return insert("addresses", C.load_addresses(self.core_table("addresses"), rows,
                                                        self.core_table("streets"), self.core_table("cities")))
        if step == "items":
            existing = self.core_table("items")
            new, closes = C.load_items(existing, rows, self.core_table("categories"), self.core_table("vendors"))
            new, closes = new.persist(), closes.persist()
            table = C.apply_item_closes(existing, closes).unionByName(
                new.select(*[f.name for f in C.SCHEMAS["items"].fields]))
            t["items"] = self._write_dim("items", table)
            # Inserted versions count for their batch; a close counts for the batch that closed it.
            closed_in_run = new.filter(F.col("closed_by").isNotNull()).select(F.col("closed_by").alias("load_batch"))
            # One row per load batch of this run.
            n = (new.select("load_batch").unionByName(closes.select("load_batch")).unionByName(closed_in_run)
                 .groupBy("load_batch").agg(F.count(F.lit(1)).alias("n")).collect())
            new.unpersist()
            closes.unpersist()
            return n
        if step == "stores":
            km_old = self.keymap()
            km_new = C.update_keymap(km_old, rows).persist()
            km = km_new.select(*C.KEYMAP_COLUMNS)
            if km_old is not None:
                km = km_old.select(*C.KEYMAP_COLUMNS).unionByName(km)
            self.store.write("core/keymap", km)
            km_new.unpersist()
            return insert("stores", C.load_stores(self.core_table("stores"), rows, self.keymap(),
                                                  self.core_table("addresses")))
        raise ValueError(step)

    def _load_sales(self, rows: DataFrame) -> DataFrame:
        """Add the sales that the core lacks; return their number per load batch."""
        loaded, todo = self.core_sales(), rows
        per_batch = rows.select("source", "batch", month_start(parse_date(F.col("date"))).alias("sale_month")).distinct()
        if loaded is not None:
            # Only a load that was stopped left sales of the same files. Their hashes tell rows of one file apart.
            found = per_batch.select("sale_month", "batch").distinct().collect()
            known = loaded.filter(_in_months(list({r["sale_month"] for r in found})) & F.col("batch").isin(list({r["batch"] for r in found})))
            if not known.isEmpty():
                todo = rows.join(known.select("source", "batch", "row_key"), ["source", "batch", "row_key"], "left_anti")
        sales = C.load_sales(todo, self.core_table("dates"), self.keymap(), self.core_table("items"),
                             self.core_table("promotions"))
        # One append job: if a measure fails to parse, nothing is written.
        run_id = dt.datetime.now(dt.timezone.utc).isoformat()
        self.store.append("core/sales", sales.withColumn("load_id", F.lit(run_id)), partition_by=["sale_month"])
        # Tells the mart which months to rebuild; it must not name months before their sales are there.
        self.store.append("core/sale_months", per_batch)
        return (self.core_sales().filter(F.col("load_id") == run_id)
                .groupBy("load_batch").agg(F.count(F.lit(1)).alias("n")))

    def _log(self, name: str, batches: DataFrame, counts: dict[str, DataFrame], failed: str | None,
             steps: list[str] | None = None) -> DataFrame:
        """Append one log row per (batch, step) run, in run order."""
        steps = steps or C.CORE_STEPS
        ran = [s for s in steps if s in counts] + ([failed] if failed else [])
        if not ran:
            return self.spark.createDataFrame(
                [], "log_id bigint, log_ts timestamp, batch string, step string, rows_affected bigint, outcome string")
        ran_steps = F.array(*[F.struct(F.lit(i).alias("step_no"), F.lit(s).alias("step"))
                              for i, s in enumerate(steps) if s in ran])
        grid = batches.withColumn("_s", F.explode(ran_steps)).select("batch", "as_of", "_s.step_no", "_s.step")
        parts = [c.select(F.col("load_batch").alias("batch"), F.lit(s).alias("step"), F.col("n"))
                 for s, c in counts.items()]
        n = reduce(DataFrame.unionByName, parts) if parts else None
        if n is not None:
            grid = grid.join(n, ["batch", "step"], "left")
        else:
            grid = grid.withColumn("n", F.lit(None).cast("long"))
        old = self.store.read_appended(name)
        base = (old.agg(F.max("log_id")).first()[0] or 0) if old is not None else 0
        # The log has one row per (batch, step) of this run: small by construction.
        order = Window.orderBy("as_of", "batch", "step_no")
        rows = grid.select(
            (F.lit(base) + F.row_number().over(order)).cast("long").alias("log_id"),
            F.current_timestamp().alias("log_ts"), "batch", "step",
            F.when(F.col("step") == F.lit(failed), F.lit(0)).otherwise(F.coalesce("n", F.lit(0)))
            .cast("long").alias("rows_affected"),
            F.when(F.col("step") == F.lit(failed), "FAILED").otherwise("SUCCESS").alias("outcome"))
        run_id = F.lit(dt.datetime.now(dt.timezone.utc).isoformat())
        self.store.append(name, rows.withColumn("run_id", run_id))
        return self.store.read_appended(name).filter(F.col("run_id") == run_id).drop("run_id")

    # -- mart -------------------------------------------------------------------
    def mart_table(self, entity: str) -> DataFrame:
        return M.seeded(self.spark, entity, self.store.read(f"mart/{entity}"))

    def mart_fact(self) -> DataFrame | None:
        return self.store.read_appended("mart/fact")

    def load_mart(self, as_of: dt.date, calendar: tuple[dt.date, dt.date] | None = None,
                  fail_on: str | None = None) -> DataFrame:
        """Load the mart from the core layer as of ``as_of``; returns the log."""
        counts: dict[str, DataFrame] = {}
        batch = self.spark.createDataFrame([("", as_of)], "batch string, as_of date")
        try:
            for step in M.MART_STEPS:
                if step == fail_on:
                    raise StepFailed(f"step {step} was asked to fail")
                n = self._mart_step(step, as_of, calendar)
                counts[step] = self.spark.createDataFrame([("", n)], "load_batch string, n long")
        except Exception as err:
            failed = next(s for s in M.MART_STEPS if s not in counts)
            self._log("mart/log", batch, counts, failed, M.MART_STEPS)
            raise StepFailed(f"mart load stopped at step {failed}: {err}") from err
        return self._log("mart/log", batch, counts, None, M.MART_STEPS).drop("batch")

    def _write_mart_dim(self, entity: str, updated: DataFrame, inserted: DataFrame) -> int:
        updated, inserted = updated.persist(), inserted.persist()
        n = updated.filter("_chg").count() + inserted.count()
        cols = [f.name for f in M.SCHEMAS[entity].fields]
        if n or self.store.read(f"mart/{entity}") is None:
            self.store.write(f"mart/{entity}", updated.select(*cols).unionByName(inserted.select(*cols)))
        updated.unpersist()
        inserted.unpersist()
        return n

    def _mart_step(self, step: str, as_of: dt.date, calendar) -> int:
        if step == "calendar":
            start, end = calendar or self._calendar_range()
            existing = self.mart_table("calendar")
            new = M.load_calendar(existing, self.spark, start, end).persist()
            n = new.count()
            if n or self.store.read("mart/calendar") is None:
                self.store.write("mart/calendar", existing.unionByName(new))
            new.unpersist()
            return n
        if step == "vendors":
            upd, ins = M.scd1_upsert(self.mart_table("vendors"), M.vendor_source(self.core_table("vendors")),
                                     "vendor_surr_id", "vendor_src_id", ["vendor_name"], as_of, "vendors",
                                     (M.CORE_SYSTEM, "vendors"))
            return self._write_mart_dim("vendors", upd, ins)
        if step == "promotions":
            upd, ins = M.scd1_upsert(self.mart_table("promotions"),
                                     M.promotion_source(self.core_table("promotions")), "promo_surr_id",
                                     "promo_src_id", ["promo_name", "discount_pct"], as_of, "promotions",
                                     (M.CORE_SYSTEM, "promotions"))
            return self._write_mart_dim("promotions", upd, ins)
        if step == "stores":
            src = M.store_source(self.core_table("stores"), self.core_table("addresses"),
                                 self.core_table("cities"), self.core_table("counties"))
            upd, ins = M.scd1_upsert(self.mart_table("stores"), src, "store_surr_id", "store_src_id",
                                     ["store_name", "store_type", "house_number", "city_name", "zip_code",
                                      "county_name"], as_of, "stores", (M.CORE_SYSTEM, "stores"))
            return self._write_mart_dim("stores", upd, ins)
        if step == "items":
            upd, ins = M.mirror_items(self.mart_table("items"), self.core_table("items"),
                                      self.core_table("categories"), as_of)
            return self._write_mart_dim("items", upd, ins)
        if step == "fact":
            return self._load_fact(as_of)
        raise ValueError(step)

    def _load_fact(self, as_of: dt.date) -> int:
        """Add the sales of new batches to the fact; only months with new sales are read and rewritten.

        The new groups are written aside with the names of their batches
        before they replace the months, so a load that stops in between is
        finished from there and no sale is added twice.
        """
        self._finish_rewrite()
        sales, listed = self.core_sales(), self.store.read_appended("core/sale_months")
        if listed is None:
            return 0
        done = self.store.read_appended("mart/batches")
        fresh = (listed if done is None else listed.join(done, ["source", "batch"], "left_anti")).distinct().persist()
        # The touched months: at most one per calendar month of sales. File names: the first and last of each feed.
        months = [r[0] for r in fresh.select("sale_month").distinct().collect()]
        names = fresh.groupBy("source").agg(F.min("batch").alias("first"), F.max("batch").alias("last")).collect()
        if not months:
            fresh.unpersist()
            return 0
        # Each load wrote files of its own: the range of names skips those of earlier loads.
        within = reduce(lambda a, b: a | b, [(F.col("source") == r["source"]) & F.col("batch").between(r["first"], r["last"]) for r in names])
        batches = fresh.select("source", "batch").distinct()
        new = M.fact_rows(sales.filter(_in_months(months) & within).join(batches, ["source", "batch"], "left_semi"),
                          self.core_table("dates"), self.core_table("items"), self.mart_table("items"),
                          self.mart_table("vendors"), self.mart_table("stores"), self.mart_table("promotions"), as_of)
        old = self.mart_fact()
        stored = None if old is None else old.filter(_in_months(months))
        run = f"mart/rewrites/{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
        self.store.append(f"{run}/groups", M.add_to_groups(stored, new))
        self.store.append(f"{run}/batches", batches)
        fresh.unpersist()
        n_changed = self._apply_rewrite(run)
        self.store.drop(run)
        return n_changed

    def _apply_rewrite(self, run: str) -> int:
        """Replace the months that changed, then note the batches as done. Doing it twice changes nothing."""
        groups = self.store.read_appended(f"{run}/groups")
        per_month = groups.filter("changed").groupBy("sale_month").count().collect()
        if per_month:
            redo = groups.filter(F.col("sale_month").isin([r["sale_month"] for r in per_month])).drop("changed")
            self.store.replace_partitions("mart/fact", redo, ["sale_month"])
        self.store.append("mart/batches", self.store.read_appended(f"{run}/batches"))
        return sum(r["count"] for r in per_month)

    def _finish_rewrite(self) -> None:
        """Finish the rewrite that a stopped load left behind, if its groups were complete."""
        run, done = self.store.last_complete("mart/rewrites", "batches"), self.store.read_appended("mart/batches")
        if run:
            batches = self.store.read_appended(f"{run}/batches")
            if done is None or not batches.join(done, ["source", "batch"], "left_anti").isEmpty():
                self._apply_rewrite(run)

    def _calendar_range(self) -> tuple[dt.date, dt.date]:
        dates = self.core_table("dates").filter(F.col("date_id") > 0).agg(F.min("date_dt"), F.max("date_dt")).first()
        lo, hi = dates[0], dates[1]
        start = min(CALENDAR_START, lo) if lo else CALENDAR_START
        end = max(CALENDAR_END, hi) if hi else CALENDAR_END
        return start, end

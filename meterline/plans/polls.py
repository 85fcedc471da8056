"""A log of request folder polls, kept up from stored state: each inbox's last listing and the versions it has started."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.committed import CommittedTables
from meterline.plans.requests import request_file_listing, run_ledger

POLL_LOG = "inbox string, poll_no long, listed long, new_files long, changed_files long, gone_files long, started long"
LISTING = "inbox string, poll_no long, file_name string, mtime double"


def poll_log(store: CommittedTables) -> DataFrame:
    """Every poll so far: the files it listed, what had changed since the poll before, and how many versions it started."""
    return store.read("polls", POLL_LOG)


def log_polls(spark: SparkSession, listings: DataFrame, root: str) -> CommittedTables:
    """Log the polls of ``listings`` that come after those logged under ``root``.

    Polls of an inbox are numbered from 1; a number without rows saw an empty folder. A file version (name and time) starts a
    run once, at the first poll that finds it new or changed.
    """
    store = CommittedTables(spark, root)
    done = poll_log(store).groupBy("inbox").agg(F.max("poll_no").alias("done"))
    last = listings.groupBy("inbox").agg(F.max("poll_no").alias("last")).join(done, "inbox", "left") \
        .withColumn("done", F.coalesce("done", F.lit(0))).where("last > done")
    run = store.new_run()
    store.write(run, "new_polls", last)
    last = spark.read.parquet(f"{root}/new_polls/run={run}")
    if last.isEmpty():
        return store
    listed = request_file_listing(listings.join(last, "inbox").where("poll_no > done").drop("done", "last"))
    stored = store.read("listings", LISTING).join(last, "inbox").where("poll_no = done").drop("done", "last")
    before = stored.unionByName(listed).join(last, "inbox").where("poll_no < last") \
        .select("inbox", (F.col("poll_no") + 1).alias("poll_no"), "file_name", F.col("mtime").alias("old_mtime"))
    compared = listed.join(before, ["inbox", "poll_no", "file_name"], "full")
    emitted = compared.where("mtime IS NOT NULL AND NOT (mtime <=> old_mtime)")
    store.write(run, "started", run_ledger(emitted, store.read("started", LISTING)))
    started = spark.read.schema(LISTING).parquet(f"{root}/started/run={run}")
    changes = compared.groupBy("inbox", "poll_no").agg(
        F.count("mtime").alias("listed"), F.count_if(F.col("old_mtime").isNull()).alias("new_files"),
        F.count_if(F.col("mtime") != F.col("old_mtime")).alias("changed_files"), F.count_if(F.col("mtime").isNull()).alias("gone_files"))
    polls = last.select("inbox", F.explode(F.sequence(F.col("done") + 1, F.col("last"))).alias("poll_no"))
    found = polls.join(changes, ["inbox", "poll_no"], "left") \
        .join(started.groupBy("inbox", "poll_no").agg(F.count("*").alias("started")), ["inbox", "poll_no"], "left").fillna(0)
    store.write(run, "polls", found)
    store.write(run, "listings", listed.join(last, "inbox").where("poll_no = last").select("inbox", "poll_no", "file_name", "mtime"))
    store.commit(run, last)
    return store


REQUEST_POLL_LOG_SQL = """
with l as (select distinct inbox, poll_no, file_name, mtime from request_listings where is_file and file_name like '%.json'),
p as (select inbox, unnest(generate_series(1, max(poll_no)))::bigint as poll_no from request_listings group by inbox),
c as (select l.*, b.mtime as old from l left join l b on b.inbox = l.inbox and b.poll_no = l.poll_no - 1 and b.file_name = l.file_name),
s as (select inbox, min(poll_no) as poll_no, file_name, mtime from c where old is distinct from mtime group by inbox, file_name, mtime),
g as (select b.inbox, b.poll_no + 1 as poll_no, count(*) as gone from l b
      where not exists (select 1 from l where l.inbox = b.inbox and l.poll_no = b.poll_no + 1 and l.file_name = b.file_name) group by 1, 2)
select p.inbox, p.poll_no, count(c.mtime)::bigint as listed, count(*) filter (where c.mtime is not null and c.old is null)::bigint as new_files,
       count(*) filter (where c.old <> c.mtime)::bigint as changed_files, coalesce(any_value(g.gone), 0)::bigint as gone_files,
       (select count(*) from s where s.inbox = p.inbox and s.poll_no = p.poll_no)::bigint as started
from p left join c using (inbox, poll_no) left join g using (inbox, poll_no) group by 1, 2
"""

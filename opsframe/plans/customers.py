"""Jobs over the keyed customer table and its request log.

The stored table is versioned: each applied batch of requests is published
together with the id high-water mark and the last applied ``seq``, so ids are
never reused even after the row holding the highest id was deleted. As a
:class:`~opsframe.sources.parts.PartedTable` it writes only the parts that hold
changed rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from opsframe.operators import customers as C
from opsframe.session import job_output_dir
from opsframe.sources.files import write_parquet
from opsframe.sources.parts import PartedTable
from opsframe.sources.snapshots import SnapshotTable
from opsframe.sources.tables import read_table

# Up to so many ids are sent to every task that reads the stored rows.
SENT_IDS = 1_000_000


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customers")


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_requests")


def customer_list(spark: SparkSession, root: str) -> DataFrame:
    """All customers with id, name, countries and segment exactly as stored."""
    return _customers(spark, root).select(*C.TABLE_COLUMNS)


def create_table(table: SnapshotTable, rows: DataFrame) -> bool:
    """Load ``rows`` as the first snapshot unless the table exists; True if created."""
    if table.exists():
        return False
    snapshot = rows.select(*C.TABLE_COLUMNS)
    hwm = C.high_water_mark(snapshot)
    table.commit(snapshot, meta={"high_water_mark": hwm, "last_seq": None, "rows": snapshot.count()}, sort_by=["id"])
    return True


def customer_table_create(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Create the keyed table from the snapshot if absent; return its rows."""
    table = SnapshotTable(spark, out or job_output_dir(spark, "customer_table"))
    create_table(table, _customers(spark, root))
    return table.read()


def customer_request_validate(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct request with its rule violations."""
    checked = C.validate_requests(C.distinct_requests(_requests(spark, root)))
    return checked.select("seq", "method", "valid", "errors")


def invalid_requests(requests: DataFrame) -> DataFrame:
    checked = C.validate_requests(C.distinct_requests(requests))
    return checked.where(~F.col("valid")).drop("valid")


def customer_request_quarantine(spark: SparkSession, root: str,
                                out: str | None = None) -> DataFrame:
    """Write invalid requests apart, with their reasons; return them."""
    out = out or job_output_dir(spark, "customer_request_quarantine")
    write_parquet(invalid_requests(_requests(spark, root)), out)
    return spark.read.parquet(out)


def customer_insert_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows created by valid POSTs, numbered after the snapshot's highest id."""
    customers = _customers(spark, root)
    valid = C.valid_requests(_requests(spark, root))
    return C.inserted_rows(valid, C.high_water_mark(customers))


def customer_update_rows(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot with each row's latest valid PUT applied."""
    return C.update_rows(_customers(spark, root), _requests(spark, root))


def customer_delete_rows(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot without rows named by valid DELETEs."""
    return C.delete_rows(_customers(spark, root), _requests(spark, root))


def customer_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Customers named by PUT and DELETE requests, with the keys not found."""
    keys = _requests(spark, root).where(F.col("method").isin("PUT", "DELETE"))
    return C.lookup(_customers(spark, root), keys)


def apply_request_batch(table: SnapshotTable, requests: DataFrame,
                        quarantine_path: str | None = None, batch_id: int | str | None = None) -> int:
    """Apply one batch of requests to the stored table and publish the result.

    Requests at or below the table's last applied ``seq`` were applied before
    (or arrived too late to be applied in order) and are skipped, so replaying
    a batch changes nothing; they are kept in ``<quarantine_path>_skipped``.
    Invalid requests are written to ``quarantine_path``, by default a folder
    beside the table's snapshots. Both are read with :func:`requests_apart`.
    Returns the committed version, whose metadata counts what the batch changed.
    """
    meta = table.meta()
    last_seq = meta.get("last_seq")
    quarantine_path = quarantine_path or f"{table.path}/_quarantine"
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    if last_seq is not None:
        # Repeats of applied requests, or requests arriving after later
        # ones were applied: kept for inspection, never applied.
        skipped = (requests.where(F.col("seq") <= F.lit(last_seq))
                   .withColumn("errors", F.array(F.lit("seq_already_applied"))))
        write_parquet(skipped, f"{quarantine_path}_skipped/attempt={attempt}")
        requests = requests.where(F.col("seq") > F.lit(last_seq))
    # Validated once and checkpointed to the shared folder: the quarantine,
    # the id numbering and the replay all read it.
    checked = C.checked_requests(requests).checkpoint()
    write_parquet(checked.where(~F.col("valid")).drop("valid"), f"{quarantine_path}/attempt={attempt}")
    hwm = meta.get("high_water_mark") or 0
    stats = checked.agg(F.count_if((F.col("method") == "POST") & F.col("valid")).alias("posts"),
                        F.count_if(~F.col("valid")).alias("rejected"), F.max("seq").alias("max_seq"),
                        F.count_if("valid").alias("valid")).first()
    new_hwm = hwm + stats["posts"]
    valid = C.valid_requests(requests, checked)
    named = valid.where(F.col("method").isin("PUT", "DELETE")).select("id")
    rows, scope = table.around(named.union(table.spark.range(hwm + 1, new_hwm + 1)))
    # Rows that no request names are copied as they are; only the others are settled.
    ids = named.distinct()
    if stats["valid"] <= SENT_IDS:
        ids = F.broadcast(ids)
    # Counted while the rows are written.
    changes = Observation()
    settled = C.settle(rows.join(ids, "id", "left_semi"), valid, C.inserted_rows(valid, hwm))
    change = C.change_of(settled)
    settled = settled.observe(changes, *[
        F.count_if(F.coalesce(change == kind, F.lit(False))).alias(kind) for kind in ("inserted", "updated", "deleted")])

    def new_meta() -> dict:
        # Without valid requests there is nothing to settle, and Spark leaves the counting out.
        counts = changes.get if stats["valid"] else {"inserted": 0, "updated": 0, "deleted": 0}
        seqs = [x for x in (last_seq, stats["max_seq"]) if x is not None]
        found = {"high_water_mark": new_hwm, "last_seq": max(seqs) if seqs else None, "attempt": attempt,
                 "rejected": stats["rejected"], **counts}
        if "rows" in meta:
            found["rows"] = meta["rows"] + counts["inserted"] - counts["deleted"]
        return found if batch_id is None else found | {"last_batch_id": batch_id}

    after = C.surviving(settled).unionByName(rows.join(ids, "id", "left_anti").select(*C.TABLE_COLUMNS))
    return table.commit(after, meta=new_meta, sort_by=["id"], **scope)


def merge_request_batch(table: PartedTable, requests: DataFrame, quarantine_path: str, batch_id: int) -> int:
    """Apply a batch whose updates and deletes may belong before requests that were applied earlier.

    The table must come from :func:`~opsframe.operators.customers.born_before_requests`.
    Inserts arrive in order; those up to the last applied one are repeats and
    are passed over, and repeated updates and deletes change nothing. Invalid
    requests are written apart, for :func:`requests_apart`.
    """
    meta, attempt = table.meta(), f"attempt-{uuid.uuid4().hex[:12]}"
    is_post = F.col("method").eqNullSafe("POST")
    if meta.get("last_post_seq") is not None:
        requests = requests.where(~is_post | (F.col("seq") > meta["last_post_seq"]))
    checked = C.checked_requests(requests).checkpoint()
    write_parquet(checked.where(~F.col("valid")).drop("valid"), f"{quarantine_path}/attempt={attempt}")
    posts = checked.where(is_post).agg(F.count_if("valid").alias("valid"), F.max("seq").alias("last")).first()
    hwm, valid = meta["high_water_mark"], C.valid_requests(requests, checked)
    new_hwm = hwm + posts["valid"]
    named = valid.where(F.col("method").isin("PUT", "DELETE")).select("id")
    rows, scope = table.around(named.union(table.spark.range(hwm + 1, new_hwm + 1)))
    return table.commit(C.merge_requests(rows, valid, C.inserted_rows(valid, hwm)), sort_by=["id"], meta={
        "high_water_mark": new_hwm, "last_post_seq": posts["last"] or meta.get("last_post_seq"),
        "last_batch_id": batch_id, "attempt": attempt}, **scope)


def requests_apart(table: SnapshotTable, path: str) -> DataFrame:
    """Requests that published batches set apart under ``path``.

    A batch that failed before it was published is applied again, so what its failed attempt wrote does not count.
    """
    published = table.history().select(F.get_json_object("meta", "$.attempt").alias("attempt"))
    return table.spark.read.parquet(path).join(published, "attempt", "left_semi").drop("attempt")


def customer_apply_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the whole request log to the snapshot as if run one at a time."""
    out = out or job_output_dir(spark, "customer_apply_requests")
    table = SnapshotTable(spark, f"{out}/table")
    create_table(table, _customers(spark, root))
    apply_request_batch(table, _requests(spark, root), quarantine_path=f"{out}/quarantine")
    return table.read()


def customer_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Ids inserted, updated or deleted by applying all requests."""
    customers = _customers(spark, root)
    checked = C.checked_requests(_requests(spark, root)).checkpoint()
    return C.table_diff(customers, None, C.high_water_mark(customers), checked)


def customer_segment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customers per (country of residence, segment) exactly as stored."""
    return (_customers(spark, root).groupBy("country_of_residence", "segment")
            .agg(F.count(F.lit(1)).alias("customers")))


def late_request_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per day of arrival, how many came over an hour late or undated."""
    r = C.distinct_requests(_requests(spark, root), "requested_at", "received_at")
    late = F.col("received_at") > F.col("requested_at") + F.expr("INTERVAL 3600 SECONDS")
    return (r.groupBy(F.to_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
                 F.count_if(F.col("requested_at").isNull()).alias("unknown")))


def hot_customer_ids_topk(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` ids most targeted by PUT and DELETE requests, smaller id first on ties."""
    r = C.distinct_requests(_requests(spark, root), "method", "id")
    counts = (r.where(F.col("method").isin("PUT", "DELETE") & F.col("id").isNotNull())
              .groupBy("id").agg(F.count(F.lit(1)).alias("requests")))
    top = counts.orderBy(F.col("requests").desc(), F.col("id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("id")))
    return top.select(rank.cast("int").alias("rank"), "id", "requests")


def customer_names_distinct_approx(spark: SparkSession, root: str,
                                   rsd: float = 0.01) -> DataFrame:
    """Approximate distinct names per country of residence (HyperLogLog++)."""
    return (_customers(spark, root).groupBy("country_of_residence")
            .agg(F.approx_count_distinct("name", rsd).cast("double").alias("names_estimate")))


def customer_country_variants(spark: SparkSession, root: str) -> DataFrame:
    """Countries stored under more than one spelling (case, blanks, tabs)."""
    return C.country_variants(_customers(spark, root))


def customer_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every customer, so the table can be read as it stood after any request."""
    customers = _customers(spark, root)
    valid = C.valid_requests(_requests(spark, root)).checkpoint()
    return C.versions(customers, valid, C.high_water_mark(customers))


def customer_daily_batches(spark: SparkSession, root: str, out: str | None = None,
                           part_ids: int = 1_000_000) -> DataFrame:
    """Apply one batch of requests per day of arrival to the stored table; what each batch changed.

    Days up to the last published one are passed over, so a job that stopped goes
    on where it was when it runs again with the same ``out``.
    """
    out = out or job_output_dir(spark, "customer_daily_batches")
    table = PartedTable(spark, f"{out}/table", width=part_ids)
    create_table(table, _customers(spark, root))
    requests = _requests(spark, root)
    days = requests.select(F.to_date("received_at").alias("day")).distinct().orderBy("day").collect()
    done = table.meta().get("last_batch_id") or ""
    for (day,) in days:
        if day.isoformat() > done:
            # A range of times reaches the file's statistics; a day computed from them would not.
            start, end = (F.lit(d.isoformat()).cast("timestamp_ntz") for d in (day, day + dt.timedelta(days=1)))
            apply_request_batch(table, requests.where((F.col("received_at") >= start) & (F.col("received_at") < end)),
                                batch_id=day.isoformat())
    meta = F.from_json("meta", "last_batch_id date, inserted long, updated long, deleted long, rejected long, rows long")
    return table.history().select(meta.alias("m")).where("m.last_batch_id is not null").select(
        F.col("m.last_batch_id").alias("day"), "m.inserted", "m.updated", "m.deleted", "m.rejected",
        F.col("m.rows").alias("customers"))

"""The keyed customer table and the log of write requests against it.

A request is one row of ``customer_requests``: POST inserts a customer under
a new id (the body id is ignored), PUT replaces the four fields of an existing
row, DELETE removes a row. Requests are numbered by ``seq`` in the order they
were processed; rows with the same ``seq`` are repeated deliveries of one
request.

Applying the whole log needs no loop over requests: ids are never reused, so
a row's fate is decided by its insert, its latest update and its latest
delete alone. Each id is settled by one aggregation, which Spark combines
partially before the shuffle, so ids hit by many requests do not skew it.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIELDS = ["name", "country_of_birth", "country_of_residence", "segment"]
TABLE_COLUMNS = ["id", *FIELDS]
# Column limits of the stored table: name VARCHAR(100), the others VARCHAR(50).
MAX_LENGTH = {"name": 100, "country_of_birth": 50, "country_of_residence": 50, "segment": 50}
METHODS = ["POST", "PUT", "DELETE"]

_BEFORE_ANY_REQUEST = -(2 ** 63)


def distinct_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """One row per request; repeated deliveries are full copies with the same ``seq``.

    With ``columns`` only these and ``seq`` are read and shuffled.
    """
    return (requests.select("seq", *columns) if columns else requests).distinct()


def request_errors(method: Column | None = None) -> Column:
    """Codes of every rule a request breaks, in rule order; empty when valid."""
    from opsframe.operators.validation import rule_errors

    method = F.col("method") if method is None else method
    route = [F.when(~method.isin(*METHODS) | method.isNull(), F.lit("bad_method")),
             F.when(method.isin("PUT", "DELETE") & F.col("id").isNull(), F.lit("missing_id"))]
    body = rule_errors(required=FIELDS, max_length=MAX_LENGTH, when=method.isin("POST", "PUT"))
    return F.concat(F.array_compact(F.array(*route)), body)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Requests with an ``errors`` array and a ``valid`` flag."""
    return (requests.withColumn("errors", request_errors())
            .withColumn("valid", F.size("errors") == 0))


def checked_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests with ``errors`` and ``valid``."""
    return validate_requests(distinct_requests(requests))


def valid_requests(requests: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Distinct valid requests; ``checked`` reuses an already validated frame."""
    checked = checked if checked is not None else checked_requests(requests)
    return checked.where("valid").drop("errors", "valid")


def number_in_order(df: DataFrame, order_col: str, start: Column | int,
                    bucket_width: int = 1_000_000) -> DataFrame:
    """Add ``n``: 1, 2, 3, ... in ascending ``order_col`` (unique, non-null ints).

    A global ``row_number`` would sort everything in one task. Instead rows
    fall into buckets of ``bucket_width`` consecutive ``order_col`` values, so
    no bucket holds more than ``bucket_width`` rows; a small table of bucket
    counts gives each bucket its offset.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_rows").over(running), F.lit(0))
                            .alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(order_col)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (bucketed.withColumn("_rn", F.row_number().over(within))
            .join(offsets, "_bucket")
            .withColumn("n", start_col + F.col("_offset") + F.col("_rn"))
            .drop("_bucket", "_rn", "_offset"))


def inserted_rows(valid: DataFrame, high_water_mark: int) -> DataFrame:
    """Valid POSTs numbered after ``high_water_mark`` in ``seq`` order."""
    posts = valid.where(F.col("method") == "POST").select("seq", *FIELDS)
    return (number_in_order(posts, "seq", high_water_mark)
            .select(F.col("n").cast("bigint").alias("id"), "seq", *FIELDS))


def _events(table: DataFrame, valid: DataFrame, inserts: DataFrame) -> DataFrame:
    kind_cols = ["id", "seq", "kind", *FIELDS]
    base = table.select("id", F.lit(_BEFORE_ANY_REQUEST).alias("seq"), F.lit("base").alias("kind"),
                        *FIELDS)
    ins = inserts.select("id", "seq", F.lit("insert").alias("kind"), *FIELDS)
    changes = (valid.where(F.col("method").isin("PUT", "DELETE"))
               .select("id", "seq", F.when(F.col("method") == "PUT", "update")
                       .otherwise("delete").alias("kind"), *FIELDS))
    return base.select(kind_cols).unionByName(ins).unionByName(changes.select(kind_cols))


def settle(table: DataFrame, valid: DataFrame, inserts: DataFrame) -> DataFrame:
    """Per id: whether it was in ``table``, whether it survives, and its final fields.

    Equals replaying the valid requests one at a time in ``seq`` order: an
    update or delete before a row's insert finds nothing, a delete after it
    removes the row for good, and otherwise the last later update wins.
    """
    ev = _events(table, valid, inserts)
    fields = F.struct(*FIELDS)
    is_insert = F.col("kind").isin("base", "insert")
    agg = ev.groupBy("id").agg(
        F.bool_or(F.col("kind") == "base").alias("in_base"),
        F.max(F.when(is_insert, F.col("seq"))).alias("ins_seq"),
        F.max_by(fields, F.when(is_insert, F.col("seq"))).alias("ins"),
        F.max(F.when(F.col("kind") == "update", F.col("seq"))).alias("put_seq"),
        F.max_by(fields, F.when(F.col("kind") == "update", F.col("seq"))).alias("put"),
        F.max(F.when(F.col("kind") == "delete", F.col("seq"))).alias("del_seq"),
    )
    survives = F.col("ins_seq").isNotNull() & (
        F.col("del_seq").isNull() | (F.col("del_seq") < F.col("ins_seq")))
    final = F.when(F.col("put_seq") > F.col("ins_seq"), F.col("put")).otherwise(F.col("ins"))
    return agg.select("id", "in_base", survives.alias("survives"), F.col("ins").alias("before"),
                      final.alias("after"))


def apply_requests(table: DataFrame, requests: DataFrame, high_water_mark: int,
                   checked: DataFrame | None = None) -> DataFrame:
    """The table after all valid requests, one row per surviving id.

    The request frame is used in several branches; pass ``checked`` (for
    example a checkpoint of :func:`checked_requests`) to compute it once.
    """
    valid = valid_requests(requests, checked)
    return surviving(settle(table, valid, inserted_rows(valid, high_water_mark)))


def born_before_requests(table: DataFrame) -> DataFrame:
    """Rows with the two numbers that :func:`merge_requests` keeps, for a table no request has changed yet."""
    never = F.lit(_BEFORE_ANY_REQUEST)
    return table.select(*TABLE_COLUMNS, never.alias("born_seq"), never.alias("set_seq"))


def merge_requests(rows: DataFrame, valid: DataFrame, inserts: DataFrame) -> DataFrame:
    """Stored rows after updates and deletes that may arrive long after later ones.

    Each row keeps ``born_seq``, the request that made it, and ``set_seq``, the
    one that last set its fields. An update counts if it is later than both, a
    delete if it is later than the first. Ids are never used again, so a deleted
    row needs no trace. Inserts must arrive in order, as they number the rows.
    """
    state, none = F.struct(*FIELDS).alias("state"), F.lit(None).cast("bigint")
    is_put = F.col("method") == "PUT"
    events = (rows.select("id", "born_seq", "set_seq", none.alias("del_seq"), state)
              .unionByName(inserts.select("id", F.col("seq").alias("born_seq"), F.col("seq").alias("set_seq"),
                                          none.alias("del_seq"), state))
              .unionByName(valid.where(F.col("method").isin("PUT", "DELETE")).select(
                  "id", none.alias("born_seq"), F.when(is_put, F.col("seq")).alias("set_seq"),
                  F.when(~is_put, F.col("seq")).alias("del_seq"), state)))
    merged = events.groupBy("id").agg(
        F.max("born_seq").alias("born_seq"), F.max_by("state", "set_seq").alias("state"),
        F.max("del_seq").alias("del_seq"), F.max("set_seq").alias("set_seq"))
    standing = merged.where("born_seq is not null and (del_seq is null or del_seq < born_seq)")
    return standing.select("id", "state.*", "born_seq", "set_seq")


def surviving(settled: DataFrame) -> DataFrame:
    """The rows that are left, with their final fields."""
    return settled.where("survives").select("id", *[F.col(f"after.{c}").alias(c) for c in FIELDS])


def change_of(settled: DataFrame) -> Column:
    """'inserted', 'updated', 'deleted' or null for each id (null equals null)."""
    changed = ~F.col("before").eqNullSafe(F.col("after"))
    return (F.when(F.col("in_base") & ~F.col("survives"), "deleted")
            .when(~F.col("in_base") & F.col("survives"), "inserted")
            .when(F.col("in_base") & F.col("survives") & changed, "updated"))


def table_diff(table: DataFrame, requests: DataFrame, high_water_mark: int,
               checked: DataFrame | None = None) -> DataFrame:
    """Ids inserted, updated or deleted by the requests (null equals null)."""
    valid = valid_requests(requests, checked)
    s = settle(table, valid, inserts=inserted_rows(valid, high_water_mark))
    return s.select("id", change_of(s).alias("change")).where(F.col("change").isNotNull())


def update_rows(table: DataFrame, requests: DataFrame) -> DataFrame:
    """Each row with the fields of its latest valid PUT; other rows unchanged."""
    puts = (valid_requests(requests).where(F.col("method") == "PUT")
            .select("id", "seq", *FIELDS))
    base = table.select("id", F.lit(_BEFORE_ANY_REQUEST).alias("seq"), *FIELDS)
    latest = (base.unionByName(puts).groupBy("id")
              .agg(F.min("seq").alias("first_seq"),
                   F.max_by(F.struct(*FIELDS), "seq").alias("row")))
    return (latest.where(F.col("first_seq") == _BEFORE_ANY_REQUEST)
            .select("id", *[F.col(f"row.{c}").alias(c) for c in FIELDS]))


def delete_rows(table: DataFrame, requests: DataFrame) -> DataFrame:
    """The table without the rows named by valid DELETEs."""
    deleted = (valid_requests(requests).where(F.col("method") == "DELETE")
               .select("id").distinct())
    return table.select(*TABLE_COLUMNS).join(deleted, "id", "left_anti")


def lookup(table: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per distinct key with ``found`` and the stored fields."""
    k = keys.select("id").where(F.col("id").isNotNull()).distinct()
    t = table.select(*TABLE_COLUMNS).withColumn("found", F.lit(True))
    return (k.join(t, "id", "left")
            .select("id", F.coalesce("found", F.lit(False)).alias("found"), *FIELDS))


def high_water_mark(table: DataFrame) -> int:
    return table.agg(F.max("id")).first()[0] or 0


def country_variants(table: DataFrame) -> DataFrame:
    """Spellings under which each country is stored, across both country columns.

    Countries compare after trimming blanks and tabs and ignoring case; each
    key lists its distinct stored spellings (sorted, binary order) with the
    number of values. Only keys stored in more than one way are reported.
    """
    values = (table.select(F.col("country_of_birth").alias("value"))
              .unionByName(table.select(F.col("country_of_residence").alias("value")))
              .where(F.col("value").isNotNull()))
    keyed = values.withColumn("country_key",
                              F.upper(F.regexp_replace("value", r"^[ \t]+|[ \t]+$", "")))
    per_spelling = keyed.groupBy("country_key", "value").agg(F.count(F.lit(1)).alias("n"))
    out = (per_spelling.groupBy("country_key")
           .agg(F.array_sort(F.collect_list("value")).alias("spellings"),
                F.sum("n").alias("values")))
    return out.where(F.size("spellings") > 1).select(
        "country_key", "spellings", F.col("values").cast("bigint").alias("values"))


def _standing_changes(table: DataFrame, valid: DataFrame, inserts: DataFrame) -> DataFrame:
    """Every state a row was put into while it existed, with ``del_seq``, the request that removed the row.

    One side of each join holds one row per id, so an id hit by very many requests can be split.
    """
    born = (table.select("id", F.lit(_BEFORE_ANY_REQUEST).alias("seq"), F.struct(*FIELDS).alias("state"))
            .unionByName(inserts.select("id", "seq", F.struct(*FIELDS).alias("state"))))
    later = (valid.where(F.col("method").isin("PUT", "DELETE"))
             .select("id", "seq", "method", F.struct(*FIELDS).alias("state"))
             .join(born.select("id", F.col("seq").alias("born_seq")), "id")
             .where(F.col("seq") > F.col("born_seq")))
    removed = later.where(F.col("method") == "DELETE").groupBy("id").agg(F.min("seq").alias("del_seq"))
    states = born.unionByName(later.where(F.col("method") == "PUT").select("id", "seq", "state"))
    return (states.join(removed, "id", "left")
            .where(F.col("del_seq").isNull() | (F.col("seq") < F.col("del_seq"))))


def versions(table: DataFrame, valid: DataFrame, high_water_mark: int, block: int = 1_000_000) -> DataFrame:
    """Every version of every row: its fields, the request that made it and the one that ended it.

    An update that changes nothing makes no version. The history of an id is cut into blocks of ``block``
    consecutive ``seq`` values; blocks pass on their last state, first request and number of versions, so no task
    sorts more than one block of an id.
    """
    states = (_standing_changes(table, valid, inserted_rows(valid, high_water_mark))
              .withColumn("_block", F.floor(F.col("seq") / F.lit(block))))
    blocks = Window.partitionBy("id").orderBy("_block")
    within = Window.partitionBy("id", "_block").orderBy("seq")

    last = states.groupBy("id", "_block").agg(F.max_by("state", "seq").alias("_last"))
    carried = last.select("id", "_block", F.lag("_last").over(blocks).alias("_carried"))
    before = F.coalesce(F.lag("state").over(within), F.col("_carried"))
    changed = (states.join(carried, ["id", "_block"]).withColumn("_before", before)
               .where(~F.col("state").eqNullSafe(F.col("_before"))).drop("_before", "_carried"))

    sizes = changed.groupBy("id", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("seq").alias("_first"))
    earlier = blocks.rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("id", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
                           F.lead("_first").over(blocks).alias("_next"))
    made_by = F.when(F.col("seq") != _BEFORE_ANY_REQUEST, F.col("seq"))
    return changed.join(offsets, ["id", "_block"]).select(
        "id", (F.row_number().over(within) + F.col("_offset")).cast("bigint").alias("version"), "state.*",
        made_by.alias("from_seq"),
        F.coalesce(F.lead("seq").over(within), F.col("_next"), F.col("del_seq")).alias("to_seq"))

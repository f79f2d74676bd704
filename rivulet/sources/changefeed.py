"""Database change feeds: validation, typed row images, schema inference and
bounded scans.

A change row is ``seq bigint, table_name, op, row_key bigint, commit_ts,
payload`` where ``payload`` is the JSON row image (a delete carries the key
only). ``seq`` orders changes globally; rows equal in ``seq`` are redeliveries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.changes import apply_cdc

# Tables the feed carries and the payload field holding each one's key.
KEY_FIELDS = {"users": "user_id", "products": "product_id", "sales": "sale_id"}
OPS = ("insert", "update", "delete")

# Typed columns of each table's row image, in output order.
SCHEMAS: Mapping[str, list[tuple[str, str]]] = {
    "users": [("user_id", "bigint"), ("username", "string"), ("email", "string"),
              ("registration_date", "date"), ("last_login", "timestamp"), ("address", "string")],
    "products": [("product_id", "bigint"), ("product_name", "string"), ("brand", "string"),
                 ("category", "string"), ("price", "decimal(18,4)"), ("stock_quantity", "int")],
    "sales": [("sale_id", "bigint"), ("user_id", "bigint"), ("product_id", "bigint"), ("sale_date", "date"),
              ("quantity", "int"), ("total_price", "decimal(18,4)"), ("sale_timestamp", "timestamp")],
}

FEED_COLUMNS = ["seq", "table_name", "op", "row_key", "commit_ts", "payload"]


def _payload() -> Column:
    return F.col("__v")


def parsed(feed: DataFrame) -> DataFrame:
    """The feed with its payload parsed once into a variant column ``__v``."""
    if "__v" in feed.columns:
        return feed
    return feed.withColumn("__v", F.try_parse_json(F.col("payload")))


def _field_text(v: Column, field: str) -> Column:
    return F.try_variant_get(v, f"$.{field}", "string")


def _key_matches() -> Column:
    v = _payload()
    key = F.lit(None).cast("string")
    for table, field in KEY_FIELDS.items():
        key = F.when(F.col("table_name") == table, _field_text(v, field)).otherwise(key)
    return key.try_cast("bigint") == F.col("row_key")


def reject_reason() -> Column:
    """Why a change row cannot be applied, or NULL when it is valid.

    Checked in order: ``bad_json`` (payload missing, truncated or not a JSON
    object), ``unknown_table``, ``unknown_op``, ``key_mismatch`` (key field
    missing or different from ``row_key``).
    """
    is_object = F.coalesce(F.schema_of_variant(_payload()).startswith("OBJECT"), F.lit(False))
    return (F.when(~is_object, "bad_json")
             .when(~F.coalesce(F.col("table_name").isin(*KEY_FIELDS), F.lit(False)), "unknown_table")
             .when(~F.coalesce(F.col("op").isin(*OPS), F.lit(False)), "unknown_op")
             .when(~F.coalesce(_key_matches(), F.lit(False)), "key_mismatch"))


def with_reason(feed: DataFrame) -> DataFrame:
    """Feed rows with the first failing check as ``reason``, or NULL."""
    return parsed(feed).withColumn("reason", reject_reason()).select(*FEED_COLUMNS, "reason")


def rejects(feed: DataFrame) -> DataFrame:
    """Feed rows that cannot be applied, with the first failing check as ``reason``."""
    return with_reason(feed).where(F.col("reason").isNotNull())


def valid_changes(feed: DataFrame, table: str | None = None) -> DataFrame:
    """Valid change rows, optionally of one table."""
    src = parsed(feed)
    src = src if table is None else src.where(F.col("table_name") == table)
    return src.where(reject_reason().isNull())


def _utc_time(text: Column) -> Column:
    """An instant from ISO text; a time or date without a zone is in UTC, not in the session's zone."""
    return F.coalesce(*(F.concat(text, F.lit(zone)).try_cast("timestamp") for zone in ("Z", "T00:00:00Z", "")))


def typed_image(table: str) -> list[Column]:
    """Typed columns of ``table`` read from the payload.

    Missing fields are NULL; numbers given as text are read as numbers; dates
    are ``YYYY-MM-DD``; times are ISO text read as UTC; unparseable values
    become NULL; extra fields are ignored.
    """
    v = _payload()
    cols = []
    for name, typ in SCHEMAS[table]:
        if name == KEY_FIELDS[table]:
            cols.append(F.col("row_key").alias(name))
        else:
            text = _field_text(v, name)
            value = _utc_time(text) if typ == "timestamp" else text.try_cast(typ)
            cols.append(value.alias(name))
    return cols


def current_state(feed: DataFrame, table: str) -> DataFrame:
    """Rows of ``table`` after applying every valid change in ``seq`` order."""
    changes = valid_changes(feed, table).select("row_key", "seq", "op", *typed_image(table))
    key = KEY_FIELDS[table]
    state = apply_cdc(changes.drop(key), ["row_key"], "seq", "op")
    names = [n for n, _ in SCHEMAS[table]]
    return state.withColumnRenamed("row_key", key).select(*names)


def row_history(feed: DataFrame, table: str) -> DataFrame:
    """Append-only history of inserted and updated row images, one per ``seq``."""
    changes = valid_changes(feed, table).where(F.col("op").isin("insert", "update"))
    changes = changes.dropDuplicates(["seq"])
    return changes.select("seq", "op", "commit_ts", *typed_image(table))


def scan(feed: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Bounded read of the feed: ``start <= commit_ts < end``.

    A Parquet feed prunes row groups on these bounds; a Kafka topic takes them
    as ``startingTimestamp``/``endingTimestamp`` options instead.
    """
    return feed.where((F.col("commit_ts") >= F.lit(start)) & (F.col("commit_ts") < F.lit(end)))


_ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$"


def infer_fields(feed: DataFrame) -> DataFrame:
    """Infer a name and SQL type for every top-level payload field, per table.

    Kinds: BOOLEAN; INT or BIGINT for integers by range; DECIMAL for numbers
    with a fraction or exponent; TIMESTAMP for ISO date-time text; VARCHAR for
    other text, arrays and objects. INT with BIGINT widens to BIGINT, integers
    with DECIMAL to DECIMAL; any other mix, or only NULLs, is VARCHAR. ``seen``
    counts payloads holding the field. Runs as one explode and one aggregate.
    """
    v = _payload()
    objects = (parsed(feed).where(F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)))
               .withColumn("__raw", F.from_json(F.col("payload"), "map<string,string>")))
    fields = objects.select("table_name", "__raw", F.explode(F.try_variant_get(v, "$", "map<string,variant>"))
                            .alias("field_name", "value"))
    s = F.schema_of_variant("value")
    # The number's text as written: the variant form normalises 1.0 to 1.
    text = F.element_at(F.col("__raw"), F.col("field_name"))
    number = s.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | s.startswith("DECIMAL")
    as_long = text.try_cast("bigint")
    kind = (F.when(F.is_variant_null("value"), F.lit(None))
             .when(s == "BOOLEAN", "BOOLEAN")
             .when(number & text.rlike("[.eE]"), "DECIMAL")
             .when(number, F.when(as_long.between(-(2 ** 31), 2 ** 31 - 1), "INT").otherwise("BIGINT"))
             .when(s == "STRING", F.when(F.try_variant_get("value", "$", "string").rlike(_ISO_TIME), "TIMESTAMP")
                   .otherwise("VARCHAR"))
             .otherwise("VARCHAR"))
    g = fields.groupBy("table_name", "field_name").agg(
        F.count(F.lit(1)).alias("seen"), F.collect_set(kind).alias("__kinds"))
    k = F.col("__kinds")
    numeric_only = F.forall(k, lambda x: x.isin("INT", "BIGINT", "DECIMAL"))
    field_type = (F.when(F.size(k) == 0, "VARCHAR")
                   .when(F.size(k) == 1, k[0])
                   .when(numeric_only & F.array_contains(k, "DECIMAL"), "DECIMAL")
                   .when(numeric_only, "BIGINT")
                   .otherwise("VARCHAR"))
    return g.select("table_name", "field_name", field_type.alias("field_type"), "seen")


def split_cdc(feed: DataFrame, tables: tuple[str, ...] = tuple(KEY_FIELDS)) -> dict[str, DataFrame]:
    """One change feed serving several typed tables: the current state of each."""
    return {t: current_state(feed, t) for t in tables}

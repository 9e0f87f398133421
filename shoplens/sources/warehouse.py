"""The shop warehouse: a catalog database whose tables answer to SQL by name.

``customers``, ``products``, ``orders``, ``order_items`` and ``payments`` hold the loaded
rows, ``<table>_quarantine`` those that could not be loaded, with the reason.

Each of them is a view. The rows lie in ``<table>_loads``, one partition for each load,
and the view ``published`` lists the loads that each table is made of. A job writes all
its rows first and then replaces that one view. So readers see all tables as they were or
all as they will be, a job that stops changes nothing, and a rerun starts afresh. Spark
reads only the partitions of the listed loads. Loads that are no longer listed stay until
someone drops their partitions. One job may write to a warehouse at a time.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.differences import changed_ids
from shoplens.operators.settle import conflicting, settled
from shoplens.schemas import KEYS, TABLES
from shoplens.session import fresh_folder
from shoplens.sources.files import path_exists
from shoplens.sources.shop_tables import read_shop_table, table_path

CONFLICT = "conflicting_key"
EXISTING_CONFLICT = "conflicts_with_loaded_row"

#: Names in SQL of the raw tables, parents before children.
SQL_NAMES = {"customers": "customers", "products": "products", "order_headers": "orders",
             "order_lines": "order_items", "payments": "payments"}

#: What becomes of a row: it is loaded, rejected, rejected as it was before, or skipped
#: because it is loaded already.
LOAD, QUARANTINE, KNOWN, SKIP = "load", "quarantine", "known", "skip"


def loaded_view(database: str, name: str) -> str:
    return f"{database}.{SQL_NAMES[name]}"


def quarantine_view(database: str, name: str) -> str:
    return f"{database}.{SQL_NAMES[name]}_quarantine"


def _stored(database: str, name: str) -> str:
    return f"{database}.{SQL_NAMES[name]}_loads"


def _views(database: str) -> list[str]:
    return [view(database, name) for name in TABLES for view in (loaded_view, quarantine_view)]


def _listing(database: str, loads: dict[str, list[str]]) -> str:
    """Query of one row that lists the loads of each view."""
    lists = ", ".join(f"cast(array({', '.join(map(repr, loads.get(v, [])))}) AS array<string>) AS {v.split('.')[-1]}"
                      for v in _views(database))
    return f"SELECT {lists}"


def create_tables(spark: SparkSession, database: str, folder: str | None = None) -> None:
    """Creates the database, in ``folder`` if given, and its tables if absent; those
    that exist are left as they are."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}" + (f" LOCATION '{folder}'" if folder else ""))
    spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.published AS {_listing(database, {})}")
    for name, schema in TABLES.items():
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_stored(database, name)} ({columns}, reason string, "
                  "load string, status string) USING parquet PARTITIONED BY (load, status)")
        for view, status, more in ((loaded_view, LOAD, ""), (quarantine_view, QUARANTINE, ", reason")):
            title = view(database, name)
            spark.sql(f"CREATE VIEW IF NOT EXISTS {title} AS SELECT {', '.join(schema.names)}{more} "
                      f"FROM {_stored(database, name)} WHERE status = '{status}' AND "
                      f"array_contains((SELECT {title.split('.')[-1]} FROM {database}.published), load)")


def new_warehouse(spark: SparkSession) -> str:
    """Creates an empty warehouse under the work folder and returns its name."""
    database = f"shop_{uuid.uuid4().hex[:12]}"
    create_tables(spark, database, fresh_folder(spark, "warehouse"))
    return database


def write_load(spark: SparkSession, database: str, rows: dict[str, DataFrame]) -> str:
    """Stores rows of several tables, which have a ``reason`` and a ``status`` beside
    the declared columns, as a new load. Nobody sees it before it is published."""
    load = uuid.uuid4().hex[:12]
    for name in (n for n in TABLES if n in rows):
        rows[name].select(*TABLES[name].names, "reason", F.lit(load).alias("load"), "status") \
            .write.insertInto(_stored(database, name))
    return load


def publish(spark: SparkSession, database: str, load: str, replaced: list[str], extended: list[str] = ()) -> None:
    """Makes a load the whole contents of the ``replaced`` views and adds it to those of
    the ``extended`` ones, in one step. All other views stay as they are."""
    now = spark.table(f"{database}.published").first().asDict()
    loads = {v: now[v.split(".")[-1]] for v in _views(database)}
    loads |= {v: [load] for v in replaced} | {v: [*loads[v], load] for v in extended}
    spark.sql(f"ALTER VIEW {database}.published AS {_listing(database, loads)}")


def publish_tables(spark: SparkSession, database: str, tables: dict[str, DataFrame]) -> None:
    """Replaces the loaded rows of all five tables at once."""
    rows = {name: tables[name].withColumns({"reason": F.lit(None).cast("string"), "status": F.lit(LOAD)})
            for name in TABLES}
    publish(spark, database, write_load(spark, database, rows), _views(database))


def with_versions(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_versions``: how many of them carry their key.

    The count is one row per key, summed map-side, and joined back, so a
    key on a large share of the rows is split by adaptive skew-join handling
    instead of being sorted in one task as a window per key would be."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"))
    return rows.join(counts, rows[key].eqNullSafe(counts[key]), "inner").drop(counts[key])


def classify_for_load(raw: DataFrame, key: str) -> DataFrame:
    """Distinct rows with ``status`` 'load', or 'quarantine' (with a reason)
    when their key carries two or more distinct rows. A job that keeps only one
    of the two does no work for the other."""
    none = F.lit(None).cast("string")
    return settled(raw, key).select(*raw.columns, none.alias("reason"), F.lit(LOAD).alias("status")).unionByName(
        conflicting(raw, key).select("*", F.lit(CONFLICT).alias("reason"), F.lit(QUARANTINE).alias("status")))


def _written(spark: SparkSession, database: str, load: str, names: dict[str, list[str]]) -> list[DataFrame]:
    """Per table, how many rows of a load have the statuses listed for each column."""
    return [spark.table(_stored(database, table)).where(F.col("load") == load).agg(
        *[F.count(F.when(F.col("status").isin(statuses), 1)).alias(c) for c, statuses in names.items()])
        .select(F.lit(table).alias("table_name"), *names) for table in TABLES]


def load_shop_warehouse(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Full refresh of the five warehouse tables from the raw tables.

    Returns per table the stored rows read, the rows loaded and the rows
    quarantined (every distinct row of a key that has several); the rest are
    collapsed identical repeats. A raw table whose columns or types differ
    from the declared schema fails the job before anything is written.
    """
    raws = {name: read_shop_table(spark, tables_dir, name, exact=True) for name in TABLES}
    target = database or new_warehouse(spark)
    create_tables(spark, target)
    load = write_load(spark, target, {n: classify_for_load(raw, KEYS[n]) for n, raw in raws.items()})
    publish(spark, target, load, _views(target))
    written = _written(spark, target, load, {"rows_loaded": [LOAD], "rows_quarantined": [QUARANTINE]})
    read = [raw.agg(F.count(F.lit(1)).alias("rows_read")).withColumn("table_name", F.lit(name))
            for name, raw in raws.items()]
    return reduce(DataFrame.unionByName, read).join(reduce(DataFrame.unionByName, written), "table_name") \
        .select("table_name", "rows_read", "rows_loaded", "rows_quarantined")


def classify_batch(batch: DataFrame, existing: DataFrame, rejected: DataFrame, key: str) -> DataFrame:
    """Distinct batch rows with their ``status``.

    Keys are checked over old and new rows together: a key with several
    distinct rows in the batch is quarantined; a row whose key is already
    loaded is skipped when identical and quarantined when different. Rows that
    ``rejected`` holds with the same reason are known. Of skipped rows only the key is kept.
    """
    others = [c for c in batch.columns if c != key]
    loaded = existing.select(key, F.struct(*others).alias("_loaded")).distinct()
    joined = with_versions(batch.distinct(), key).join(loaded, key, "left")
    same = F.col("_loaded").eqNullSafe(F.struct(*others))
    reason = (F.when(F.col("_versions") > 1, F.lit(CONFLICT))
              .when(F.col("_loaded").isNotNull() & ~same, F.lit(EXISTING_CONFLICT)))
    skip = reason.isNull() & F.col("_loaded").isNotNull()
    rows = joined.select(key, *[F.when(~skip, F.col(c)).alias(c) for c in others], reason.alias("reason"),
                         skip.alias("_skip")).alias("n")
    before = rejected.distinct().withColumn("_known", F.lit(True)).alias("r")
    matched = rows.join(before, [F.col(f"n.{c}").eqNullSafe(F.col(f"r.{c}")) for c in [*batch.columns, "reason"]], "left")
    status = (F.when(F.col("_skip"), SKIP).when(F.col("n.reason").isNull(), LOAD)
              .when(F.col("_known"), KNOWN).otherwise(QUARANTINE))
    return matched.select(*[F.col(f"n.{c}") for c in batch.columns], "n.reason", status.alias("status"))


def append_shop_batch(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Appends the raw tables in ``tables_dir`` as one batch to the warehouse.

    Returns per table the rows appended, skipped (already loaded, identical)
    and quarantined. The batch shows in all tables at once. Running it again
    appends nothing more: rows already loaded are skipped and quarantined rows are
    recorded once. Loaded rows are never changed.
    """
    batches = {name: read_shop_table(spark, tables_dir, name, exact=True) for name in TABLES}
    target = database or new_warehouse(spark)
    create_tables(spark, target)
    load = write_load(spark, target, {
        n: classify_batch(batch, spark.table(loaded_view(target, n)), spark.table(quarantine_view(target, n)), KEYS[n])
        for n, batch in batches.items()})
    publish(spark, target, load, [], _views(target))
    return reduce(DataFrame.unionByName, _written(spark, target, load, {
        "rows_appended": [LOAD], "rows_skipped": [SKIP], "rows_quarantined": [QUARANTINE, KNOWN]}))


def table_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_id, change, rows_before, rows_after): which ids of the five tables
    differ between two versions."""
    return reduce(DataFrame.unionByName, [
        changed_ids(before[name], after[name], key).select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"),
                                                           "change", "rows_before", "rows_after")
        for name, key in KEYS.items()])


def load_changes(spark: SparkSession, database: str, load: str) -> DataFrame:
    """What has changed in the warehouse since an earlier full load."""
    stored = {name: spark.table(_stored(database, name)).where(F.col("load") == load) for name in TABLES}
    if all(rows.isEmpty() for rows in stored.values()):
        raise LookupError(f"{database} has no load {load}")
    before = {name: rows.where(F.col("status") == LOAD).select(*TABLES[name].names) for name, rows in stored.items()}
    return table_changes(before, {name: spark.table(loaded_view(database, name)) for name in TABLES})


def _counts(spark: SparkSession, read) -> DataFrame:
    """Rows of each table that ``read`` returns; one that can't be read gets a null
    count and its error message, and the others go on."""
    results = []
    for name in TABLES:
        try:
            results.append((name, read(name).count(), None))
        except Exception as exc:
            lines = str(exc).strip().splitlines()
            results.append((name, None, lines[0] if lines else type(exc).__name__))
    return spark.createDataFrame(results, "table_name string, row_count bigint, error string")


def verify_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each of the five raw tables, or why it can't be read. A missing
    folder fails the whole job."""
    if not path_exists(spark, tables_dir):
        raise FileNotFoundError(f"no such folder of tables: {tables_dir}")
    return _counts(spark, lambda name: spark.read.parquet(table_path(tables_dir, name)))


def warehouse_counts(spark: SparkSession, database: str) -> DataFrame:
    """The same for the tables of a warehouse."""
    if not spark.catalog.databaseExists(database):
        raise LookupError(f"no such warehouse: {database}")
    return _counts(spark, lambda name: spark.table(loaded_view(database, name)))


# DuckDB text of the counts a full refresh reports: stored rows, distinct rows
# of keys with one distinct row, distinct rows of keys with several.
LOAD_SHOP_WAREHOUSE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name,
           (SELECT CAST(count(*) AS BIGINT) FROM {name}) AS rows_read,
           (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {name}) d
             WHERE {key} IN (SELECT {key} FROM (SELECT DISTINCT * FROM {name}) e
                             GROUP BY {key} HAVING count(*) = 1)) AS rows_loaded,
           (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {name}) d
             WHERE {key} IN (SELECT {key} FROM (SELECT DISTINCT * FROM {name}) e
                             GROUP BY {key} HAVING count(*) > 1)) AS rows_quarantined"""
    for name, key in KEYS.items())

# The same batch appended to an empty warehouse: nothing is skipped.
APPEND_SHOP_BATCH_SQL = (
    "SELECT table_name, rows_loaded AS rows_appended, CAST(0 AS BIGINT) AS rows_skipped, "
    f"rows_quarantined FROM ({LOAD_SHOP_WAREHOUSE_SQL}) x")

VERIFY_TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(NULL AS VARCHAR) AS error FROM {name}" for name in TABLES)

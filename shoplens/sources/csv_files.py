"""CSV exchange files: one headed, comma-separated file set per table.

Files are UTF-8 with a header line, timestamps as ``yyyy-MM-dd HH:mm:ss`` (and a
fraction only where there is one) and money with two decimals. Text is quoted where needed,
so white space, commas, quotes and line breaks survive; null is an unquoted empty
field and empty text a quoted one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.combine import one_row
from shoplens.schemas import TABLES, TOTAL
from shoplens.session import fresh_folder
from shoplens.sources.shop_tables import read_shop_table

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
#: Stands for a quoted empty field while a file is read; not a text of its own.
_EMPTY = "\ufdd0"
_TEXT_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8",
                 "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


_NUMBER = "^-?[0-9]+([.][0-9]+)?$"
_MOST_DIGITS = 38


def _digits_seen(c: str) -> Column:
    """Whether all values are numbers, and the most digits before and after the point if so."""
    # A number may end in a line break, which is none of its digits.
    number = F.rtrim(c, F.lit("\r\n"))
    whole = F.length(F.substring_index(number, ".", 1))
    return F.struct(F.bool_and(F.rlike(c, F.lit(_NUMBER))).alias("number"),
                    F.max(whole - F.startswith(c, F.lit("-")).cast("int")).alias("digits"),
                    F.max(F.greatest(F.length(number) - whole - 1, F.lit(0))).alias("decimals"))


def _number_types(texts: DataFrame) -> dict[str, T.DataType]:
    """Types of the columns that hold nothing but numbers, judged by all rows. Numbers
    with more digits than a decimal can hold stay text."""
    seen = texts.agg(*[_digits_seen(c).alias(c) for c in texts.columns]).first()
    types = {}
    for c in texts.columns:
        number, digits, decimals = seen[c]
        if number and digits + decimals <= _MOST_DIGITS:
            types[c] = T.LongType() if digits <= 18 and not decimals else T.DecimalType(_MOST_DIGITS, decimals)
    return types


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             line_breaks: bool = True) -> DataFrame:
    """Reads headed CSV.

    With a ``schema``, every column is read as text and cast by name, so the header
    decides which value goes where; a missing or undeclared column or a value that does
    not parse raises an error instead of becoming null. Without one, columns that hold
    only whole numbers or only numbers get such a type, after a look at all rows; all
    others, dates too, stay text, and empty fields are null.

    With ``line_breaks``, quoted text may hold some, and one task reads a whole file;
    without, large files are split.
    """
    raw = spark.read.options(**_TEXT_OPTIONS, mode="FAILFAST", emptyValue=_EMPTY,
                             multiLine=line_breaks).csv(path)
    if schema is None:
        texts = raw.select(*[F.nullif(c, F.lit(_EMPTY)).alias(c) for c in raw.columns])
        types = _number_types(texts)
        return texts.select(*[F.col(c).cast(types.get(c, T.StringType())).alias(c) for c in texts.columns])
    if sorted(raw.columns) != sorted(schema.names):
        raise ValueError(f"{path}: has columns {raw.columns}, declared are {schema.names}")
    texts = {c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in raw.columns}
    # Casts raise on malformed text.
    return raw.select(*[texts[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def csv_sink(df: DataFrame, path: str) -> None:
    """Overwrites ``path`` with headed UTF-8 CSV."""
    df.select(*[F.col(c).cast("string") for c in df.columns]).write.mode("overwrite") \
        .options(**_TEXT_OPTIONS).csv(path)


def _contents(rows: DataFrame, count_name: str) -> DataFrame:
    """One row: the number of rows, of nulls and of characters of all texts."""
    nulls = sum((F.count(F.lit(1)) - F.count(c) for c in rows.columns), F.lit(0))
    texts = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.StringType)]
    length = sum((F.coalesce(F.sum(F.length(c)), F.lit(0)) for c in texts), F.lit(0))
    return rows.agg(F.count(F.lit(1)).alias(count_name), nulls.cast("long").alias("null_values"),
                    length.cast("long").alias("text_length"))


def exchange_csv_files(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Writes the five shop tables as CSV and loads them back. Returns per table
    the rows written and read, and the nulls and characters read back."""
    target = folder or fresh_folder(spark, "csv")
    parts = []
    for name, schema in TABLES.items():
        stored = read_shop_table(spark, tables_dir, name)
        csv_sink(stored, f"{target}/{name}")
        written = stored.agg(F.count(F.lit(1)).alias("rows_written"))
        back = _contents(csv_scan(spark, f"{target}/{name}", schema), "rows_read")
        parts.append(one_row([written, back]).select(
            F.lit(name).alias("table_name"), "rows_written", "rows_read", "null_values", "text_length"))
    return reduce(DataFrame.unionByName, parts)


EXCHANGE_CSV_FILES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS rows_written, count(*) AS rows_read,
           CAST({' + '.join(f'count(*) - count({c})' for c in schema.names)} AS BIGINT) AS null_values,
           CAST({' + '.join(['0'] + [f'coalesce(sum(length({f.name})), 0)' for f in schema.fields
                                     if isinstance(f.dataType, T.StringType)])} AS BIGINT) AS text_length
    FROM {name}""" for name, schema in TABLES.items())


def _found_columns(table: str, rows: DataFrame) -> DataFrame:
    """Per column of a loaded file its kind, its filled fields and, of numbers, their sum."""
    found = []
    for at, field in enumerate(rows.schema.fields, 1):
        text, scale = isinstance(field.dataType, T.StringType), getattr(field.dataType, "scale", 0)
        kind = "text" if text else "decimal" if scale else "whole"
        number = F.lit(None) if text else F.sum(F.col(field.name).cast(T.DecimalType(_MOST_DIGITS, scale)))
        found.append(F.struct(F.lit(table).alias("table_name"), F.lit(at).alias("position"),
                              F.lit(field.name).alias("column_name"), F.lit(kind).alias("column_type"),
                              F.count(field.name).alias("filled"), number.cast(TOTAL).alias("total")))
    return rows.agg(F.array(*found).alias("found")).select(F.inline("found"))


def load_undeclared_csv(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Writes the five shop tables as CSV and loads them with nothing known about their
    columns. Returns what was found of each column."""
    target = folder or fresh_folder(spark, "csv")
    parts = []
    for name in TABLES:
        csv_sink(read_shop_table(spark, tables_dir, name), f"{target}/{name}")
        parts.append(_found_columns(name, csv_scan(spark, f"{target}/{name}")))
    return reduce(DataFrame.unionByName, parts)


LOAD_UNDECLARED_CSV_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {at} AS position, '{column}' AS column_name,
       CASE WHEN bool_and(regexp_full_match(v, '-?[0-9]+')) THEN 'whole'
            WHEN bool_and(regexp_full_match(v, '-?[0-9]+([.][0-9]+)?')) THEN 'decimal' ELSE 'text' END AS column_type,
       count(v) AS filled,
       CASE WHEN bool_and(regexp_full_match(v, '-?[0-9]+([.][0-9]+)?'))
            THEN CAST(sum(TRY_CAST(v AS DECIMAL(38,2))) AS DECIMAL(38,2)) END AS total
    FROM (SELECT nullif(CAST({column} AS VARCHAR), '') AS v FROM {table})"""
    for table, schema in TABLES.items() for at, column in enumerate(schema.names, 1))

"""Read the raw shop tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens.schemas import FOLLOW_UP_TABLES, TABLES


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: T.StructType, what: str,
                 exact: bool = False) -> DataFrame:
    """Return ``df`` with the declared columns in declared order.

    Columns are bound by name, never by position. A missing column or a type
    other than the declared one raises ``SchemaMismatch``; extra columns are
    dropped, or raise it too if ``exact``.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {actual[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}")
    if exact:
        problems += [f"undeclared column {c}" for c in actual if c not in expected.names]
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def read_shop_table(spark: SparkSession, tables_dir: str, name: str,
                    exact: bool = False) -> DataFrame:
    """One raw table as stored (every row, repeats included), schema-checked."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return check_schema(df, (TABLES | FOLLOW_UP_TABLES)[name], name, exact)


@dataclass
class ShopTables:
    """Lazily read raw tables of one folder; each is read at most once."""

    spark: SparkSession
    tables_dir: str
    _cache: dict = field(default_factory=dict)

    def raw(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_shop_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self.raw("customers")

    @property
    def products(self) -> DataFrame:
        return self.raw("products")

    @property
    def order_headers(self) -> DataFrame:
        return self.raw("order_headers")

    @property
    def order_lines(self) -> DataFrame:
        return self.raw("order_lines")

    @property
    def payments(self) -> DataFrame:
        return self.raw("payments")

    @property
    def status_changes(self) -> DataFrame:
        return self.raw("status_changes")

    @property
    def refunds(self) -> DataFrame:
        return self.raw("refunds")

    @property
    def refund_lines(self) -> DataFrame:
        return self.raw("refund_lines")

"""Which columns determine which others (functional dependencies)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_BITS = 58  # of a value; the other six of a code count its zeros


def _code(field: T.StructField) -> Column:
    """A value as a 64-bit number, so that aggregation buffers keep a fixed size.

    Integers, dates and money keep their value, unless it is negative or very large.
    Others are hashed: a dependency is missed only if all values of a group share one hash.

    The number of zeros in a value follows it. To turn one value into another by setting
    bits would lower that number, which setting bits cannot do. So joining different codes
    by OR never gives a code (``_several``).
    """
    value = _number(field)
    hashed = F.shiftrightunsigned(F.xxhash64(value), 65 - _BITS).bitwiseOR(F.lit(1 << (_BITS - 1)))
    bits = F.when(value.between(0, (1 << (_BITS - 1)) - 1), value).when(value.isNotNull(), hashed)
    return F.shiftleft(bits, 64 - _BITS).bitwiseOR(_zeros(bits))


def _zeros(bits: Column) -> Column:
    return (F.lit(_BITS) - F.bit_count(bits)).cast("bigint")


def _several(codes: Column) -> Column:
    """Whether codes joined by OR were different ones."""
    return codes.bitwiseAND(F.lit((1 << (64 - _BITS)) - 1)) != _zeros(F.shiftrightunsigned(codes, 64 - _BITS))


def _number(field: T.StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.DateType):
        return F.unix_date(value).cast("bigint")
    if isinstance(field.dataType, T.DecimalType) and field.dataType.precision <= 18:
        return (value * 10**field.dataType.scale).cast("bigint")
    if isinstance(field.dataType, T.IntegralType):
        return value.cast("bigint")
    return F.when(value.isNotNull(), F.xxhash64(value))


def column_dependencies(rows: DataFrame) -> DataFrame:
    """For every ordered pair of different columns: determinant, dependent, groups,
    violations and holds.

    groups counts the determinant's distinct values, violations those that occur with
    several distinct values of the dependent column. Nulls are no values. One pass
    groups the rows by each column's values in turn and keeps one number for every other
    column, which tells whether it has several values. So a group of any size has a small
    buffer, which is combined before the shuffle.
    """
    names = rows.columns
    codes = rows.select(*(_code(field).alias(f"c{i}") for i, field in enumerate(rows.schema)))
    turned = codes.select("*", F.posexplode(F.array(*codes.columns)).alias("determinant", "value")).where("value is not null")
    groups = turned.groupBy("determinant", "value").agg(*(_several(F.bit_or(c)).alias(c) for c in codes.columns))
    found = groups.groupBy("determinant").agg(F.count("*").alias("groups"), *(F.count_if(c).alias(c) for c in codes.columns))
    # A column without values forms no groups, but has its rows in the result.
    every = rows.sparkSession.range(len(names)).select(F.col("id").cast("int").alias("determinant"))
    pairs = F.posexplode(F.array(*(F.coalesce(c, F.lit(0).cast("bigint")) for c in codes.columns))).alias("dependent", "violations")
    table = every.join(found, "determinant", "left").select("determinant", F.coalesce("groups", F.lit(0).cast("bigint")).alias("groups"), pairs)
    named = F.array(*map(F.lit, names))
    return table.where("determinant != dependent").select(
        F.get(named, "determinant").alias("determinant"), F.get(named, "dependent").alias("dependent"),
        "groups", "violations", (F.col("violations") == 0).alias("holds"),
    )

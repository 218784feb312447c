"""Checks of the source tables' keys and of how far the features shift over time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.runtime import cut_lineage

# Columns whose values should be present and unique: (table, column).
KEYS = (
    ("patients", "subject_id"), ("admissions", "hadm_id"), ("icustays", "icustay_id"), ("d_icd_diagnoses", "icd9_code"),
    ("diagnoses_icd", "row_id"), ("labevents", "row_id"), ("chartevents", "row_id"),
)
# Columns whose values should stand in a key column: (table, column, table referred to).
REFERENCES = (
    ("admissions", "subject_id", "patients"), ("icustays", "subject_id", "patients"),
    ("icustays", "hadm_id", "admissions"), ("diagnoses_icd", "hadm_id", "admissions"),
    ("labevents", "hadm_id", "admissions"), ("diagnoses_icd", "icd9_code", "d_icd_diagnoses"),
    ("chartevents", "icustay_id", "icustays"),
)


def _total(counted: Column) -> Column:
    return F.coalesce(F.sum(counted), F.lit(0)).cast("long")


def audit_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per key and referring column with the rows that break it.

    Rows are counted per value before any join, so a value that owns much of a
    table is one row there.
    """
    value, n = F.col("value"), F.col("n")

    def counts(table: str, column: str) -> DataFrame:
        return tables[table].groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))

    def audited(rows: DataFrame, table: str, column: str, extra: Column, unmatched: Column) -> DataFrame:
        return rows.agg(_total(n).alias("row_count"), _total(F.when(value.isNull(), n)).alias("null_rows"),
                        extra.alias("extra_rows"), unmatched.alias("unmatched_rows")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")

    nothing = F.first(F.lit(None).cast("long"))
    parts = [audited(counts(table, column), table, column, _total(F.when(value.isNotNull(), n - 1)), nothing)
             for table, column in KEYS]
    for table, column, owner in REFERENCES:
        known = counts(owner, dict(KEYS)[owner]).select("value", F.lit(True).alias("known"))
        rows = counts(table, column).join(known, "value", "left")
        unmatched = _total(F.when(value.isNotNull() & F.col("known").isNull(), n))
        parts.append(audited(rows, table, column, nothing, unmatched))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _period_counts(rows: DataFrame, columns: Sequence[str], value) -> DataFrame:
    """Early and late rows per column and value, missing values left out."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in columns])
    long = rows.select("is_late", F.explode(pairs).alias("p")).select("is_late", "p.*").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(
        F.count_if(~F.col("is_late")).alias("early"), F.count_if("is_late").alias("late"))


def _with_totals(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("column_name").agg(F.sum("early").alias("all_early"), F.sum("late").alias("all_late"))
    return counts.join(totals, "column_name")


def _gap(early: Column, late: Column) -> Column:
    """Distance between two shares; NULL when a period has no value."""
    return F.abs(F.try_divide(early, F.col("all_early")) - F.try_divide(late, F.col("all_late")))


def _largest_gaps(counts: DataFrame) -> DataFrame:
    """Largest distance between the periods' cumulative shares, per column.

    Values are sorted over many tasks; each part is summed up by itself and
    shifted by the totals of the parts before it.
    """
    parts = cut_lineage(counts.orderBy("column_name", "value").withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.groupBy("column_name", "part").agg(F.sum("early").alias("e"), F.sum("late").alias("l")).select(
        "column_name", "part", F.coalesce(F.sum("e").over(before), F.lit(0)).alias("early_before"),
        F.coalesce(F.sum("l").over(before), F.lit(0)).alias("late_before"))
    inside = Window.partitionBy("column_name", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    summed = _with_totals(parts).withColumns({"e": F.sum("early").over(inside), "l": F.sum("late").over(inside)})
    gap = _gap(F.col("early_before") + F.col("e"), F.col("late_before") + F.col("l"))
    return summed.join(shifts, ["column_name", "part"]).groupBy("column_name").agg(F.max(gap).alias("distance"))


def drift(rows: DataFrame, is_late: Column, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """Per column: its missing share in early and late rows, and how far the values of both lie apart.

    For numbers, rounded to six decimals, ``distance`` is the largest difference
    of the cumulative shares (the Kolmogorov-Smirnov statistic); for categories
    it is half the summed difference of the levels' shares.
    """
    def number(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.when(~F.isnan(value), F.round(value, 6))

    def level(name: str) -> Column:
        return F.col(name).cast("string")

    rows = rows.withColumn("is_late", F.coalesce(is_late, F.lit(True)))
    columns = {**{c: number(c) for c in numbers}, **{c: level(c) for c in categories}}
    late = F.col("is_late")
    missing = rows.agg(*[
        F.avg(F.when(period, value.isNull().cast("double"))).alias(f"{name}{i}")
        for i, value in enumerate(columns.values()) for name, period in (("early", ~late), ("late", late))])
    shares = missing.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"early{i}").alias("early_missing"),
                 F.col(f"late{i}").alias("late_missing")) for i, c in enumerate(columns)])).alias("s")).select("s.*")
    levels = _with_totals(_period_counts(rows, categories, level)).groupBy("column_name").agg(
        (F.sum(_gap(F.col("early"), F.col("late"))) / 2).alias("distance"))
    distances = _largest_gaps(_period_counts(rows, numbers, number)).unionByName(levels)
    return shares.join(distances, "column_name", "left")

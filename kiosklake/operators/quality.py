"""Data-quality checks: duplicates, orphans, amount identities, audits, anomalies.

Parquet enforces no keys, so these checks stand in for unique and foreign
key constraints.  Each is one or two aggregations; none collects rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_report(df: DataFrame, keys: list[str], table: str) -> DataFrame:
    """One row: keys repeated, surplus rows and the worst copy count of ``keys``.

    NULL key parts count as a value, as ``GROUP BY`` treats them.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.count_if(F.col("n") > 1).alias("duplicatekeys"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("surplusrows"),
        F.coalesce(F.max("n"), F.lit(1)).cast("long").alias("worstcopies"),
    ).select(F.lit(table).alias("tablename"), "duplicatekeys", "surplusrows", "worstcopies")


def orphan_rows(child: DataFrame, parent: DataFrame, on: Column | list[str]) -> DataFrame:
    """Rows of ``child`` with no matching ``parent`` row (anti join)."""
    return child.join(parent, on, "left_anti")


def amount_sides(totals: str = "totals") -> tuple[Column, Column]:
    """Both sides of the order amount identity, in exact decimals.

    left = total − tip − service charge − charity; right = subtotal − discount
    − rewards + tax.
    """

    def t(field: str) -> Column:
        return F.col(f"{totals}.{field}")

    left = t("total") - t("tip") - t("serviceCharge") - t("charityAmount")
    right = t("subTotal") - t("discount") - t("reward") + t("tax")
    return left, right


def all_amounts_present(totals: str = "totals") -> Column:
    fields = ["total", "tip", "serviceCharge", "charityAmount", "subTotal", "discount", "reward", "tax"]
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f"{totals}.{f}").isNotNull()
    return cond


def table_audit(df: DataFrame, table: str, change: Column) -> DataFrame:
    """Row count, greatest first-column value (as text) and latest change time."""
    first = df.columns[0]
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col(first).cast("string")).alias("maxkey"),
        F.max(change).alias("lastchange"),
    ).select(F.lit(table).alias("tablename"), "rows", "maxkey", "lastchange")


def compare_audits(a: DataFrame, b: DataFrame) -> DataFrame:
    """Audits of two copies side by side; ``same`` when every value matches."""
    x = a.select("tablename", F.col("rows").alias("rowsa"), F.col("maxkey").alias("maxkeya"), F.col("lastchange").alias("lasta"))
    y = b.select("tablename", F.col("rows").alias("rowsb"), F.col("maxkey").alias("maxkeyb"), F.col("lastchange").alias("lastb"))
    j = x.join(y, "tablename", "full_outer")
    lastmatch = F.col("lasta").eqNullSafe(F.col("lastb"))
    both = F.col("rowsa").isNotNull() & F.col("rowsb").isNotNull()
    same = both & F.col("rowsa").eqNullSafe(F.col("rowsb")) & F.col("maxkeya").eqNullSafe(F.col("maxkeyb")) & lastmatch
    return j.select(
        "tablename",
        "rowsa",
        "rowsb",
        "maxkeya",
        "maxkeyb",
        F.when(both, lastmatch).otherwise(F.lit(False)).alias("lastmatch"),
        same.alias("same"),
    )

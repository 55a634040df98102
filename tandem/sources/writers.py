"""Writers for itemset lists and rule tables.

Rule tables go to a new folder named by the run time (``rules-yyyyMMddTHHmmss-ffffff``,
no spaces or colons, which object stores and Hadoop paths handle badly), and
a folder that already exists is never overwritten.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tandem.storage import run_stamp


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from ``path``."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_top_itemsets(top: DataFrame, path: str) -> DataFrame:
    """Write one comma-joined itemset per line, in rank order, to one text file.

    ``top`` has ``rank`` and ``item_1``, ``item_2``, ... columns (it is at most a
    top-n list, so one file on one task is its natural size). Overwrites
    ``path``. Returns ``(rank, line)``.
    """
    item_cols = sorted(c for c in top.columns if c.startswith("item_"))
    lines = top.select(F.col("rank").cast("int").alias("rank"), F.concat_ws(",", *item_cols).alias("line"))
    lines.coalesce(1).sortWithinPartitions("rank").select("line").write.mode("overwrite").text(path)
    return lines


def rules_folder(root: str, prefix: str = "rules") -> str:
    return f"{root.rstrip('/')}/{prefix}-{run_stamp()}"


def write_rules(
    rules: DataFrame,
    root: str,
    metric: str = "std_lift_compat",
    fmt: str = "parquet",
    prefix: str = "rules",
) -> str:
    """Write rules sorted ascending by ``metric`` (then antecedent, consequent).

    The rows are range-partitioned by the sort keys, so the part files hold
    consecutive ranges in order. ``fmt="text"`` writes one bracketed line per
    rule (see :func:`rule_lines`). Returns the new folder.
    """
    folder = rules_folder(root, prefix)
    ordered = rules.orderBy(F.col(metric).asc(), F.col("antecedent").asc(), F.col("consequent").asc())
    if fmt == "parquet":
        ordered.write.mode("errorifexists").parquet(folder)
    elif fmt == "text":
        ordered.select(rule_lines(ordered).alias("value")).write.mode("errorifexists").text(folder)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return folder


@F.pandas_udf(T.StringType())
def _shortest_repr(values: pd.Series) -> pd.Series:
    # Python's float repr is the shortest decimal that reads back to the same double.
    return values.map(lambda v: None if v is None or pd.isna(v) else repr(float(v)))


def float_text(col: Column) -> Column:
    """Shortest round-trip decimal text of a double (``0.1``, ``1e-05``, ``nan`` as null)."""
    return _shortest_repr(col)


def rule_lines(rules: DataFrame) -> Column:
    """``['a,b', confidence, interest, lift, std_lift_compat]`` for each rule.

    The quoted itemset lists the antecedent items then the consequent.
    """
    items = F.array_join(F.concat(F.col("antecedent"), F.array(F.col("consequent"))), ",")
    return F.concat(
        F.lit("['"),
        items,
        F.lit("', "),
        float_text(F.col("confidence")),
        F.lit(", "),
        float_text(F.col("interest")),
        F.lit(", "),
        float_text(F.col("lift")),
        F.lit(", "),
        float_text(F.col("std_lift_compat")),
        F.lit("]"),
    )

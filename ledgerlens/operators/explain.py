"""Plain-language reasons for flagged transactions, from their feature attributions.

Per row, features are ranked by absolute attribution (ties keep the forest's feature order); inactive
indicators (value 0 or null) are skipped, and the first ``top_n`` remaining features each give a
clause. The clause template follows the column that produced the feature, taken from the encoder's
levels, so a numeric feature whose name merely starts like an indicator stays numeric.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

PREFIX = "This transaction was flagged as anomalous because: "
INDICATOR_COLUMNS = ["location", "txn_type", "device", "most_common_location"]


def indicator_source(levels: dict[str, list[str]]) -> dict[str, str]:
    """Indicator feature name -> the column that produced it."""
    return {f"{c}_{v}": c for c, vs in levels.items() for v in vs if c in INDICATOR_COLUMNS}


def _source_col(feature: F.Column, sources: dict[str, str]) -> F.Column:
    if not sources:
        return F.lit(None).cast("string")
    m = F.create_map(*[x for k, v in sources.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(m, feature)


def top_contributions(
    attr: DataFrame, key: str, sources: dict[str, str], top_n: int = 3, skip_inactive: bool = True
) -> DataFrame:
    """``key, rank, feature, value, shap``: the largest absolute attributions per row.

    Needs ``feature_idx`` (forest order) in ``attr``. A row whose features are all skipped keeps its
    first-ranked feature. Where ``attr`` has a column ``source``, it stands for ``sources`` and is passed on.
    """
    n = max(1, int(top_n))
    known = [c for c in attr.columns if c == "source"]
    src = F.col("source") if known else _source_col(F.col("feature"), sources)
    inactive = src.isNotNull() & (F.col("value").isNull() | (F.col("value") == 0))
    keep = ~inactive if skip_inactive else F.lit(True)
    order = [F.abs(F.col("shap")).desc(), F.col("feature_idx").asc()]
    w_all = Window.partitionBy(key).orderBy(*order)
    w_keep = Window.partitionBy(key, "__keep").orderBy(*order)
    d = attr.withColumn("__keep", keep).select(
        "*",
        F.row_number().over(w_all).alias("__r_all"),
        F.row_number().over(w_keep).alias("__r_keep"),
        F.max(F.col("__keep").cast("int")).over(Window.partitionBy(key)).alias("__any"),
    )
    chosen = d.where((F.col("__keep") & (F.col("__r_keep") <= n)) | ((F.col("__any") == 0) & (F.col("__r_all") == 1)))
    return chosen.select(
        F.col(key),
        F.when(F.col("__any") == 0, F.lit(1)).otherwise(F.col("__r_keep")).cast("int").alias("rank"),
        "feature",
        "value",
        "shap",
        *known,
    )


@pandas_udf(StringType())
def two_decimals(v: pd.Series) -> pd.Series:
    """Value with exactly two decimals, correctly rounded from its binary value (halves to even)."""
    return v.map(lambda x: None if pd.isna(x) else f"{x:.2f}")


def _shaped(text: F.Column) -> F.Column:
    """Underscores as spaces, first character upper-cased and the rest lower-cased."""
    t = F.regexp_replace(text, "_", " ")
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 2147483647)))


def clause(feature: F.Column, value: F.Column, shap: F.Column, src: F.Column, device_numeric: bool = False) -> F.Column:
    """One clause; ``src`` is the column that produced the feature (null for numeric features)."""
    level = F.substring(feature, F.length(src) + 2, F.lit(2147483647))
    direction = F.when(shap > 0, F.lit("increased")).otherwise(F.lit("decreased"))
    numeric = F.concat(_shaped(feature), F.lit(" = "), two_decimals(value), F.lit(" "), direction, F.lit(" the anomaly score"))
    lv = _shaped(level)
    which = [F.lit(", which "), direction]
    c = (
        F.when(src == "location", F.concat(F.lit("the transaction occurred in "), lv, *which, F.lit(" the anomaly score")))
        .when(src == "most_common_location", F.concat(F.lit("the user typically transacts in "), lv, *which, F.lit(" the score")))
        .when(src == "txn_type", F.concat(F.lit("the transaction was a "), lv, *which, F.lit(" the score")))
    )
    if not device_numeric:
        c = c.when(src == "device", F.concat(F.lit("the device used was "), lv, *which, F.lit(" the anomaly score")))
    return c.otherwise(numeric)


def sentences(top: DataFrame, key: str, sources: dict[str, str], device_numeric: bool = False) -> DataFrame:
    """``key, explanation``: the clauses of each row in rank order, as one sentence."""
    with_src = top.withColumn("__src", F.col("source") if "source" in top.columns else _source_col(F.col("feature"), sources))
    cl = clause(F.col("feature"), F.col("value"), F.col("shap"), F.col("__src"), device_numeric)
    parts = with_src.select(F.col(key), "rank", cl.alias("clause"))
    agg = parts.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("rank", "clause"))).alias("c"))
    return agg.select(
        F.col(key),
        F.concat(F.lit(PREFIX), F.array_join(F.transform("c", lambda x: x["clause"]), "; "), F.lit(".")).alias("explanation"),
    )

"""Messages that repeat an earlier one sent shortly before or after."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repeated_within(rows: DataFrame, key: str, time_us: str, id_col: str, span_us: int) -> DataFrame:
    """``id_col`` of the rows for which a smaller id has the same ``key`` within ``span_us`` of their time.

    Time is cut into slots of ``span_us``. What lies within reach of a row is its own slot, the end of the
    slot before and the start of the one after. So each row also looks into both neighbours from the
    matching place there, and the smallest id up to that place is a running minimum. A key's rows are thus
    split by slot, and no pairs are formed.
    """
    # A key that occurs once repeats nothing.
    often = rows.groupBy(key).agg(F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    looks = rows.join(often, key).select(key, id_col, time_us, F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("_step"))
    looks = looks.withColumn("_at", F.col(time_us) + F.col("_step") * span_us).withColumn("_slot", F.floor(F.col("_at") / span_us))
    own = F.min(F.when(F.col("_step") == 0, F.col(id_col)))
    slot = Window.partitionBy(key, "_slot")
    up_to = (Window.unboundedPreceding, Window.currentRow)
    after, before = (own.over(slot.orderBy(o).rangeBetween(*up_to)) for o in (F.col("_at").desc(), F.col("_at").asc()))
    first = F.when(F.col("_step") == 0, own.over(slot)).when(F.col("_step") == -1, after).otherwise(before)
    return looks.select(id_col, first.alias("_first")).filter(F.col("_first") < F.col(id_col)).select(id_col).distinct()

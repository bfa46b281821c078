"""How cleaning copes with defects, measured on damaged orders whose right values are known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.operators import cleanse
from ordermart.sources.generate import text_values

UNDAMAGED = "none"


def cleaning_scores(rows: DataFrame) -> DataFrame:
    """What a full rebuild does with the rows that are damaged in each column, and with undamaged ones.

    `rows` are raw rows with the clean order that each was made of, as `original`.  A row is rejected if it
    breaks a rule, and dropped if an earlier valid row has its order id.  Of those kept, a row is right if all
    ten values are the original's.  A row damaged in several columns counts under each of them.

    Only the kept rows are looked for by order id; the dropped ones are those left over, so a hot id sends
    one row of each task over the network.
    """
    undamaged = F.struct(*text_values("original."))
    changed = [F.when(~F.col(c).eqNullSafe(undamaged[c]), F.lit(c)) for c in schemas.RAW_TEXT_COLUMNS]
    rows = rows.withColumn("damaged", F.array_compact(F.array(*changed)))
    rows = rows.withColumn("damaged", F.when(F.size("damaged") == 0, F.array(F.lit(UNDAMAGED))).otherwise(F.col("damaged")))

    parsed = cleanse.parsed_raw(rows, blank_is_missing=False).select(F.explode("damaged").alias("damaged_column"), "reason")
    every = parsed.groupBy("damaged_column").agg(F.count("*").alias("row_count"), F.count("reason").alias("rejected"))

    valid = cleanse.valid_orders_with(rows, "damaged", "original", blank_is_missing=False)
    right = F.struct(*schemas.CLEAN_COLUMNS).eqNullSafe(F.col("original")).alias("right")
    kept = cleanse.keep_first(valid.select("ingest_seq", "order_id", "damaged", right)).select(F.explode("damaged").alias("damaged_column"), "right")
    kept = kept.groupBy("damaged_column").agg(F.count_if("right").alias("kept_right"), F.count_if(~F.col("right")).alias("kept_wrong"))

    names = rows.sparkSession.createDataFrame([(c,) for c in [*schemas.RAW_TEXT_COLUMNS, UNDAMAGED]], "damaged_column string")
    scores = names.join(every, "damaged_column", "left").join(kept, "damaged_column", "left").fillna(0)
    dropped = F.col("row_count") - F.col("rejected") - F.col("kept_right") - F.col("kept_wrong")
    return scores.select("damaged_column", "row_count", "rejected", dropped.alias("dropped"), "kept_right", "kept_wrong")

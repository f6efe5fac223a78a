"""Current match versions and running totals, kept batch by batch in plain tables.

A batch of deliveries is compared with the stored current versions of its own
matches.  Where a delivery is newer, the old version leaves with ``sign = -1``
and the new one enters with ``sign = +1``; repeats and stale deliveries change
nothing.  Summing any measure weighted by ``sign`` therefore gives that measure
over the current versions only.

Each batch adds one ``epoch=<id>`` folder of new versions and one of changed
totals.  It reads only the folders of earlier epochs and overwrites its own, so
a batch that is replayed after a failure gives the same tables.  Every
``WHOLE``-th epoch repeats all that still counts, and older folders are not read
again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.operators.matches import current_matches

WHOLE = 50


def version_changes(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """What a batch of deliveries changes in the stored versions: their columns and ``sign``.

    ``stored`` may hold several versions of a match; the latest counts.  Deliveries and stored versions are ranked together,
    latest first, so each is shuffled once: a delivery at the top enters, and the first stored version below it leaves.
    """
    ids = deliveries.agg(F.min("match_id"), F.max("match_id")).first()
    # Stored versions are sorted by match, so those out of the batch's range are skipped unread.
    known = stored.where(F.col("match_id").between(*ids) | F.col("match_id").isNull()).withColumn("_stored", F.lit(True))
    latest = Window.partitionBy("match_id").orderBy(F.desc("updated_at"), F.desc("_stored"))
    so_far = latest.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = deliveries.withColumn("_stored", F.lit(False)).unionByName(known).withColumns(
        {"_rank": F.row_number().over(latest), "_repeats": F.first("_stored").over(so_far), "_known": F.count_if("_stored").over(so_far)}
    )
    enters, leaves = ~F.col("_stored") & (F.col("_rank") == 1), F.col("_stored") & (F.col("_known") == 1)
    changed = ranked.where(~F.col("_repeats") & (enters | leaves))
    return changed.withColumn("sign", F.when(enters, 1).otherwise(-1)).drop("_stored", "_rank", "_repeats", "_known")


def _epochs(spark: SparkSession, path: str, last: int) -> DataFrame:
    """All that counts in the folders up to epoch ``last``."""
    return spark.read.parquet(path).where(F.col("epoch").between(last // WHOLE * WHOLE, last)).drop("epoch")


def _summed(totals: DataFrame, keys: list[str]) -> DataFrame:
    return totals.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in totals.columns if c not in keys])


def totals_updater(
    columns: list[str], keys: list[str], count: Callable[[DataFrame], DataFrame], out_dir: str
) -> Callable[[DataFrame, int], None]:
    """A sink that keeps running totals per ``keys`` over current matches in ``out_dir``.

    ``count`` turns signed match rows with ``columns`` into changes of the
    totals: the keys and integer sums.
    """
    versions, totals = f"{out_dir.rstrip('/')}/versions", f"{out_dir.rstrip('/')}/totals"

    def update(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        arrived = batch.select("match_id", "updated_at", *columns)
        stored = _epochs(spark, versions, epoch - 1) if epoch else None
        changes = (version_changes(arrived, stored) if epoch else current_matches(arrived).withColumn("sign", F.lit(1))).persist()
        try:
            current, changed = changes.where("sign = 1").drop("sign"), count(changes)
            if epoch and epoch % WHOLE == 0:
                current = current_matches(stored.unionByName(current))
                changed = _summed(_epochs(spark, totals, epoch - 1).unionByName(changed), keys)
            current.sortWithinPartitions("match_id").write.mode("overwrite").parquet(f"{versions}/epoch={epoch}")
            changed.write.mode("overwrite").parquet(f"{totals}/epoch={epoch}")
        finally:
            changes.unpersist()

    return update


def read_totals(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The running totals as the last finished batch left them."""
    path = f"{out_dir.rstrip('/')}/totals"
    last = spark.read.parquet(path).agg(F.max("epoch")).first()[0]
    return _summed(_epochs(spark, path, last or 0), keys)

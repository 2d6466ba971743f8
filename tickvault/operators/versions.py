"""Every state that a bar has had, with the time it became known, for tests of strategies without hindsight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault import schemas as S


def bar_versions(accepted: DataFrame) -> DataFrame:
    """One row per version of each bar, from accepted writes with ``seq`` and ``msg_time``.

    A write makes a version when it is its key's first or changes a column that writes may
    change; resends make none.  All steps share one shuffle and one sort by key.  A key is one minute of
    one symbol, so a symbol with many bars is spread over all tasks.
    """
    writes = Window.partitionBy(*S.KEY).orderBy("seq")
    state = F.struct(*S.LAST_WRITE)
    rows = accepted.withColumn("_changed", ~state.eqNullSafe(F.lag(state).over(writes)))
    rows = rows.withColumns({c: F.first(c).over(writes) for c in S.FIRST_WRITE}).where("_changed")
    rows = rows.withColumn("version", F.row_number().over(writes).cast("long"))
    rows = rows.withColumn("known_to", F.lead("msg_time").over(writes))
    return rows.select("seq", *S.BUSINESS, "version", F.col("msg_time").alias("known_from"), "known_to")


def known_at(versions: DataFrame, seq: int | Column) -> DataFrame:
    """The bars as they stood once the message ``seq`` had been written."""
    past = versions.where(F.col("seq") <= seq)
    rest = [c for c in S.BUSINESS if c not in S.KEY]
    last = past.groupBy(*S.KEY).agg(F.max_by(F.struct(*rest), "seq").alias("_last"))
    return last.select(*S.KEY, "_last.*")

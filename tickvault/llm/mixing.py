"""Mix sources to target weights by taking documents a whole number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.storage import staged

#: Documents that one group of the reduction tree settles, on average.
FAN_IN = 64

#: What a document carries up the tree: its order, its chance of one more copy, and its columns.
ENTRY = "struct<size:bigint,rank:bigint,p:double,doc:struct<doc_id:bigint,source:string,source_size:bigint,target:double,copies:int>>"

#: One pivotal step between the document carried so far and the next one.  ``up`` words can
#: move to the next one and ``down`` words can come from it before one chance reaches 0 or 1.
#: The direction is drawn so that both chances keep their expected values.
PIVOT = f"""
aggregate(
  slice(entries, 2, size(entries)),
  named_struct('open', entries[0], 'done', cast(array() as array<{ENTRY}>)),
  (acc, x) -> aggregate(
    array(named_struct('c', acc.open, 'x', x,
                       'up', least(acc.open.size * acc.open.p, x.size - x.size * x.p),
                       'down', least(acc.open.size - acc.open.size * acc.open.p, x.size * x.p),
                       'u', pmod(xxhash64(acc.open.doc.doc_id, acc.open.rank, x.doc.doc_id, x.rank), 1000000007) / 1000000007D)),
    acc,
    (old, s) -> CASE
      WHEN s.u < coalesce(try_divide(s.down, s.up + s.down), 1D) AND s.c.size * s.c.p <= s.x.size - s.x.size * s.x.p THEN
        named_struct('open', {{x_up}}, 'done', array_append(old.done, {{c_out}}))
      WHEN s.u < coalesce(try_divide(s.down, s.up + s.down), 1D) THEN
        named_struct('open', {{c_up}}, 'done', array_append(old.done, {{x_in}}))
      WHEN s.c.size - s.c.size * s.c.p <= s.x.size * s.x.p THEN
        named_struct('open', {{x_down}}, 'done', array_append(old.done, {{c_in}}))
      ELSE
        named_struct('open', {{c_down}}, 'done', array_append(old.done, {{x_out}}))
    END
  )
)"""


def _with_chance(entry: str, chance: str) -> str:
    return f"named_struct('size', s.{entry}.size, 'rank', s.{entry}.rank, 'p', {chance}, 'doc', s.{entry}.doc)"


def _pivot() -> Column:
    return F.expr(
        PIVOT.format(
            x_up=_with_chance("x", "s.x.p + s.up / s.x.size"),
            c_up=_with_chance("c", "s.c.p - s.up / s.c.size"),
            x_down=_with_chance("x", "s.x.p - s.down / s.x.size"),
            c_down=_with_chance("c", "s.c.p + s.down / s.c.size"),
            c_out=_with_chance("c", "0D"),
            c_in=_with_chance("c", "1D"),
            x_out=_with_chance("x", "0D"),
            x_in=_with_chance("x", "1D"),
        )
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_copies: int) -> DataFrame:
    """(``source``, ``source_size``, ``documents``, ``target``): the words each source should give.

    Sources in code point order, null last, take the ``weights`` in turn and share
    all words by them.  No target exceeds ``max_copies`` times its source; what is
    left over is shared again among the others.  Sources reach their limit in the order of
    limit / weight, so running sums over that order find the last one that does.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), place + 1)
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * max_copies)
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    full = sources.withColumn("full", F.col("most") * sharing <= left * F.col("weight"))
    free_words = F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(everything)
    free_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most").cast("double")).otherwise(free_words * F.col("weight") / F.nullif(free_weight, F.lit(0)))
    return full.select("source", "source_size", "documents", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """How often the mix takes each document, so that sources meet their targets.

    Returns (``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``copies``, ``taken``) for every row of ``docs``.  A size is a number of words:
    runs of characters other than ASCII white space.  ``taken`` is ``copies`` times
    the size, and each source's sum misses its target by at most half a document.

    Each document of a source should be taken target / source size times.  The whole
    part is certain.  What remains is a chance, settled by pivotal rounding: two
    documents exchange expected words at random until the chance of one is 0 or 1,
    and the other goes on to the next.  Groups of about 64 documents do this on their own,
    and the one left open in each group goes up a tree of such groups.  Large documents
    come first, so that the last one open in a source is small; it is rounded to the
    nearer whole number.  The random numbers are hashes, so a rerun gives the same mix.

    Null and empty texts have size 0 and are taken 0 times.  A null source is a
    source.  Repeated rows are rows of their own.  An empty table gives an empty result.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), words.alias("size")), "sizes")
    targets = staged(source_targets(sizes, weights, max_copies), "targets")
    largest = targets.agg(F.max("documents")).first()[0] or 0
    levels = 1
    while FAN_IN**levels < largest:
        levels += 1
    rows = sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    share = F.coalesce(F.try_divide("t.target", "t.source_size"), F.lit(0.0))
    copies = F.when(F.col("d.size") > 0, F.floor(share)).otherwise(0).cast("int")
    doc = F.struct("d.doc_id", "d.source", "t.source_size", "t.target", copies.alias("copies"))
    entry = F.struct(
        F.col("d.size").alias("size"),
        F.xxhash64("d.doc_id", "d.size").alias("rank"),
        F.when(F.col("d.size") > 0, share - F.floor(share)).otherwise(0.0).alias("p"),
        doc.alias("doc"),
    )
    entries = rows.select(entry.cast(ENTRY).alias("entry"))
    settled = [entries.where("entry.p = 0")]
    unsettled = entries.where("entry.p > 0")
    for level in range(levels - 1, -1, -1):
        group = F.pmod(F.col("entry.rank"), F.lit(FAN_IN**level))
        groups = unsettled.groupBy(F.col("entry.doc.source").alias("source"), group.alias("part"))
        groups = groups.agg(F.sort_array(F.collect_list("entry"), asc=False).alias("entries"))
        result = staged(groups.select(_pivot().alias("r")), "settled")
        settled.append(result.select(F.explode("r.done").alias("entry")))
        unsettled = result.select(F.col("r.open").alias("entry"))
    nearest = F.round("entry.p").cast("double")
    settled.append(unsettled.withColumn("entry", F.col("entry").withField("p", nearest)))
    result = settled[0]
    for part in settled[1:]:
        result = result.union(part)
    result = result.select("entry.doc.*", "entry.size", F.col("entry.p").cast("int").alias("extra"))
    result = result.withColumn("copies", F.col("copies") + F.col("extra")).withColumn("taken", F.col("copies") * F.col("size"))
    return result.select("doc_id", "source", "size", "source_size", "target", "copies", "taken")

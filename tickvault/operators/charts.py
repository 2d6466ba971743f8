"""Figures that analysts and operators chart: day bars, indicators, gaps and feed delays.

A symbol may hold a large share of all bars, so nothing here sorts or gathers a
whole symbol in one task.  Bars are dealt by symbol and date, whose size the clock
bounds, and longer histories are cut into overlapping blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.clock import bar_micros_utc, bar_time, spelled, spelling
from tickvault.operators import live
from tickvault.operators.reports import with_positions

VALUES = ["open", "high", "low", "close", "volume"]

# Bars of an indicator's window, and bars of a symbol that one task handles together.
WINDOW_BARS = 20
RSI_BARS = 14
BLOCK_BARS = 100_000

# Accuracy of delay sketches: larger ones err less.
SKETCH_SIZE = 2000

SECOND = 1_000_000
HOUR = 3600 * SECOND


def timed_bars(stored: DataFrame) -> DataFrame:
    """Stored bars with a valid time, one per symbol and ``bar_time``, dealt by symbol and ``trade_date``.

    Several spellings of one time may be stored; the greatest text counts.
    """
    timed = stored.select("symbol", bar_time().alias("bar_time"), spelling().alias("_spelling"), *VALUES)
    dealt = timed.where("bar_time IS NOT NULL").withColumn("trade_date", F.to_date("bar_time"))
    dealt = dealt.repartition("symbol", "trade_date")
    chosen = [F.max_by(c, "_spelling").alias(c) for c in VALUES]
    one = dealt.groupBy("symbol", "trade_date", "bar_time").agg(*chosen, F.max("_spelling").alias("_spelling"))
    return one.withColumn("timestamp", spelled(F.col("bar_time"), F.col("_spelling"))).drop("_spelling")


def summary(time: str = "bar_time") -> list[Column]:
    """Aggregates that turn the bars of a period into one bar.

    The close of a bar may lie outside its stored high and low, so it counts for both.
    """
    return [
        F.min_by("open", time).alias("open"),
        F.max(F.greatest("high", "close")).alias("high"),
        F.min(F.least("low", "close")).alias("low"),
        F.max_by("close", time).alias("close"),
        F.count(F.lit(1)).alias("bars"),
        F.sum(F.col("volume").cast("long")).alias("volume"),
    ]


def changed_days(stored: DataFrame) -> DataFrame:
    """Per symbol and date: the day bar, the value traded and the change in percent from the symbol's day before."""
    value = F.sum(F.col("close") * F.col("volume")).cast("decimal(38,4)")
    days = timed_bars(stored).groupBy("symbol", "trade_date").agg(*summary(), value.alias("traded_value"))
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("trade_date")).cast("double")
    return days.withColumn("change_pct", F.when(before != 0, F.lit(100.0) * (F.col("close").cast("double") / before - 1)))


def daily_bars(stored: DataFrame) -> DataFrame:
    """Per symbol and date: the day bar, average traded price, change from the day before and rank by value."""
    vwap = F.when(F.col("volume") != 0, F.col("traded_value").cast("double") / F.col("volume"))
    return _ranked(changed_days(stored).withColumn("vwap", vwap)).select(
        "symbol", "trade_date", *VALUES[:4], "bars", "volume", "traded_value", "vwap", "change_pct", "value_rank"
    )


def window_bars(stored: DataFrame, minutes: int = 5) -> DataFrame:
    """Bars of ``minutes`` minutes (a divisor of 60) per symbol, from stored one-minute bars."""
    text = F.col("bar_time").cast("string")
    start = F.floor(F.substring(text, 15, 2).cast("int") / minutes) * minutes
    start = F.concat(F.substring(text, 1, 14), F.lpad(start.cast("string"), 2, "0"), F.lit(":00"))
    windows = timed_bars(stored).groupBy("symbol", "trade_date", start.alias("window_start")).agg(*summary())
    return windows.select("symbol", "window_start", *VALUES, "bars")


def _ranked(days: DataFrame) -> DataFrame:
    """Add ``value_rank`` within each date; a date holds every symbol, so positions come from a ranged sort."""
    placed = with_positions(days.withColumn("_down", -F.col("traded_value")), ["trade_date", "_down"], "_at").drop("_down")
    ties = placed.groupBy("trade_date", "traded_value").agg(F.min("_at").alias("_first"))
    dates = placed.groupBy("trade_date").agg(F.min("_at").alias("_start"))
    joined = placed.join(ties, ["trade_date", "traded_value"]).join(dates, "trade_date")
    return joined.withColumn("value_rank", F.col("_first") - F.col("_start") + 1)


def placed_bars(stored: DataFrame) -> DataFrame:
    """:func:`timed_bars` with ``_at``, each bar's place in its symbol's history, counted from 0.

    A place is the number of bars on earlier dates plus the place in the day, so no task
    gets a symbol's whole history.
    """
    bars = timed_bars(stored)
    in_day = F.row_number().over(Window.partitionBy("symbol", "trade_date").orderBy("bar_time"))
    dates = timed_bars(stored).groupBy("symbol", "trade_date").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    dates = dates.select("symbol", "trade_date", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    placed = bars.withColumn("_in_day", in_day).join(dates, ["symbol", "trade_date"])
    return placed.withColumn("_at", F.col("_before") + F.col("_in_day") - 1).drop("_before", "_in_day")


def in_blocks(placed: DataFrame, block: int, before: int, after: int = 0) -> DataFrame:
    """Deal bars to blocks of ``block`` places, ``_block``, each with copies of the bars up to ``before`` and ``after`` it.

    A bar's own block is its ``_home``.
    """
    home, within = F.floor(F.col("_at") / block), F.col("_at") % block
    copies = F.concat(
        F.array(home),
        F.when(within >= block - before, F.array(home + 1)).otherwise(F.array()),
        F.when(within < after, F.array(home - 1)).otherwise(F.array()),
    )
    return placed.withColumn("_home", home).withColumn("_block", F.explode(copies))


def moving_indicators(stored: DataFrame, block: int = BLOCK_BARS) -> DataFrame:
    """Moving average, channel and volatility over 20 bars, and the day's running average price, per bar.

    Blocks of ``block`` bars are handled apart, each with the 20 bars before it, so results
    do not depend on ``block``.
    """
    so_far = Window.partitionBy("symbol", "trade_date").orderBy("bar_time").rowsBetween(Window.unboundedPreceding, 0)
    shares = F.sum(F.col("volume").cast("long")).over(so_far)
    value = F.sum(F.col("close") * F.col("volume")).over(so_far)
    placed = placed_bars(stored).withColumn("day_vwap", F.when(shares != 0, value.cast("double") / shares))

    dealt = in_blocks(placed, block, WINDOW_BARS)
    order = Window.partitionBy("symbol", "_block").orderBy("_at")
    last = order.rowsBetween(1 - WINDOW_BARS, 0)
    before = F.lag("close").over(order).cast("double")
    dealt = dealt.withColumn("_return", F.when(before != 0, F.col("close").cast("double") / before - 1))
    full = F.col("_at") >= WINDOW_BARS - 1
    figures = {
        "sma_20": F.when(full, F.sum("close").over(last).cast("double") / WINDOW_BARS),
        "high_20": F.when(full, F.max("high").over(last)),
        "low_20": F.when(full, F.min("low").over(last)),
        "volatility_20": F.when(F.count("_return").over(last) == WINDOW_BARS, F.stddev_samp("_return").over(last)),
    }
    return dealt.withColumns(figures).where("_block = _home").select("symbol", "timestamp", *figures, "day_vwap")


def decaying_sums(dealt: DataFrame, values: dict[str, tuple[float, Column]], block: int) -> DataFrame:
    """Add sums that shrink by a factor with each bar before the bar's value is added, along each symbol's history.

    ``dealt`` has one row per bar in ``_block``; ``values`` gives each new column its factor, below 1, and what to add.
    Within a block a sum is that of values divided by their weights, times the weight of
    its end.  What earlier blocks leave shrinks with every bar since; after enough blocks it
    is less than the smallest double, and those need not be looked at.
    """
    place = F.col("_at") % block
    order = Window.partitionBy("symbol", "_block").orderBy("_at")
    rows = dealt.withColumns({f"_{n}": F.sum(x / F.pow(F.lit(keep), place)).over(order) * F.pow(F.lit(keep), place) for n, (keep, x) in values.items()})
    ends = rows.groupBy("symbol", "_block").agg(*(F.max_by(f"_{n}", "_at").alias(f"_end_{n}") for n in values))

    def left(name: str, keep: float) -> Column:
        reach = math.ceil(800 / -math.log(keep) / block)
        past = F.collect_list(f"_end_{name}").over(Window.partitionBy("symbol").orderBy("_block").rowsBetween(-reach, -1))
        return F.aggregate(past, F.lit(0.0), lambda total, end: total * keep**block + end)

    starts = ends.select("symbol", "_block", *(left(n, keep).alias(f"_start_{n}") for n, (keep, _) in values.items()))
    joined = rows.join(starts, ["symbol", "_block"])
    return joined.withColumns({n: F.col(f"_{n}") + F.col(f"_start_{n}") * F.pow(F.lit(keep), place + 1) for n, (keep, _) in values.items()})


def exponential_indicators(stored: DataFrame, block: int = 1000) -> DataFrame:
    """Exponential moving averages over 12 and 26 bars and the relative strength index over 14, per bar.

    An average begins with the first close, and those of gains and losses with the plain mean of the first
    14.  ``block`` bars are handled together, which changes no result; weights of more than a
    few thousand bars would leave the range of a double.
    """
    dealt = in_blocks(placed_bars(stored), block, 1)
    close, at = F.col("close").cast("double"), F.col("_at")
    change = F.col("close") - F.lag("close").over(Window.partitionBy("symbol", "_block").orderBy("_at"))
    dealt = dealt.withColumn("_change", F.coalesce(change.cast("double"), F.lit(0.0))).where("_block = _home")

    def average(bars: int) -> tuple[float, Column]:
        return 1 - 2 / (bars + 1), F.when(at == 0, close).otherwise(close * 2 / (bars + 1))

    # Until the mean of the first 14 is complete, nothing may shrink.
    early = F.pow(F.lit(13 / 14), F.least(at - RSI_BARS, F.lit(0)))
    moves = {"_gain": F.greatest("_change", F.lit(0.0)), "_loss": F.greatest(-F.col("_change"), F.lit(0.0))}
    sums = {"ema_12": average(12), "ema_26": average(26)} | {n: (13 / 14, x / RSI_BARS * early) for n, x in moves.items()}
    both = F.col("_gain") + F.col("_loss")
    rsi = F.when((at >= RSI_BARS) & (both > 0), 100 * F.col("_gain") / both)
    return decaying_sums(dealt, sums, block).select("symbol", "timestamp", "ema_12", "ema_26", rsi.alias("rsi_14"))


def price_outliers(stored: DataFrame, block: int = BLOCK_BARS, around: int = 10) -> DataFrame:
    """Prices that differ by more than 20% from the median close of their bar, the 10 before and the 10 after it."""
    dealt = in_blocks(placed_bars(stored), block, around, around)
    near = Window.partitionBy("symbol", "_block").orderBy("_at").rowsBetween(-around, around)
    closes = F.sort_array(F.collect_list("close").over(near))
    dealt = dealt.withColumn("_closes", closes).where("_block = _home")
    median = F.element_at("_closes", F.ceil(F.size("_closes") / 2).cast("int"))
    prices = F.inline(F.array(*(F.struct(F.lit(p).alias("field"), F.col(p).alias("price")) for p in VALUES[:4])))
    found = dealt.withColumn("median", median).select("symbol", "timestamp", "median", prices)
    distance = F.col("price") - F.col("median")
    far = found.where(F.abs(distance) * 5 > F.abs("median"))
    return far.select("symbol", "timestamp", "field", "price", "median", distance.cast("decimal(11,4)").alias("distance"))


def missing_minutes(stored: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Runs of market minutes in which a tracked symbol has no bar, per date.

    Market minutes are those in which any symbol has a bar.  They are numbered within
    each date; a jump in the numbers that a symbol has is a gap.  Every date
    gets a mark before its first and after its last minute, so gaps at the ends
    and dates without bars show up alike.
    """
    bars = stored.select("symbol", bar_time().alias("_time")).where("_time IS NOT NULL")
    bars = bars.select("symbol", F.substring(F.col("_time").cast("string"), 1, 16).alias("minute"))
    day = F.substring("minute", 1, 10)
    minutes = bars.select("minute").distinct().withColumn("day", day)
    order = Window.partitionBy("day").orderBy("minute")
    market = minutes.select(
        "day",
        "minute",
        F.row_number().over(order).alias("n"),
        F.lag("minute").over(order).alias("before"),
        F.lead("minute").over(order).alias("after"),
    )
    tracked = watchlist.select("symbol").distinct()
    held = bars.join(tracked, "symbol", "left_semi").distinct().join(market, "minute").select("symbol", "day", "n", "before", "after")

    none = F.lit(None).cast("string")
    ends = minutes.groupBy("day").agg(F.count("*").cast("int").alias("n"), F.min("minute").alias("first"), F.max("minute").alias("last"))
    opening = F.struct("day", F.lit(0).alias("n"), none.alias("before"), F.col("first").alias("after"))
    closing = F.struct("day", (F.col("n") + 1).alias("n"), F.col("last").alias("before"), none.alias("after"))
    # One array for the whole calendar: two marks for each date.
    calendar = ends.agg(F.flatten(F.collect_list(F.array(opening, closing))).alias("marks"))
    marks = tracked.withColumn("marks", calendar.scalar()).select("symbol", F.inline("marks"))

    along = Window.partitionBy("symbol", "day").orderBy("n")
    jumps = held.unionByName(marks).select(
        "symbol",
        F.lag("after").over(along).alias("first_minute"),
        F.col("before").alias("last_minute"),
        (F.col("n") - F.lag("n").over(along) - 1).cast("long").alias("minutes"),
    )
    return jumps.where("minutes > 0")


def feed_health(topic: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: messages, accepted ones, silent tracked symbols and delays of bars.

    A delay runs from a bar's time, taken as UTC, to its message's arrival.
    """
    arrived = F.unix_micros("msg_time")
    staged = live.live_stage(live.decode_messages(topic, keep=["msg_time"]))
    accepted = F.col("stage") == live.ACCEPTED
    seen = staged.select(
        F.timestamp_micros(arrived - F.pmod(arrived, F.lit(HOUR))).alias("hour"),
        accepted.alias("accepted"),
        F.when(accepted, F.col("symbol")).alias("symbol"),
        F.when(accepted, arrived - bar_micros_utc()).alias("delay"),
    ).checkpoint()
    hours = seen.groupBy("hour").agg(
        F.count("*").alias("messages"), F.count_if("accepted").alias("accepted"), (F.max("delay") / SECOND).alias("max_delay")
    )
    tracked = watchlist.select("symbol").distinct()
    heard = seen.select("hour", "symbol").distinct().join(tracked, "symbol", "left_semi")
    heard = heard.groupBy("hour").agg(F.count("*").alias("_heard"))
    delays = seen.where("delay IS NOT NULL").select("hour", "delay")
    ranks = exact_quantiles(delays, {"median_delay": (1, 2), "p95_delay": (95, 100)})
    silent = tracked.agg(F.count("*")).scalar() - F.coalesce("_heard", F.lit(0))
    joined = hours.join(heard, "hour", "left").join(ranks, "hour", "left").withColumn("silent_symbols", silent)
    return joined.select("hour", "messages", "accepted", "silent_symbols", "median_delay", "p95_delay", "max_delay")


def delay_summaries(topic: DataFrame) -> DataFrame:
    """One small summary of feed delays per UTC hour of arrival: ``hour``, ``delays`` and a sketch of their distribution.

    A sketch holds a few thousand delays however many there were.
    """
    staged = live.live_stage(live.decode_messages(topic, keep=["msg_time"])).where(F.col("stage") == live.ACCEPTED)
    arrived = F.unix_micros("msg_time")
    delays = staged.select(F.floor(arrived / HOUR).alias("hour"), (arrived - bar_micros_utc()).alias("delay")).where("delay IS NOT NULL")
    return delays.groupBy("hour").agg(F.count("*").alias("delays"), F.kll_sketch_agg_bigint("delay", SKETCH_SIZE).alias("sketch"))


def delay_profile(summaries: DataFrame) -> DataFrame:
    """Delay percentiles in seconds per UTC day and month, from stored summaries alone.

    Sketches merge, so any period can be asked.  Ranks are right to well within one percent.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("hour") / 24).cast("int"))
    periods = F.array(
        F.struct(F.lit("day").alias("period"), day.alias("period_start")),
        F.struct(F.lit("month").alias("period"), F.trunc(day, "month").alias("period_start")),
    )
    dealt = summaries.select("delays", "sketch", F.inline(periods))
    merged = dealt.groupBy("period", "period_start").agg(F.sum("delays").alias("delays"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    ranks = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    shares = (F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name) for name, rank in ranks.items())
    found = merged.select("period", "period_start", "delays", *shares)
    return found.withColumns({name: F.col(name) / SECOND for name in ranks})


def exact_quantiles(delays: DataFrame, shares: dict[str, tuple[int, int]]) -> DataFrame:
    """Per ``hour``, the smallest delay in seconds that a share (numerator, denominator) of delays does not exceed.

    Delays are counted by whole second to find the second that holds each rank, and
    only that second is counted by microsecond.  Counts combine before each
    shuffle, so an hour with very many messages needs no sort of them.
    """
    whole = F.floor(F.col("delay") / SECOND).alias("second")
    counts = delays.groupBy("hour", whole).agg(F.count("*").alias("n"))
    order = Window.partitionBy("hour").orderBy("second")
    counts = counts.withColumns({"upto": F.sum("n").over(order), "total": F.sum("n").over(Window.partitionBy("hour"))})
    wanted = F.array(
        *(
            F.struct(F.lit(name).alias("name"), F.floor((F.col("total") * top + bottom - 1) / bottom).alias("rank"))
            for name, (top, bottom) in shares.items()
        )
    )
    seconds = counts.select("hour", "second", (F.col("upto") - F.col("n")).alias("below"), "upto", F.inline(wanted))
    seconds = seconds.where("below < rank AND rank <= upto").select("hour", "second", "name", (F.col("rank") - F.col("below")).alias("rank"))
    fine = delays.groupBy("hour", whole, "delay").agg(F.count("*").alias("n")).join(seconds, ["hour", "second"])
    within = Window.partitionBy("hour", "name").orderBy("delay")
    reached = fine.withColumn("upto", F.sum("n").over(within)).where("upto >= rank")
    return reached.groupBy("hour").agg(
        *((F.min(F.when(F.col("name") == name, F.col("delay"))) / SECOND).alias(name) for name in shares)
    )

"""Point-in-time joins that stay linear and skew-safe.

Spark has no native as-of or interval join, and the obvious forms scale badly here: a join of
every cutoff to all earlier readings costs cutoffs x readings, and a window partitioned by device
puts a hot device (one house pill can hold a large share of all rows) into a single task.

The operators below work on fixed-width time buckets:

``asof``
    Latest (or earliest) event per probe row. Events in the probe's own bucket are found by a running
    maximum (or minimum) over the probes and events of one key and bucket; events in other buckets come
    from a per-bucket summary (a partial aggregation), carried on by a running maximum over the buckets
    of a key. That window holds one row per key and bucket, so its size is bounded by the time span, not
    by how many readings a device sends. Probes are never the broadcast side of a join: a grid is far
    larger than the table of batches that its size is estimated from.

``in_window``
    Events inside a per-row ``[lo, hi]`` interval. The interval side is exploded over the buckets
    it covers and equi-joined on ``(key, bucket)``, then filtered exactly.

``in_range``
    The same for a few long intervals, such as those of batches: events stay where they are, and the
    intervals are sent to them.

``band_pairs``
    Every pair of rows within a fixed distance in time, by bucketing on a multiple of the band width
    and exploding one side over the buckets that its band touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fermata.functions.expr import MICROS_PER_HOUR, add_micros, bucket_of, micros

HOUR = MICROS_PER_HOUR
DAY = 24 * HOUR


def _neighbours(probes: DataFrame, probe_key: str, probe_time: str, events: DataFrame, event_key: str,
                event_time: str, looks: list[tuple[dict[str, tuple[Column | None, list[str]]], bool, bool]],
                bucket: int, rank: str | None = None, close: tuple[str, int] | None = None) -> DataFrame:
    """Add the picks of several looks, each ``(picks, backward, strict)``, in one pass over probes and events.

    ``close`` names a column for the list of all events at most so many microseconds (less than a bucket) away.

    Probes and events are dealt out together by key and bucket, and each probe row travels whole, so its
    columns need not be joined back to it. Events travel as plain values, each once; picks are made of them after.
    """
    names = [n for picks, _, _ in looks for n in picks]
    reduces = {n: F.max if backward else F.min for picks, backward, _ in looks for n in picks}
    wanted = {name: pick for picks, _, _ in looks for name, pick in picks.items()}
    values = dict.fromkeys(v for _, vals in wanted.values() for v in vals)
    ev = events.select(
        F.col(event_key).alias("_asof_k"), F.col(event_time).alias("_asof_t"),
        *([F.col(rank).alias("_asof_r")] if rank else []), *[F.col(v).alias(f"_v_{v}") for v in values],
        *[cond.alias(f"_if_{name}") for name, (cond, _) in wanted.items() if cond is not None])
    ev = (ev.filter(F.col("_asof_k").isNotNull() & F.col("_asof_t").isNotNull())
          .withColumns({"_asof_b": bucket_of("_asof_t", bucket), "_asof_probe": F.lit(0)}))
    structs = {name: F.when((F.col("_asof_probe") == 0) & (F.lit(True) if cond is None else F.col(f"_if_{name}")), F.struct(
        F.col("_asof_r" if rank else "_asof_t").alias("t"), *[F.col(f"_v_{v}").alias(v) for v in vals]))
        for name, (cond, vals) in wanted.items()}
    pr = probes.withColumns({"_asof_k": F.col(probe_key), "_asof_t": F.col(probe_time),
                             "_asof_b": bucket_of(probe_time, bucket)})

    place = ["_asof_k", "_asof_b"]
    dealt, inside, carried = ev, [], []
    if close:  # events near the end of a bucket are also close to probes of the next one
        name, width = close
        ends = [bucket_of(add_micros(F.col("_asof_t"), d), bucket) for d in (-width, width)]
        dealt = ev.withColumn("_asof_b", F.explode(F.sequence(*ends)))
        w = Window.partitionBy(*place).orderBy(micros("_asof_t")).rangeBetween(-width, width)
        event = F.struct(F.col("_asof_t").alias("t"), *[F.col(f"_v_{v}").alias(v) for v in values])
        inside.append(F.collect_list(F.when(F.col("_asof_probe") == 0, event)).over(w).alias(name))
    rows = (pr.withColumn("_asof_probe", F.lit(1))
            .unionByName(dealt, allowMissingColumns=True).repartition(*place).withColumns(structs))
    for picks, backward, strict in looks:
        time, day = F.col("_asof_t"), F.col("_asof_b")
        # An event at the probe's own time counts when it is sorted before the probe.
        order = [time.asc() if backward else time.desc(),
                 F.col("_asof_probe").desc() if strict else F.col("_asof_probe").asc()]
        w = Window.partitionBy(*place).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        inside += [reduces[n](n).over(w).alias(f"_s_{n}") for n in picks]
        order = [day.asc() if backward else day.desc()]
        w = Window.partitionBy("_asof_k").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        carried += [reduces[n](n).over(w).alias(f"_c_{n}") for n in picks]
    found = rows.select(*probes.columns, *place, "_asof_probe", *inside).filter(F.col("_asof_probe") == 1)

    markers = pr.select(*place).filter(F.col("_asof_k").isNotNull() & F.col("_asof_b").isNotNull()).distinct()
    summary = (ev.withColumns(structs).select(*place, *names).unionByName(markers, allowMissingColumns=True)
               .groupBy(*place).agg(*[reduces[n](n).alias(n) for n in names]))
    # By its own time the nearest event is in the probe's bucket if there is one; by rank it may be in any.
    best = {n: F.coalesce if rank is None else F.greatest if reduces[n] is F.max else F.least for n in names}
    return (found.join(summary.select(*place, *carried), place, "left")
            .select(*probes.columns, *[best[n](f"_s_{n}", f"_c_{n}").alias(n) for n in names], *([close[0]] if close else [])))


def asof(probes: DataFrame, probe_key: str, probe_time: str, events: DataFrame, event_key: str,
         event_time: str, picks: dict[str, tuple[Column | None, list[str]]],
         direction: str = "backward", strict: bool = False, bucket: int = DAY,
         rank: str | None = None) -> DataFrame:
    """Add, per probe row, the nearest event on one side of ``probe_time`` with the same key.

    ``picks`` maps an output column to ``(condition, value columns)``: the column is a struct
    ``{t, values...}`` of the latest event at or before the probe time (``direction='backward'``)
    or the earliest at or after it (``'forward'``) among events meeting the condition, or NULL.
    ``strict`` excludes events at exactly the probe time. Event times must be unique per key for
    the value columns to be determined.

    ``rank`` names a second event time: of the events on the probe's side by ``event_time``, the one
    that is latest (or earliest) by ``rank`` is taken, with ``rank`` as ``t``. So ``event_time`` can say
    when an event became known, and ``rank`` when it happened.
    """
    return _neighbours(probes, probe_key, probe_time, events, event_key, event_time,
                       [(picks, direction == "backward", strict)], bucket, rank)


def around(probes: DataFrame, probe_key: str, probe_time: str, events: DataFrame, event_key: str,
           event_time: str, values: list[str], before: str, after: str, bucket: int = DAY,
           close: tuple[str, int] | None = None) -> DataFrame:
    """Add the latest event at or before the probe time as ``before`` and the earliest later one as ``after``.

    ``close``, a column name and a distance in microseconds, also adds the list of all events within that distance.
    """
    return _neighbours(probes, probe_key, probe_time, events, event_key, event_time,
                       [({before: (None, values)}, True, False), ({after: (None, values)}, False, True)], bucket, close=close)


def in_window(grid: DataFrame, grid_key: str, lo: str, hi: str, events: DataFrame, event_key: str,
              event_time: str, bucket: int = HOUR) -> DataFrame:
    """Inner join of each grid row to the events of its key with ``lo <= time <= hi``.

    Column names of ``grid`` and ``events`` must be disjoint. The join is a sort-merge join: size estimates
    don't see that the grid is exploded, so it would be sent whole to the driver as if it were small.
    """
    span = F.sequence(bucket_of(lo, bucket), bucket_of(hi, bucket))
    g = (grid.filter(F.col(lo) <= F.col(hi))
         .withColumn("_gb", F.explode(span)).hint("merge"))
    e = events.withColumn("_eb", bucket_of(event_time, bucket))
    cond = (F.col(grid_key) == F.col(event_key)) & (F.col("_gb") == F.col("_eb"))
    return (g.join(e, cond).filter(F.col(event_time).between(F.col(lo), F.col(hi)))
            .drop("_gb", "_eb"))


def in_range(ranges: DataFrame, range_key: str, lo: str, hi: str, events: DataFrame, event_key: str,
             event_time: str) -> DataFrame:
    """Inner join like :func:`in_window` for ``ranges`` that are few next to the events and few for each key.

    All ranges must fit in a task's memory: there may be millions, but not one for each cutoff.
    """
    cond = (F.col(range_key) == F.col(event_key)) & F.col(event_time).between(F.col(lo), F.col(hi))
    return events.join(F.broadcast(ranges), cond).select(*ranges.columns, *events.columns)


def band_pairs(left: DataFrame, left_key: str, left_time: str, right: DataFrame, right_key: str,
               right_time: str, width_micros: int) -> DataFrame:
    """Every pair of left and right rows with the same key at most ``width`` apart, ends included.

    Column names of ``left`` and ``right`` must be disjoint.
    """
    bucket = 6 * width_micros  # most rows then have all their partners in one bucket and are sent once
    ends = [bucket_of(add_micros(F.col(left_time), d), bucket) for d in (-width_micros, width_micros)]
    lft = left.withColumn("_lb", F.explode(F.sequence(*ends)))
    rgt = right.withColumn("_rb", bucket_of(right_time, bucket))
    cond = (F.col(left_key) == F.col(right_key)) & (F.col("_lb") == F.col("_rb"))
    close = F.abs(micros(left_time) - micros(right_time)) <= F.lit(width_micros)
    return lft.join(rgt, cond).filter(close).drop("_lb", "_rb")


def nearest(probes: DataFrame, probe_key: str, probe_time: str, events: DataFrame, event_key: str,
            event_time: str, values: list[str], name: str = "_near", upper: str | None = None,
            bucket: int = DAY) -> DataFrame:
    """Add the event nearest in time (either direction) as struct column ``name``.

    The previous event (at or before the probe time) wins ties. With ``upper``, events after that
    probe column are not candidates. Both neighbours come from :func:`around`.
    """
    both = around(probes, probe_key, probe_time, events, event_key, event_time, values, "_nb_prev", "_nb_next",
                  bucket=bucket)
    nxt = F.col("_nb_next")
    if upper is not None:
        nxt = F.when(F.col("_nb_next.t") <= F.col(upper), nxt)
    d_prev = micros(probe_time) - micros(F.col("_nb_prev.t"))
    d_next = micros(nxt.getField("t")) - micros(probe_time)
    chosen = (F.when(F.col("_nb_prev").isNull(), nxt)
              .when(nxt.isNull(), F.col("_nb_prev"))
              .when(d_next < d_prev, nxt)
              .otherwise(F.col("_nb_prev")))
    return both.withColumn(name, chosen).drop("_nb_prev", "_nb_next")

"""Monitoring and exploration reports over events and the churn table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenchurn.config import Calendar, DEFAULT_CALENDAR
from listenchurn.operators.features import window_index


def daily_activity(plays: DataFrame, downloads: DataFrame, approx: bool = False) -> DataFrame:
    """Per kind and event date: events and distinct users (every date, also outside the calendar)."""
    ev = (plays.select(F.lit("play").alias("kind"), "event_date", "uid")
          .unionByName(downloads.select(F.lit("down").alias("kind"), "event_date", "uid")))
    users = (F.greatest(F.approx_count_distinct("uid", 0.01), F.lit(1)) if approx
             else F.count_distinct("uid"))
    return ev.groupBy("kind", "event_date").agg(F.count(F.lit(1)).alias("events"), users.alias("users"))


def window_activity_totals(windowed_events: DataFrame) -> DataFrame:
    return windowed_events.groupBy("kind", "window").agg(F.count(F.lit(1)).alias("events"),
                                                         F.count_distinct("uid").alias("users"))


def cohort_retention(windowed_events: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Share of each first-play-window cohort that plays again in each later window.

    One aggregation per user builds the set of windows played as a bit mask;
    the cohort is its lowest window. A second, tiny aggregation counts users
    per (cohort, window), so no user-level join is needed.
    """
    n = len(cal.windows)
    per_user = (windowed_events.filter(F.col("kind") == "play")
                .groupBy("uid").agg(F.bit_or(F.expr("shiftleft(1, window - 1)")).alias("mask")))
    idx = list(range(1, n + 1))
    cohort = None
    for i in reversed(idx):
        bit = (F.col("mask").bitwiseAND(F.lit(1 << (i - 1)))) != 0
        cohort = F.when(bit, F.lit(i)) if cohort is None else F.when(bit, F.lit(i)).otherwise(cohort)
    tagged = per_user.withColumn("cohort", cohort)
    cells = tagged.select("cohort", F.explode(F.array(*[
        F.struct(F.lit(w).alias("window"),
                 ((F.col("mask").bitwiseAND(F.lit(1 << (w - 1)))) != 0).alias("active")) for w in idx
    ])).alias("c")).select("cohort", "c.*").filter(F.col("window") >= F.col("cohort"))
    out = cells.groupBy("cohort", "window").agg(F.count(F.lit(1)).alias("cohort_users"),
                                                F.count_if("active").alias("active_users"))
    return out.select("cohort", "window", "cohort_users", "active_users",
                      (F.col("active_users") / F.col("cohort_users")).alias("share"))


def activity_pattern_counts(windowed_events: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Users per (play pattern, download pattern): '1'/'0' per window, in window order."""
    idx = [w.index for w in cal.windows]
    k, w = F.col("kind"), F.col("window")
    aggs = []
    for kind in ("play", "down"):
        aggs += [F.bool_or((k == kind) & (w == i)).alias(f"{kind}{i}") for i in idx]
    per_user = windowed_events.groupBy("uid").agg(*aggs)
    pattern = lambda kind: F.concat(*[F.when(F.col(f"{kind}{i}"), F.lit("1")).otherwise(F.lit("0")) for i in idx])
    return (per_user.select(pattern("play").alias("play_pattern"), pattern("down").alias("down_pattern"))
            .groupBy("play_pattern", "down_pattern").agg(F.count(F.lit(1)).alias("users")))


def _stack_features(table: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    return table.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features
    ])).alias("kv")).select(*keep, "kv.*")


def feature_means_by_label(table: DataFrame, features: list[str]) -> DataFrame:
    """Mean of each feature among churned and among retained listeners (one pass)."""
    aggs = [F.count(F.lit(1)).alias("users")] + [F.avg(F.col(f).cast("double")).alias(f"m{i}")
                                                   for i, f in enumerate(features)]
    per_label = table.groupBy("label").agg(*aggs)
    return per_label.select("label", "users", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"m{i}").alias("mean")) for i, f in enumerate(features)
    ])).alias("m")).select("m.feature", "label", "users", "m.mean")


def feature_label_correlation(table: DataFrame, features: list[str]) -> DataFrame:
    """Pearson correlation of each feature with the label as 1.0 / 0.0; NULL when either is constant."""
    y = F.col("label").cast("double")
    aggs = [F.corr(F.col(f).cast("double"), y).alias(f"r{i}") for i, f in enumerate(features)]
    row = table.agg(*aggs)
    out = row.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"r{i}").alias("correlation")) for i, f in enumerate(features)
    ])).alias("r")).select("r.*")
    return out.select("feature", F.when(F.isnan("correlation"), F.lit(None).cast("double"))
                      .otherwise(F.col("correlation")).alias("correlation"))


def main_device(plays: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Per listener: the device with the most valid plays in the observation windows (ties: smallest name)."""
    from listenchurn.operators.features import windowed
    obs = windowed(plays, cal).filter(F.col("window").isin(cal.observed_indexes))
    per = obs.groupBy("uid", "device").agg(F.count(F.lit(1)).alias("plays"))
    # One row per listener: the most plays first, then the smallest device name.
    order = F.struct((-F.col("plays")).alias("p"), F.col("device").alias("d"))
    return per.groupBy("uid").agg(F.min_by("device", order).alias("device"))


def churn_by_device(table: DataFrame, devices: DataFrame) -> DataFrame:
    """Per main device: listeners, churned listeners and the churn share."""
    j = table.select("uid", "label").join(devices, "uid", "left").fillna({"device": ""})
    out = j.groupBy("device").agg(F.count(F.lit(1)).alias("listeners"), F.count_if("label").alias("churned"))
    return out.select("device", "listeners", "churned", (F.col("churned") / F.col("listeners")).alias("churn_share"))


def singer_loyalty(plays: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Per (uid, window): plays, distinct singers, and the share of plays of the most played singer.

    Plays are first counted per (uid, window, singer), which spreads a hot
    listener over tasks by singer; the second aggregation has one row per
    singer of a listener's window.
    """
    from listenchurn.operators.features import windowed
    per = windowed(plays, cal).groupBy("uid", "window", "singer").agg(F.count(F.lit(1)).alias("n"))
    g = per.groupBy("uid", "window").agg(F.sum("n").alias("plays"), F.count(F.lit(1)).alias("singers"),
                                         F.max("n").alias("top_plays"))
    return g.select("uid", "window", F.col("plays").cast("bigint").alias("plays"),
                    F.col("singers").cast("bigint").alias("singers"),
                    (F.col("top_plays") / F.col("plays")).alias("top_singer_share"))


#: The periods of `rolling_active_users`, in days up to and including the date.
PERIODS = {"dau": 1, "wau": 7, "mau": 30}


def rolling_active_users(plays: DataFrame, downloads: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Per day of the calendar: distinct users active that day, in 7 and in 30 days up to it, and the first by the last.

    After an active day, a user counts for the length of the period, or until
    the next active day takes over. So each active day adds one user where it
    starts to count and takes one away where it stops, and running sums of
    those few changes per date are the distinct counts.
    """
    active = plays.select("uid", "event_date").unionByName(downloads.select("uid", "event_date")).distinct()
    following = F.lead("event_date").over(Window.partitionBy("uid").orderBy("event_date"))

    def change(day, amounts: dict[str, int]):
        return F.struct(day.alias("event_date"), *[F.lit(amounts.get(p, 0)).cast("long").alias(p) for p in PERIODS])

    starts = change(F.col("event_date"), dict.fromkeys(PERIODS, 1))
    ends = [change(F.least(F.date_add("event_date", days), F.col("following")), {p: -1}) for p, days in PERIODS.items()]
    changes = (active.withColumn("following", following).select(F.explode(F.array(starts, *ends)).alias("c")).select("c.*")
               .groupBy("event_date").agg(*[F.sum(p).alias(p) for p in PERIODS]))
    days = active.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(cal.first_day), F.lit(cal.last_day))).alias("event_date"), *[F.lit(0).cast("long").alias(p) for p in PERIODS])
    # One row per date from here on.
    upto = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (changes.unionByName(days).groupBy("event_date").agg(*[F.sum(p).alias(p) for p in PERIODS])
               .select("event_date", *[F.sum(p).over(upto).alias(p) for p in PERIODS]))
    return (running.filter(F.col("event_date").between(F.lit(cal.first_day), F.lit(cal.last_day)))
            .withColumn("stickiness", F.when(F.col("mau") > 0, F.col("dau") / F.col("mau"))))


def survival_curve(tenures: DataFrame) -> DataFrame:
    """From rows of (tenure, label), label true for those lost at that tenure: the share that stays longer, by tenure.

    `survival` is the product, over all tenures so far, of the share of those
    still at risk that wasn't lost (Kaplan and Meier).
    """
    counts = tenures.groupBy("tenure").agg(F.count(F.lit(1)).alias("ended"), F.count_if("label").alias("churned"))
    # One row per tenure, so at most one for each day observed.
    later = Window.orderBy(F.desc("tenure")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = Window.orderBy("tenure").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.select("tenure", F.sum("ended").over(later).alias("at_risk"), "churned")
            .withColumn("survival", F.product(1 - F.col("churned") / F.col("at_risk")).over(upto)))


def listener_tenures(windowed_events: DataFrame, labels: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Days from each labelled listener's first event: to the last one if churned, else to the end of observation."""
    observed = (windowed_events.filter(F.col("window").isin(cal.observed_indexes)).groupBy("uid")
                .agg(F.min("event_date").alias("first"), F.max("event_date").alias("last")))
    end = F.when(F.col("label"), F.col("last")).otherwise(F.lit(cal.cutoff))
    return observed.join(labels, "uid").select(F.date_diff(end, "first").alias("tenure"), "label")


def download_follow_through(windowed_events: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Per window of a song's first download by a listener: how many such pairs the listener played before, then and after.

    The days on which a listener played and downloaded a song are bits of two
    numbers, so one aggregation matches both logs, and a listener with very many
    events is spread over tasks by song.
    """
    if (cal.last_day - cal.first_day).days > 62:
        raise ValueError("the days of a calendar must fit 63 bits")
    day = F.call_function("shiftleft", F.lit(1).cast("long"), F.date_diff("event_date", F.lit(cal.first_day)))
    days = lambda kind: F.coalesce(F.bit_or(F.when(F.col("kind") == kind, day)), F.lit(0).cast("long"))
    pairs = (windowed_events.groupBy("uid", "song_id")
             .agg(days("play").alias("played"), F.min(F.when(F.col("kind") == "down", F.col("event_date"))).alias("event_date"))
             .filter("event_date is not null")
             .select(window_index(F.col("event_date"), cal).alias("window"), "played", day.alias("day")))
    has = lambda bits: F.count_if(F.col("played").bitwiseAND(bits) != 0)
    return pairs.groupBy("window").agg(
        F.count(F.lit(1)).alias("pairs"), has(F.col("day") - 1).alias("played_before"), has(F.col("day")).alias("played_same_day"),
        has(F.bitwise_not(F.col("day") * 2 - 1)).alias("played_after"), F.count_if(F.col("played") == 0).alias("never_played"))

"""Window assignment, per-window engagement features and the churn table.

Plan shape: events are tagged with their window by one CASE expression (the
windows have unequal lengths, so `F.window` cannot express them), then
aggregated once per log and (uid, window) with partial aggregation before the
shuffle. The distinct counts are an Expand over (uid, window, value), which
spreads a hot uid over many tasks. The wide table
is a second, small aggregation by uid over the union of both logs' window
features, so the play and download tables need no join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenchurn.config import Calendar, DEFAULT_CALENDAR, PERC_DECIMALS


def window_index(day: Column, cal: Calendar = DEFAULT_CALENDAR) -> Column:
    """The index of the window holding `day`, or NULL when it is in none."""
    expr = None
    for w in cal.windows:
        cond = day.between(F.lit(w.start), F.lit(w.end))
        expr = F.when(cond, F.lit(w.index)) if expr is None else expr.when(cond, F.lit(w.index))
    return expr


def assign_windows(plays: DataFrame, downloads: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Valid plays and downloads tagged with their window; other dates are dropped."""
    p = plays.select(F.lit("play").alias("kind"), "uid", "event_date",
                     window_index(F.col("event_date"), cal).alias("window"),
                     "song_id", "singer", "play_time", "song_length")
    d = downloads.select(F.lit("down").alias("kind"), "uid", "event_date",
                         window_index(F.col("event_date"), cal).alias("window"),
                         "song_id", "singer", F.lit(None).cast("bigint").alias("play_time"),
                         F.lit(None).cast("bigint").alias("song_length"))
    return p.unionByName(d).filter(F.col("window").isNotNull())


def windowed(events: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """One log's events with their window, dropping dates outside the calendar."""
    return (events.filter(F.col("event_date").between(F.lit(cal.first_day), F.lit(cal.last_day)))
            .withColumn("window", window_index(F.col("event_date"), cal))
            .filter(F.col("window").isNotNull()))


def completion() -> Column:
    """The share of the song played, capped at 1 (song_length is positive)."""
    return F.least(F.col("play_time") / F.col("song_length"), F.lit(1.0))


def play_window_features(plays: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Per (uid, window): plays, mean completion, distinct songs and singers, seconds, last date.

    A play is counted once with its song and once with its singer. Two distinct
    counts in one aggregation would make three rows of it and take more memory.
    """
    keys = ["uid", "window"]
    values = (windowed(plays, cal).select(*keys, "song_id", "singer", completion().alias("share"), "play_time", "event_date")
              .groupingSets([[*keys, "song_id"], [*keys, "singer"]], *keys, "song_id", "singer").agg(
                  (F.grouping("song_id") == 0).alias("by_song"), F.count(F.lit(1)).alias("plays"), F.sum("share").alias("share"),
                  F.sum("play_time").alias("seconds"), F.max("event_date").alias("day")))

    def total(measure: str) -> Column:
        return F.sum(F.when(F.col("by_song"), F.col(measure)))

    return values.groupBy(*keys).agg(
        total("plays").alias("play_freq"),
        (total("share") / total("plays")).alias("play_perc"),
        F.count("song_id").alias("play_songs"),
        F.count("singer").alias("play_singers"),
        total("seconds").alias("play_sum"),
        F.max("day").alias("last_play"),
    )


def approx_play_window_features(plays: DataFrame, cal: Calendar = DEFAULT_CALENDAR,
                                rsd: float = 0.01) -> DataFrame:
    """As play_window_features with distinct counts from HyperLogLog sketches of relative error `rsd`: no Expand, one shuffle.

    A sketch of few values is as small as they are, so the many listeners with few songs cost little.
    """
    def distinct(values: Column) -> Column:
        return F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg(values, math.ceil(2 * math.log2(1.04 / rsd)))), F.lit(1))

    return (windowed(plays, cal).groupBy("uid", "window").agg(
        F.count(F.lit(1)).alias("play_freq"),
        F.avg(completion()).alias("play_perc"),
        distinct(F.col("song_id")).alias("play_songs"),
        distinct(F.concat("singer", F.lit("."))).alias("play_singers"),  # a sketch skips empty texts
        F.sum("play_time").alias("play_sum"),
        F.max("event_date").alias("last_play"),
    ))


def download_window_features(downloads: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Per (uid, window): downloads, distinct singers, last date."""
    return (windowed(downloads, cal).groupBy("uid", "window").agg(
        F.count(F.lit(1)).alias("down_freq"),
        F.count_distinct("singer").alias("down_singers"),
        F.max("event_date").alias("last_down"),
    ))


def _long_features(play_feats: DataFrame, down_feats: DataFrame) -> DataFrame:
    """Both logs' window features in one long table tagged by kind."""
    p = play_feats.select(F.lit("play").alias("kind"), "uid", "window",
                          F.col("play_freq").alias("freq"), F.col("play_perc").alias("perc"),
                          F.col("play_songs").alias("songs"), F.col("play_singers").alias("singers"),
                          F.col("play_sum").alias("seconds"), F.col("last_play").alias("last"))
    d = down_feats.select(F.lit("down").alias("kind"), "uid", "window",
                          F.col("down_freq").alias("freq"), F.lit(None).cast("double").alias("perc"),
                          F.lit(None).cast("bigint").alias("songs"), F.col("down_singers").alias("singers"),
                          F.lit(None).cast("bigint").alias("seconds"), F.col("last_down").alias("last"))
    return p.unionByName(d)


def _pick(kind: str, window: int, col: str) -> Column:
    return F.max(F.when((F.col("kind") == kind) & (F.col("window") == window), F.col(col)))


def _any(kind: str, windows: list[int]) -> Column:
    return F.bool_or((F.col("kind") == kind) & F.col("window").isin(windows))


def _last(kind: str, windows: list[int]) -> Column:
    return F.max(F.when((F.col("kind") == kind) & F.col("window").isin(windows), F.col("last")))


def _wide_aggregates(cal: Calendar, kinds: tuple[str, ...]) -> list[Column]:
    obs = cal.observed_indexes
    lab = [cal.label.index]
    aggs: list[Column] = []
    if "play" in kinds:
        for w in cal.observation:
            aggs += [_pick("play", w.index, "freq").alias(f"_pf{w.index}"),
                     _pick("play", w.index, "perc").alias(f"_pp{w.index}"),
                     _pick("play", w.index, "songs").alias(f"_ps{w.index}"),
                     _pick("play", w.index, "singers").alias(f"_pg{w.index}"),
                     _pick("play", w.index, "seconds").alias(f"_pt{w.index}")]
        aggs += [_any("play", obs).alias("_play_obs"), _any("play", lab).alias("_play_lab"),
                 _last("play", obs).alias("_play_last")]
    if "down" in kinds:
        for w in cal.observation:
            aggs += [_pick("down", w.index, "freq").alias(f"_df{w.index}"),
                     _pick("down", w.index, "singers").alias(f"_dg{w.index}")]
        aggs += [_any("down", obs).alias("_down_obs"), _any("down", lab).alias("_down_lab"),
                 _last("down", obs).alias("_down_last")]
    return aggs


def _zero(name: str, cast: str = "bigint") -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast(cast)


def _play_wide_cols(cal: Calendar, round_perc: bool) -> list[Column]:
    cols: list[Column] = []
    for w in cal.observation:
        perc = F.coalesce(F.col(f"_pp{w.index}"), F.lit(0.0))
        if round_perc:
            perc = F.round(perc, PERC_DECIMALS)
        cols += [_zero(f"_pf{w.index}").alias(f"play_freq_{w.suffix}"),
                 perc.alias(f"play_perc_{w.suffix}"),
                 _zero(f"_ps{w.index}").alias(f"play_songs_{w.suffix}"),
                 _zero(f"_pg{w.index}").alias(f"play_singers_{w.suffix}"),
                 _zero(f"_pt{w.index}").alias(f"play_sum_{w.suffix}")]
    cols.append(F.datediff(F.lit(cal.cutoff), F.col("_play_last")).cast("bigint").alias("days_from_lastplay"))
    return cols


def _down_wide_cols(cal: Calendar, default_recency: bool) -> list[Column]:
    cols: list[Column] = []
    for w in cal.observation:
        cols += [_zero(f"_df{w.index}").alias(f"down_freq_{w.suffix}"),
                 _zero(f"_dg{w.index}").alias(f"down_singers_{w.suffix}")]
    days = F.datediff(F.lit(cal.cutoff), F.col("_down_last")).cast("bigint")
    if default_recency:
        days = F.coalesce(days, F.lit(cal.no_download_recency).cast("bigint"))
    cols.append(days.alias("days_from_lastdown"))
    return cols


def play_wide(play_feats: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """One row per listener observed playing: 5 measures x 3 windows, recency, play_label."""
    long = play_feats.select(F.lit("play").alias("kind"), "uid", "window",
                             F.col("play_freq").alias("freq"), F.col("play_perc").alias("perc"),
                             F.col("play_songs").alias("songs"), F.col("play_singers").alias("singers"),
                             F.col("play_sum").alias("seconds"), F.col("last_play").alias("last"))
    g = long.groupBy("uid").agg(*_wide_aggregates(cal, ("play",)))
    return (g.filter(F.col("_play_obs"))
            .select("uid", *_play_wide_cols(cal, round_perc=False),
                    (~F.col("_play_lab")).alias("play_label")))


def download_wide(down_feats: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """One row per listener observed downloading: 2 measures x 3 windows, recency, down_label."""
    obs = cal.observed_indexes
    lab = cal.label.index
    aggs = []
    for w in cal.observation:
        aggs += [F.max(F.when(F.col("window") == w.index, F.col("down_freq"))).alias(f"_df{w.index}"),
                 F.max(F.when(F.col("window") == w.index, F.col("down_singers"))).alias(f"_dg{w.index}")]
    aggs += [F.bool_or(F.col("window").isin(obs)).alias("_down_obs"),
             F.bool_or(F.col("window") == lab).alias("_down_lab"),
             F.max(F.when(F.col("window").isin(obs), F.col("last_down"))).alias("_down_last")]
    g = down_feats.groupBy("uid").agg(*aggs)
    return (g.filter(F.col("_down_obs"))
            .select("uid", *_down_wide_cols(cal, default_recency=False),
                    (~F.col("_down_lab")).alias("down_label")))


def activity_table(play_feats: DataFrame, down_feats: DataFrame, cal: Calendar = DEFAULT_CALENDAR,
                   round_perc: bool = False, keep_flags: bool = False) -> DataFrame:
    """The play table with the download table attached, for listeners observed playing.

    Equivalent to play_wide LEFT JOIN download_wide with missing counts 0 and
    missing recency `cal.no_download_recency`, computed as one aggregation.
    """
    g = _long_features(play_feats, down_feats).groupBy("uid").agg(*_wide_aggregates(cal, ("play", "down")))
    down_label = F.when(F.col("_down_obs"), ~F.coalesce(F.col("_down_lab"), F.lit(False)))
    extra = [F.col("_down_lab")] if keep_flags else []
    return (g.filter(F.col("_play_obs"))
            .select("uid", *_play_wide_cols(cal, round_perc), *_down_wide_cols(cal, default_recency=True),
                    (~F.col("_play_lab")).alias("play_label"), down_label.alias("down_label"), *extra))


def churn_label(play_label: Column, down_label: Column) -> Column:
    """Churned when inactive in the labelling window in both logs.

    A listener without observed downloads counts as inactive in downloads,
    even one whose only downloads fall in the labelling window.
    """
    return play_label & F.coalesce(down_label, F.lit(True))


LABEL_RULES = ("as_computed", "any_activity")


def churn_table(play_feats: DataFrame, down_feats: DataFrame, cal: Calendar = DEFAULT_CALENDAR,
                label_rule: str = "as_computed") -> DataFrame:
    """The labelled modelling table: uid, 23 features in table order, label.

    label_rule 'as_computed' combines the two inactivity flags as above;
    'any_activity' labels churned only a listener with no play and no
    download at all in the labelling window.
    """
    if label_rule not in LABEL_RULES:
        raise ValueError(f"label_rule must be one of {LABEL_RULES}")
    t = activity_table(play_feats, down_feats, cal, round_perc=True, keep_flags=True)
    label = (churn_label(F.col("play_label"), F.col("down_label")) if label_rule == "as_computed"
             else F.col("play_label") & ~F.coalesce(F.col("_down_lab"), F.lit(False)))
    return t.select(*[c for c in t.columns if c not in ("play_label", "down_label", "_down_lab")],
                    label.alias("label"))


def observed_users(windowed_events: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Per kind and uid active in an observation window: which windows."""
    obs = cal.observed_indexes
    aggs = [F.bool_or(F.col("window") == w.index).alias(f"in_{w.suffix}") for w in cal.observation]
    return (windowed_events.filter(F.col("window").isin(obs))
            .groupBy("kind", "uid").agg(*aggs))


def _per_kind_user(windowed_events: DataFrame, cal: Calendar) -> DataFrame:
    obs = cal.observed_indexes
    return windowed_events.groupBy("kind", "uid").agg(
        F.bool_or(F.col("window").isin(obs)).alias("_obs"),
        F.bool_or(F.col("window") == cal.label.index).alias("_lab"),
        F.max(F.when(F.col("window").isin(obs), F.col("event_date"))).alias("_last"))


def label_window_join(windowed_events: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Per observed (kind, uid): active in the labelling window?"""
    return (_per_kind_user(windowed_events, cal).filter(F.col("_obs"))
            .select("kind", "uid", F.col("_lab").alias("active_4th")))


def recency(windowed_events: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Per observed (kind, uid): days from the last observed event to the cutoff."""
    return (_per_kind_user(windowed_events, cal).filter(F.col("_obs"))
            .select("kind", "uid", F.datediff(F.lit(cal.cutoff), F.col("_last")).cast("bigint")
                    .alias("days_from_last")))


def _per_user_flags(windowed_events: DataFrame, cal: Calendar) -> DataFrame:
    obs = cal.observed_indexes
    lab = cal.label.index
    k, w = F.col("kind"), F.col("window")
    return windowed_events.groupBy("uid").agg(
        F.bool_or((k == "play") & w.isin(obs)).alias("_play_obs"),
        F.bool_or((k == "play") & (w == lab)).alias("_play_lab"),
        F.bool_or((k == "down") & w.isin(obs)).alias("_down_obs"),
        F.bool_or((k == "down") & (w == lab)).alias("_down_lab"))


def inactivity_flags(windowed_events: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Per listener observed playing: no play, and no download, in the labelling window."""
    return (_per_user_flags(windowed_events, cal).filter(F.col("_play_obs"))
            .select("uid", (~F.col("_play_lab")).alias("play_label"),
                    F.when(F.col("_down_obs"), ~F.col("_down_lab")).alias("down_label")))


def churn_labels(windowed_events: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Per listener observed playing: the churn label as computed from both flags."""
    f = inactivity_flags(windowed_events, cal)
    return f.select("uid", churn_label(F.col("play_label"), F.col("down_label")).alias("label"))


def churn_label_any_activity(windowed_events: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Churned only when the listener neither played nor downloaded in the labelling window."""
    return (_per_user_flags(windowed_events, cal).filter(F.col("_play_obs"))
            .select("uid", (~F.col("_play_lab") & ~F.col("_down_lab")).alias("label")))


def join_wide_tables_sql(play_wide_df: DataFrame, download_wide_df: DataFrame,
                         cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """play_wide LEFT JOIN download_wide through Spark SQL over temporary views.

    Missing download counts become 0, missing recency `cal.no_download_recency`.
    The view names are unique per call, so concurrent callers do not collide.
    """
    import uuid
    spark = play_wide_df.sparkSession
    tag = uuid.uuid4().hex[:12]
    a, b = f"play_wide_{tag}", f"download_wide_{tag}"
    play_wide_df.createOrReplaceTempView(a)
    download_wide_df.createOrReplaceTempView(b)
    play_cols = ", ".join(f"A.{c}" for c in [*_names(cal, "play"), "days_from_lastplay"])
    down_cols = ", ".join(f"COALESCE(B.{c}, 0) AS {c}" for c in _names(cal, "down"))
    return spark.sql(f"""
        SELECT A.uid, {play_cols}, {down_cols},
               COALESCE(B.days_from_lastdown, {int(cal.no_download_recency)}) AS days_from_lastdown,
               A.play_label, B.down_label
        FROM {a} A LEFT JOIN {b} B ON A.uid = B.uid""")


def _names(cal: Calendar, kind: str) -> list[str]:
    from listenchurn.config import DOWNLOAD_MEASURES, PLAY_MEASURES
    measures = PLAY_MEASURES if kind == "play" else DOWNLOAD_MEASURES
    return [f"{m}_{w.suffix}" for w in cal.observation for m in measures]

"""Reports on the shared sentiment topic. All dates and times refer to when a post was scored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.measures import positive_share, score_date
from postpulse.functions.places import ELECTORAL_VOTES, electoral_votes
from postpulse.functions.times import SECONDS_PER_HOUR, epoch_seconds
from postpulse.operators.messages import aggregate_scores
from postpulse.sources.scratch import pin
from postpulse.sources.warehouse import Warehouse


def _load_score_totals(
    spark: SparkSession, data_dir: str, *group_cols: Column | str
) -> DataFrame:
    return aggregate_scores(
        Warehouse(spark, data_dir).read("sentiment_messages"), *group_cols
    )


def sentiment_by_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write score counts, positive share and volume share by subject and state."""
    totals = _load_score_totals(spark, data_dir, "name", "state")
    volume_share = F.col("scores") / F.sum("scores").over(Window.partitionBy("name"))
    report = totals.select("*", positive_share(), volume_share.alias("volume_share"))
    return Warehouse(spark, data_dir, out_dir).save("sentiment_by_state", report)


def state_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top subject by positive share, with its lead and the lead's z-score."""
    totals = _load_score_totals(spark, data_dir, "state", "name").filter(
        "state IS NOT NULL"
    )
    totals = totals.select("*", positive_share())
    order_cols = [F.desc("positive_share"), F.desc("scores"), "name"]
    rank_window = Window.partitionBy("state").orderBy(*order_cols)
    leaders = totals.select(
        "*",
        F.row_number().over(rank_window).alias("place"),
        F.lead(F.struct(*totals.columns)).over(rank_window).alias("second"),
    ).filter("place = 1")

    share_gap = F.col("positive_share") - F.col("second.positive_share")
    pooled_share = F.expr("(positives + second.positives) / (scores + second.scores)")
    standard_error = F.sqrt(
        pooled_share * (1 - pooled_share) * F.expr("1 / scores + 1 / second.scores")
    )
    return leaders.select(
        "state",
        F.col("name").alias("leader"),
        F.col("second.name").alias("runner_up"),
        F.col("positive_share").alias("leader_share"),
        share_gap.alias("share_gap"),
        F.try_divide(share_gap, standard_error).alias("z_score"),
    )


def electoral_projection(
    spark: SparkSession, data_dir: str, safe_z: float = 1.96
) -> DataFrame:
    """Project states and electoral votes per subject, assuming each state's leader wins it.

    A state is safe if its lead has a z-score of at least ``safe_z``. DC is excluded.
    """
    leaders = state_leaders(spark, data_dir).withColumn(
        "votes", electoral_votes(F.col("state"))
    )
    is_safe = F.col("z_score") >= safe_z
    return (
        leaders.filter("votes IS NOT NULL")
        .groupBy(F.col("leader").alias("name"))
        .agg(
            F.count("*").alias("states"),
            F.sum("votes").alias("electoral_votes"),
            F.count_if(is_safe).alias("safe_states"),
            F.sum(F.when(is_safe, F.col("votes")).otherwise(0)).alias("safe_votes"),
            (F.sum("votes") / sum(ELECTORAL_VOTES.values())).alias("vote_share"),
        )
    )


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and rolling seven-day sentiment per subject, including days with no scores."""
    daily_totals = pin(_load_score_totals(spark, data_dir, "name", score_date()))
    date_range = F.sequence(F.min("score_date"), F.max("score_date")).alias("span")
    calendar = (
        daily_totals.groupBy("name")
        .agg(date_range)
        .select("name", F.explode("span").alias("score_date"))
    )
    week_window = Window.partitionBy("name").orderBy("score_date").rowsBetween(-6, 0)
    week_share = F.try_divide(
        F.sum("positives").over(week_window), F.sum("scores").over(week_window)
    )
    filled = calendar.join(daily_totals, ["name", "score_date"], "left").fillna(0)
    return filled.select("*", positive_share(), week_share.alias("week_share"))


def sentiment_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a cube of score totals over subject, state and day.

    ``total_level`` is a bitmask of the rolled-up dimensions: 4 for subject, 2 for state, 1 for day.
    """
    dimensions = ["name", "state", "score_date"]
    base_totals = _load_score_totals(spark, data_dir, "name", "state", score_date())
    totals = base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("total_level"),
        F.sum("scores").alias("scores"),
        F.sum("positives").alias("positives"),
    )
    report = totals.select(
        "total_level", *dimensions, "scores", "positives", positive_share()
    )
    return Warehouse(spark, data_dir, out_dir).save("sentiment_rollup", report)


def weekly_state_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by absolute change in a subject's share between consecutive calendar weeks."""
    week_start = F.trunc(score_date(), "week").alias("week_start")
    weekly_totals = _load_score_totals(
        spark, data_dir, "name", "state", week_start
    ).filter("state IS NOT NULL")
    weekly_totals = weekly_totals.select("*", positive_share())
    lag_window = Window.partitionBy("name", "state").orderBy("week_start")
    previous_week = F.lag(F.struct("week_start", "scores", "positive_share")).over(
        lag_window
    )
    swings = (
        weekly_totals.withColumn("before", previous_week)
        .filter("datediff(week_start, before.week_start) = 7")
        .selectExpr(
            "name",
            "state",
            "week_start",
            "scores",
            "before.scores AS previous_scores",
            "positive_share - before.positive_share AS swing",
        )
    )
    # Round to nine decimals so floating-point noise does not break ties between equal swings.
    abs_swing = F.round(F.abs("swing"), 9)
    rank_window = Window.partitionBy("name", "week_start").orderBy(
        abs_swing.desc(), "state"
    )
    return swings.withColumn("swing_rank", F.row_number().over(rank_window))


def state_lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a state had a new leader by cumulative positive share."""
    daily_totals = pin(
        _load_score_totals(spark, data_dir, "state", "name", score_date()).filter(
            "state IS NOT NULL"
        )
    )
    # From its first score onward, a subject is ranked on every day the state has any scores.
    first_dates = daily_totals.groupBy("state", "name").agg(
        F.min("score_date").alias("since")
    )
    subject_dates = (
        daily_totals.select("state", "score_date").distinct().join(first_dates, "state")
    )
    running_window = Window.partitionBy("state", "name").orderBy("score_date")
    cumulative_shares = (
        subject_dates.filter("score_date >= since")
        .join(daily_totals, ["state", "name", "score_date"], "left")
        .withColumn(
            "share",
            F.sum("positives").over(running_window)
            / F.sum("scores").over(running_window),
        )
    )
    leaders = cumulative_shares.groupBy("state", "score_date").agg(
        F.min_by("name", F.struct(-F.col("share"), "name")).alias("leader"),
        F.max("share").alias("leader_share"),
    )
    previous_leader = F.lag("leader").over(
        Window.partitionBy("state").orderBy("score_date")
    )
    return leaders.select(
        "state",
        "score_date",
        "leader",
        previous_leader.alias("previous_leader"),
        "leader_share",
    ).filter("leader IS DISTINCT FROM previous_leader")


def volume_spikes(
    spark: SparkSession,
    data_dir: str,
    baseline_hours: int = 24,
    factor: float = 3.0,
    min_scores: int = 5,
) -> DataFrame:
    """Return hours above ``factor`` times a subject's trailing average volume, with sentiment."""
    hour_start = F.window("scored_at", "1 hour")["start"].alias("hour_start")
    epoch_hour = (epoch_seconds(F.col("hour_start")) / SECONDS_PER_HOUR).cast("long")
    hourly_totals = _load_score_totals(spark, data_dir, "name", hour_start).withColumn(
        "hour", epoch_hour
    )
    subject_window = Window.partitionBy("name").orderBy("hour")
    trailing_volume = F.sum("scores").over(
        subject_window.rangeBetween(-baseline_hours, -1)
    )
    with_baseline = hourly_totals.select(
        "*",
        F.coalesce(trailing_volume, F.lit(0)).alias("recent"),
        (F.col("hour") - F.min("hour").over(subject_window) >= baseline_hours).alias(
            "has_baseline"
        ),
    )
    is_spike = F.col("scores") * baseline_hours > F.col("recent") * factor
    spikes = with_baseline.filter(
        F.col("has_baseline") & is_spike & (F.col("scores") >= min_scores)
    )
    baseline = (F.col("recent") / baseline_hours).alias("baseline")
    return spikes.select("name", "hour_start", "scores", baseline, positive_share())

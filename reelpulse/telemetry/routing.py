"""Match message topics against many subscription filters and summarize the traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.topics import is_valid_filter, levels
from reelpulse.operators.joins import join_lookup


def with_matching_filters(topics_df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Return each row of ``topics_df`` once per applicable wildcard pattern, with that pattern's matching ``topic_filter``.

    A filter's pattern records which levels are ``+`` and whether it ends in ``#``. Even many filters share few patterns,
    so callers can equi-join on the filter string instead of testing every topic against every filter.
    """
    fixed_levels = F.array_remove(levels("topic_filter"), "#")
    pattern = F.struct(
        F.transform(fixed_levels, lambda level: level == "+").alias("wild"),
        F.col("topic_filter").endswith("#").alias("open_ended"),
    )
    patterns_df = (
        filters_df.filter(is_valid_filter(F.col("topic_filter")))
        .groupBy(F.size(fixed_levels).alias("depth"))
        .agg(F.collect_set(pattern).alias("shapes"))
        .withColumn("shallowness", -F.col("depth"))
    )

    topic_levels = F.col("levels")
    open_ended = F.col("open_ended")
    literal_levels = F.transform(
        "wild",
        lambda is_wildcard, index: F.when(~is_wildcard, F.get(topic_levels, index)),
    )
    candidate_filter = F.array_join(
        F.when(open_ended, F.array_append(literal_levels, "#")).otherwise(
            literal_levels
        ),
        "/",
        "+",
    )
    depth_matches = open_ended | (F.col("depth") == F.size(topic_levels))
    is_reserved_match = (
        F.col("topic").startswith("$") & F.get(literal_levels, 0).isNull()
    )
    has_literal_wildcard = F.exists(
        literal_levels, lambda level: level.isNotNull() & level.isin("+", "#")
    )
    topic_depths_df = topics_df.withColumn("levels", levels("topic")).withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size(topic_levels)))
    )
    return (
        join_lookup(topic_depths_df, patterns_df, ["depth"], "shallowness")
        .select(*topic_depths_df.columns, F.inline("shapes"))
        .filter(depth_matches & ~is_reserved_match & ~has_literal_wildcard)
        .select(*topics_df.columns, candidate_filter.alias("topic_filter"))
    )


def build_routing_report(messages_df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Report each filter's validity, matching message and distinct topic counts, and last matching ``arrival_seq``."""
    topics_df = messages_df.groupBy("topic").agg(
        F.count("*").alias("messages"), F.max("arrival_seq").alias("arrival_seq")
    )
    filter_stats_df = (
        with_matching_filters(topics_df, filters_df)
        .groupBy("topic_filter")
        .agg(
            F.sum("messages").alias("messages"),
            F.count("*").alias("topics"),
            F.max("arrival_seq").alias("last_arrival_seq"),
        )
    )
    is_valid = is_valid_filter(F.col("topic_filter"))
    report_df = filters_df.join(
        filter_stats_df.filter(is_valid), "topic_filter", "left"
    ).fillna(0, ["messages", "topics"])
    return report_df.select(
        "filter_id", is_valid.alias("valid"), "messages", "topics", "last_arrival_seq"
    )


def rollup_topic_traffic(messages_df: DataFrame) -> DataFrame:
    """Roll up topic, message and payload byte counts for each ``branch`` of the topic tree, including its descendants."""
    topics_df = messages_df.groupBy("topic").agg(
        F.count("*").alias("messages"), F.sum(F.length("payload")).alias("bytes")
    )
    return (
        topics_df.withColumn(
            "depth", F.explode(F.sequence(F.lit(1), F.size(levels("topic"))))
        )
        .groupBy(
            F.array_join(F.slice(levels("topic"), 1, F.col("depth")), "/").alias(
                "branch"
            ),
            "depth",
        )
        .agg(
            F.count("*").alias("topics"),
            F.sum("messages").alias("messages"),
            F.sum("bytes").alias("payload_bytes"),
        )
    )

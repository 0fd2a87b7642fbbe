"""Detect anomalous sessions that suggest bots or account abuse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_trunc,
    greatest,
    isnotnull,
    lit,
    log,
    log2,
    lower,
    percentile_approx,
    sqrt,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from shopwire.analytics.activity import get_session_events
from shopwire.operators.joins import join_lookup
from shopwire.session import materialize

# Minimum scale used to normalize each signal's deviation, for when nearly all sessions have the
# same value. Higher signal values are always more suspicious.
SIGNALS = {
    "events": 10.0,
    "peak_events_per_minute": 3.0,
    "mix_surprise": 5.0,
    "users": 0.5,
    "addresses": 0.5,
    "agents": 0.5,
    "agent_rarity": 4.0,
    "users_on_address": 5.0,
}


def detect_unusual_sessions(activity: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Score each session by how far its signals exceed their baselines.

    Baselines are estimated from the input sessions: a deviation of 1 is the distance from a
    signal's median to its 99th percentile, which is robust to a few outliers. ``anomaly_score``
    is the Euclidean norm of the deviations and ``main_signal`` names the largest. Unlike flagging
    a fixed fraction of sessions, this flags nothing in normal traffic.
    """
    sessions = materialize(compute_session_signals(activity))
    baselines = sessions.agg(
        *(percentile_approx(name, [0.5, 0.99]) for name in SIGNALS)
    ).first()

    def compute_deviation(name: str, baseline: list[float] | None) -> Column:
        median, p99 = baseline or (0, 0)
        return greatest(
            (col(name) - median) / max(p99 - median, SIGNALS[name]), lit(0.0)
        )

    deviations = dict(zip(SIGNALS, map(compute_deviation, SIGNALS, baselines)))
    score = sqrt(sum(value**2 for value in deviations.values()))
    named_deviations = [
        struct(v.alias("size"), lit(name).alias("name"))
        for name, v in deviations.items()
    ]
    return sessions.withColumns(
        {
            "anomaly_score": score,
            "is_unusual": score > threshold,
            "main_signal": when(score > threshold, greatest(*named_deviations)["name"]),
        }
    )


def compute_session_signals(activity: DataFrame) -> DataFrame:
    """Compute the event count, peak rate, activity mix and client signals for each session.

    ``agent_rarity`` is in bits: 10 means that one event in 1024 has that user agent family.
    """
    events = get_session_events(activity)
    total_events = events.count()
    behaviour = _compute_rate_signals(events).join(
        _compute_activity_mix_signal(events, total_events), "session_id"
    )
    return behaviour.join(_compute_client_signals(events, total_events), "session_id")


def _compute_rate_signals(events: DataFrame) -> DataFrame:
    minute_counts = events.groupBy(
        "session_id", date_trunc("minute", "timestamp")
    ).count()
    return minute_counts.groupBy("session_id").agg(
        F.sum("count").alias("events"), F.max("count").alias("peak_events_per_minute")
    )


def _compute_activity_mix_signal(events: DataFrame, total_events: int) -> DataFrame:
    """Compute the G statistic of each session's activity counts against the global distribution."""
    counts = events.groupBy("session_id", "activity_type").count()
    shares = counts.groupBy("activity_type").agg(
        (F.sum("count") / total_events).alias("share")
    )
    count = col("count")
    session_size = F.sum("count")
    g_statistic = 2 * (
        F.sum(count * log(count / col("share"))) - session_size * log(session_size)
    )
    with_shares = join_lookup(counts, shares, ["activity_type"], "inner")
    return with_shares.groupBy("session_id").agg(g_statistic.alias("mix_surprise"))


def _compute_client_signals(events: DataFrame, total_events: int) -> DataFrame:
    address = when(~col("ip_address").isin("", "unknown"), col("ip_address"))
    client_columns = {
        "user_id": col("user_id"),
        "address": address,
        "user_agent": col("user_agent"),
        "agent_family": lower(substring_index("user_agent", "/", 1)),
    }
    # Hash the values: user agents can be kilobytes long, and all four only need equality checks.
    hashed = [
        when(isnotnull(v), xxhash64(v)).alias(name)
        for name, v in client_columns.items()
    ]
    clients = materialize(events.groupBy("session_id", *hashed).count())
    rarity = log2(total_events / F.sum("count")).alias("bits")
    family_rarity = clients.groupBy("agent_family").agg(rarity)
    users_per_address = (
        clients.filter(isnotnull("address"))
        .groupBy("address")
        .agg(count_distinct("user_id").alias("address_users"))
    )
    return (
        join_lookup(
            join_lookup(clients, family_rarity, ["agent_family"]),
            users_per_address,
            ["address"],
        )
        .groupBy("session_id")
        .agg(
            count_distinct("user_id").alias("users"),
            count_distinct("address").alias("addresses"),
            count_distinct("user_agent").alias("agents"),
            F.max("bits").alias("agent_rarity"),
            zeroifnull(F.max("address_users")).alias("users_on_address"),
        )
    )

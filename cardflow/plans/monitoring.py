"""Streaming jobs that replay historical data. Each returns the final contents of its sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.schemas import DECISION_LOG, MESSAGES, TRANSACTIONS
from cardflow.sources.dataset import Dataset
from cardflow.sources.scratch import scratch_path
from cardflow.streaming.balances import LiveBalances
from cardflow.streaming.decline_rates import DeclineRates
from cardflow.streaming.monitors import LateMessageMonitor, VelocityMonitor
from cardflow.streaming.replay import replay, replay_with_restarts
from cardflow.streaming.resends import ResendFilter
from cardflow.streaming.retries import DeclineRetries
from cardflow.streaming.sessions import CardSessions


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate topic messages across a job restart."""
    messages_df = Dataset(spark, data_dir).messages
    job_dir = scratch_path(spark, "resends")
    return replay_with_restarts(
        messages_df, "message_offset", lambda: ResendFilter(spark, job_dir)
    ).passed()


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of messages that arrived late or had no event time."""
    monitor = LateMessageMonitor(spark, scratch_path(spark, "lateness"))
    monitor.drain(Dataset(spark, data_dir).stream(MESSAGES))
    return monitor.figures()


def stream_decline_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly decline rate per card type."""
    dataset = Dataset(spark, data_dir)
    job = DeclineRates(spark, scratch_path(spark, "rates"), dataset.cards)
    job.drain(dataset.stream(DECISION_LOG))
    return job.rates()


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten-minute sliding windows in which a card has at least five transactions."""
    monitor = VelocityMonitor(spark, scratch_path(spark, "velocity"))
    monitor.drain(Dataset(spark, data_dir).stream(TRANSACTIONS))
    return monitor.figures()


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's transactions, splitting on inactivity gaps of more than 30 minutes."""
    job = CardSessions(spark, scratch_path(spark, "sessions"))
    job.drain(Dataset(spark, data_dir).stream(TRANSACTIONS))
    return job.sessions()


def stream_decline_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match declines to the first accepted retry on the same card and merchant within 15 minutes."""
    job = DeclineRetries(spark, scratch_path(spark, "retries"))
    return replay(Dataset(spark, data_dir).decision_log, "transaction_id", job).pairs()


def stream_live_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each card's live balance and available credit across a job restart."""
    dataset = Dataset(spark, data_dir)
    job_dir = scratch_path(spark, "balances")
    decisions_df = dataset.decision_log.select(
        "transaction_id", "card_id", "amount", "status"
    )
    return replay_with_restarts(
        decisions_df,
        "transaction_id",
        lambda: LiveBalances(spark, job_dir, dataset.cards),
    ).balances()

"""Authorization jobs for stored transactions and topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions import rules
from cardflow.operators import authorization
from cardflow.operators.authorization import card_accounts
from cardflow.schemas import MESSAGES, TRANSACTIONS
from cardflow.sources.dataset import Dataset
from cardflow.sources.scratch import scratch_path
from cardflow.streaming.authorizer import Authorizer, DeadLetterRouter
from cardflow.streaming.replay import replay, replay_with_restarts
from cardflow.streaming.resends import ResendFilter

_MESSAGE_DECISION = (
    "message_offset",
    "transaction_id",
    "card_id",
    "amount",
    "status",
    "pending_balance",
)


def screen_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's customer, ZIP codes and results for the two balance-independent rules."""
    dataset = Dataset(spark, data_dir)
    screened = authorization.screen(
        dataset.transactions, card_accounts(dataset.cards, dataset.customers)
    )
    return screened.select(
        "transaction_id",
        "customer_id",
        "home_zip",
        "merchant_zip",
        "large_amount",
        "location_ok",
    )


def authorize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authorize the stored transactions in event-time order. Returns the persisted decisions."""
    dataset = Dataset(spark, data_dir)
    result = authorization.authorize(
        dataset.transactions, card_accounts(dataset.cards, dataset.customers)
    )
    return authorization.write_authorization_result(
        result, scratch_path(spark, "outcome")
    ).decisions


def set_aside_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored transactions that cannot be evaluated, with the rejection reason."""
    dataset = Dataset(spark, data_dir)
    screened = authorization.screen(
        dataset.transactions, card_accounts(dataset.cards, dataset.customers)
    )
    with_reasons = screened.select(
        *TRANSACTIONS.columns, authorization.rejection_reason().alias("reason")
    )
    return with_reasons.filter("reason IS NOT NULL")


def explain_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each declined transaction with the rules it violated and the available credit."""
    dataset = Dataset(spark, data_dir)
    return authorization.explain_declines(
        dataset.transactions, card_accounts(dataset.cards, dataset.customers)
    )


def authorize_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic's messages in offset order. Returns the decisions in the sink."""
    dataset = Dataset(spark, data_dir)
    consumer = Authorizer(
        spark,
        scratch_path(spark, "consumer"),
        card_accounts(dataset.cards, dataset.customers),
    )
    return (
        replay(dataset.messages, "message_offset", consumer)
        .decisions()
        .select(*_MESSAGE_DECISION)
    )


def authorize_stream_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic, deduplicating resent messages first so that no transaction is applied twice."""
    dataset = Dataset(spark, data_dir)
    consumer = Authorizer(
        spark,
        scratch_path(spark, "consumer"),
        card_accounts(dataset.cards, dataset.customers),
    )
    replay(
        dataset.messages,
        "message_offset",
        ResendFilter(spark, scratch_path(spark, "resends"), then=consumer),
    )
    return consumer.decisions().select(*_MESSAGE_DECISION)


def authorize_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume half the topic, stop, and resume. Returns each card's totals from the sink."""
    dataset = Dataset(spark, data_dir)
    work_dir = scratch_path(spark, "consumer")
    accounts = card_accounts(dataset.cards, dataset.customers)
    consumer = replay_with_restarts(
        dataset.messages,
        "message_offset",
        lambda: Authorizer(spark, work_dir, accounts),
    )
    return (
        consumer.decisions()
        .groupBy("card_id")
        .agg(
            F.count_if(rules.is_accepted()).alias("pending_count"),
            F.count_if(rules.is_declined()).alias("declined_count"),
            F.max("message_offset").alias("last_offset"),
            F.max_by("pending_balance", "message_offset").alias("pending_balance"),
        )
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's unprocessable messages from the dead-letter sink, with the rejection reason."""
    dataset = Dataset(spark, data_dir)
    router = DeadLetterRouter(
        spark,
        scratch_path(spark, "router"),
        card_accounts(dataset.cards, dataset.customers),
    )
    router.drain(dataset.stream(MESSAGES))
    return router.rejected()

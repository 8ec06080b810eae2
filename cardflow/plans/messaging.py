"""Jobs that publish transactions to the topic and consume them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.parsing import parse
from cardflow.operators import messages, publishing
from cardflow.plans.common import export_csv, result_folder
from cardflow.schemas import TIME, TRANSACTIONS, Field
from cardflow.sources.dataset import Dataset
from cardflow.sources.scratch import Scratch, scratch_path
from cardflow.sources.store import scratch_store
from cardflow.sources.topic import FolderTopic


def publish_file_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw transaction file in event-time order and return the messages read from the topic."""
    topic = FolderTopic(spark, scratch_path(spark, "topic"))
    with Scratch(spark) as scratch:
        delivery = export_csv(
            {TRANSACTIONS: Dataset(spark, data_dir).raw(TRANSACTIONS)}, scratch
        )
        publishing.publish_file(delivery, topic, side_output=result_folder(spark))
    published_df = _read_topic_messages(
        topic, "transaction_id string, timestamp string"
    )
    return published_df.withColumn("timestamp", parse(Field("timestamp", TIME)))


def publish_table_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored transactions in event-time order and return the messages read from the topic."""
    topic = FolderTopic(spark, scratch_path(spark, "topic"))
    with scratch_store(spark) as store:
        store.serve({TRANSACTIONS: Dataset(spark, data_dir).path(TRANSACTIONS)})
        publishing.publish_table(store.read(TRANSACTIONS), topic)
    return _read_topic_messages(topic, "transaction_id bigint, card_id bigint")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic message into a typed transaction."""
    decoded_df = messages.decode(Dataset(spark, data_dir).messages)
    return decoded_df.select("message_offset", "is_object", *TRANSACTIONS.columns)


def _read_topic_messages(topic: FolderTopic, fields: str) -> DataFrame:
    parsed_df = topic.read().withColumn("fields", F.from_json("payload", fields))
    return parsed_df.selectExpr("message_offset AS message_no", "fields.*", "payload")

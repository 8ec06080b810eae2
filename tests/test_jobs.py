"""Test each job that has an exact result against its reference SQL query."""

import pytest

from cardflow.plans import (
    messaging,
    messaging_sql,
)
from tests.support import assert_matches_sql, collect_sorted_rows


def test_publish_file_sends_all_messages_in_order(spark, awkward_dir):
    messages_df = messaging.publish_file_to_topic(spark, awkward_dir)
    assert_matches_sql(
        messages_df.drop("message_no"), awkward_dir, messaging_sql.FILE_MESSAGES
    )
    message_numbers, *sort_keys = zip(
        *collect_sorted_rows(messages_df, "message_no", "timestamp", "transaction_id")
    )
    assert message_numbers == tuple(range(1, len(message_numbers) + 1))
    assert list(zip(*sort_keys)) == sorted(zip(*sort_keys))

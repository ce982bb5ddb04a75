import pyarrow.parquet as pq
import pytest

from samplewatch import schema
from samplewatch.operators.watchlist import Watchlist
from samplewatch.plans import digests
from samplewatch.sources.scratch import create_scratch_folder
from tests.builders import collect_sorted_rows, sample

KING_RSV_WATCHLIST = Watchlist(("King",), ("RSV",))


def test_message_parts_concatenate_to_full_digest(spark, data_dir):
    deliverable_df = digests.digest_message_parts(spark, data_dir).where(
        "webhook_url IS NOT NULL"
    )
    parts = collect_sorted_rows(deliverable_df, "watchlist_id", "part", "message")
    reassembled = {}
    for watchlist_id, _, message in parts:
        reassembled[watchlist_id] = reassembled.get(watchlist_id, "") + message
    assert (
        len(parts) > len(reassembled)
        and max(len(message) for *_, message in parts) <= 2000
    )
    assert reassembled == dict(
        collect_sorted_rows(
            digests.subscriber_digests(spark, data_dir), "watchlist_id", "message"
        )
    )

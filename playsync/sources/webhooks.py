"""Inbound webhook requests and the sync triggers they carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playsync.functions.address import client_address

WEBHOOK_PATH = "/webhook"


def distinct_requests(webhook_requests: DataFrame) -> DataFrame:
    """Inbound requests with repeated deliveries (same event_id) removed."""
    return webhook_requests.dropDuplicates(["event_id"])


def client_addresses(webhook_requests: DataFrame) -> DataFrame:
    """The caller address of every inbound request, proxy headers first."""
    return distinct_requests(webhook_requests).select(
        "event_id", client_address("xff", "real_ip", "remote").alias("address"))


def read_triggers(webhook_requests: DataFrame, path: str = WEBHOOK_PATH) -> DataFrame:
    """POST requests to the configured path, as triggers tagged with the caller address.

    The request body is ignored.  Requests to other paths or with other
    methods are no triggers.
    """
    posts = webhook_requests.filter((F.col("method") == "POST") & (F.col("path") == path))
    return distinct_requests(posts).select(
        "event_id", "account_id", "ts", "source",
        client_address("xff", "real_ip", "remote").alias("metadata"))

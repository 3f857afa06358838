"""Tests for broker topics, using a file-backed fake with the Kafka connector's options and schema."""

import json
import pickle
from datetime import datetime, timezone
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.builders import at, customer, make_df, payload
from tests.compare import assert_same_rows, collect_rows
from timebraid.joins import WINDOW_LEFT
from timebraid.model import CUSTOMERS_TOPIC
from timebraid.plans.publishing import Publisher
from timebraid.sources.broker import BrokerTopics
from timebraid.sources.dataset import SCHEMAS
from timebraid.streaming.job import Deployment
from timebraid.streaming.window_joins import WindowJoinJob


@pytest.fixture(scope="module")
def stand_in(spark) -> None:
    """Register a fake Kafka data source that treats the bootstrap servers option as a directory.

    The classes are defined locally so that they are pickled by value.
    """

    def read_records(options) -> list[tuple]:
        assert (options["startingOffsets"], options["includeHeaders"]) == (
            "earliest",
            "true",
        )
        files = sorted(
            Path(options["kafka.bootstrap.servers"]).glob(f"{options['subscribe']}.*")
        )
        rows = [row for file in files for row in pickle.loads(file.read_bytes())]
        return [
            (*row, options["subscribe"], 0, offset) for offset, row in enumerate(rows)
        ]

    class FakeKafkaReader(DataSourceReader):
        def __init__(self, options):
            self.options = options

        def read(self, partition):
            return iter(read_records(self.options))

    class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.options = options

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            rows = read_records(self.options)
            return iter(rows[start["next"] :]), {"next": len(rows)}

        def readBetweenOffsets(self, start, end):
            return iter(read_records(self.options)[start["next"] : end["next"]])

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, options):
            assert options["kafka.acks"] == "all"
            self.folder = Path(options["kafka.bootstrap.servers"])
            self.topic = options["topic"]

        def write(self, rows):
            now = datetime.now(timezone.utc)
            records = [
                (row.key, row.value, [tuple(header) for header in row.headers], now)
                for row in rows
            ]
            (self.folder / f"{self.topic}.{now.timestamp():.6f}.{uuid4()}").write_bytes(
                pickle.dumps(records)
            )
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand-in"

        def schema(self):
            return (
                "key binary, value binary, headers array<struct<key:string,value:binary>>, "
                "timestamp timestamp, topic string, partition int, offset bigint"
            )

        def reader(self, schema):
            return FakeKafkaReader(self.options)

        def simpleStreamReader(self, schema):
            return FakeKafkaStreamReader(self.options)

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options)

    spark.dataSource.register(FakeKafkaDataSource)


@pytest.fixture
def topics(spark, stand_in, tmp_path, monkeypatch) -> BrokerTopics:
    monkeypatch.setattr("timebraid.sources.broker.CONNECTOR", "stand-in")
    return BrokerTopics(spark, str(tmp_path))


@pytest.mark.parametrize("step_records", [None, 2, 100])
def test_published_tables_are_joined_on_event_time(spark, topics, home, step_records):
    publisher = Publisher(topics, home / "incomplete")
    orders = [(1, "A", "P", 5.0, at(10.000001)), (2, "A", "P", 6.0, at(10.000002))]
    publisher.orders(make_df(spark, orders, SCHEMAS["order_outbox"]), "a")
    publisher.tier_changes(
        make_df(spark, [(1, "A", "GOLD", at(0.000001))], SCHEMAS["tier_outbox"]), "a"
    )

    job = WindowJoinJob(
        Deployment(topics, home / "state", step_records=step_records), WINDOW_LEFT
    )
    job.catch_up()
    job.finish()
    result_df = job.results("msg_key", "order_offset").select(
        "msg_key", "order_offset", "customer_tier"
    )
    assert_same_rows(result_df, [("ORD000001", 0, "GOLD"), ("ORD000002", 1, "Unknown")])


def test_records_from_external_producers_use_broker_timestamp(topics, tmp_path):
    value = payload(customer("A", "GOLD", 0).members, 0)
    records = [
        (None, value.encode(), None, at(3)),
        (b"A", None, [("other", json.dumps({}).encode())], at(4)),
    ]
    (tmp_path / f"{CUSTOMERS_TOPIC}.0").write_bytes(pickle.dumps(records))
    expected = [
        (CUSTOMERS_TOPIC, 0, 0, None, value, at(3)),
        (CUSTOMERS_TOPIC, 0, 1, "A", None, at(4)),
    ]
    assert (
        collect_rows(topics.open(CUSTOMERS_TOPIC).read().drop("arrival_ts")) == expected
    )


def test_partitions_are_merged_by_event_time_preserving_offset_order(spark):
    schema = "is_order boolean, log_partition bigint, log_offset bigint, record_ts timestamp, arrival_ts timestamp"
    event_times = {0: [1, 8, 2, 9], 1: [3, 4]}
    rows = [
        (True, p, offset, at(time), at(99))
        for p in event_times
        for offset, time in enumerate(event_times[p])
    ]
    merged_df = BrokerTopics(spark, "unused").interleave(make_df(spark, rows, schema))
    sorted_df = merged_df.orderBy("arrival_ts", "log_partition", "log_offset").select(
        "record_ts"
    )
    assert collect_rows(sorted_df) == [(at(time),) for time in (1, 3, 4, 8, 2, 9)]

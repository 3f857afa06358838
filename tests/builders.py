"""Test data builders. All ids, amounts and corrupted payloads are synthetic."""

import json
import random
from collections import Counter
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from timebraid.joins import JOINS
from timebraid.model import CUSTOMERS_TOPIC, ENVELOPE_SCHEMA, ORDERS_TOPIC
from timebraid.sources.dataset import SCHEMAS
from timebraid.sources.logs import Logs
from timebraid.streaming.job import Deployment

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
START_S = 1_704_067_200
DAY_S = 86_400

EDGE_CASE_TEXTS = [
    "",
    " ",
    "c1",
    "C1 ",
    'a "b"',
    "a\tb",
    "a\\b",
    "é",
    "é",
    "\U0001f6d2",
    "\x1f\n",
    "x" * 2000,
]
TIERS = ["BRONZE", "SILVER", "GOLD"] * 4 + ["gold", "Unknown", "", "SILVER "]


def at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after the start of 2024."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


@dataclass(frozen=True)
class InputRecord:
    """A valid input record: an order if ``order_id`` is set, otherwise a customer record."""

    customer_id: str
    time: float
    order_id: str | None = None
    tier: str | None = None
    amount: float = 1.0
    arrival: float | None = None

    @property
    def topic(self) -> str:
        return CUSTOMERS_TOPIC if self.order_id is None else ORDERS_TOPIC

    @property
    def members(self) -> dict:
        if self.order_id is None:
            return {"customerId": self.customer_id, "tier": self.tier}
        return {
            "orderId": self.order_id,
            "customerId": self.customer_id,
            "productId": "P",
            "amount": self.amount,
        }


def order(order_id: str, customer_id: str, event_time: float, **kwargs) -> InputRecord:
    return InputRecord(customer_id, event_time, order_id=order_id, **kwargs)


def customer(customer_id: str, tier: str, event_time: float, **kwargs) -> InputRecord:
    return InputRecord(customer_id, event_time, tier=tier, **kwargs)


def payload(fields: dict, event_time: float) -> str:
    """Serialize the fields and timestamp in the producers' JSON format."""
    seconds, micros = divmod(START_S * 10**6 + round(event_time * 10**6), 10**6)
    body = json.dumps(fields, separators=(",", ":"), ensure_ascii=False)
    return f'{body[:-1]},"timestamp":{seconds}.{micros:06d}000}}'


def envelopes(records: list[InputRecord]) -> list[tuple]:
    """Build log rows, using each record's list index as its offset and default arrival time in seconds."""
    return [
        (
            record.topic,
            0,
            index,
            record.order_id or record.customer_id,
            payload(record.members, record.time),
            at(record.time),
            at(index if record.arrival is None else record.arrival),
        )
        for index, record in enumerate(records)
    ]


def make_logs(spark: SparkSession, rows: list[tuple]) -> Logs:
    topics = (ORDERS_TOPIC, CUSTOMERS_TOPIC)
    return Logs(
        {
            topic: make_df(
                spark, [row for row in rows if row[0] == topic], ENVELOPE_SCHEMA
            )
            for topic in topics
        }
    )


class RecordProducer:
    """Appends records to a deployment's input topics, continuing offsets and arrival times across calls."""

    def __init__(self, deployment: Deployment):
        self.deployment, self.sent = deployment, []

    def __call__(self, *records: InputRecord) -> None:
        self.sent += records
        rows = envelopes(self.sent)[-len(records) :]
        for topic in sorted({row[0] for row in rows}):
            topic_df = make_df(
                self.deployment.state.spark,
                [row for row in rows if row[0] == topic],
                ENVELOPE_SCHEMA,
            )
            self.deployment.topics.open(topic).append(
                topic_df.coalesce(1), f"up-to-{len(self.sent)}"
            )


def write_dataset(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as a directory of unordered Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            rows = tables.get(name, [])[part::2]
            pq.write_table(
                make_arrow_table(rows[::-1], schema),
                data_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(data_dir)


class EdgeCaseShop:
    """Generates a small retail dataset with edge cases dense enough to occur in combination.

    Events cluster around a few midnights, on whole seconds or one microsecond off, so timestamps tie
    and fall exactly on window boundaries, and windows span days. One hot customer key has over a
    third of the rows.
    """

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        order_log = self.log(ORDERS_TOPIC, 420)
        customer_log = self.log(CUSTOMERS_TOPIC, 200)
        # Add a few rows from just before the Unix epoch, where division and JSON numbers behave differently.
        pre_epoch_time = at(-START_S - 0.25)
        customer_log.append(
            (
                CUSTOMERS_TOPIC,
                0,
                -1,
                "C2",
                '{"customerId":"C2","tier":"GOLD"}',
                pre_epoch_time,
                at(DAY_S),
            )
        )
        orders = [
            *map(self.outbox_order, range(99_000, 101_500, 5)),
            (-5, "C2", "P1", 1.0, pre_epoch_time),
        ]
        tier_changes = [
            *map(self.outbox_change, range(7, 500, 3)),
            (-5, "C2", "GOLD", pre_epoch_time),
        ]
        return {
            "order_log": order_log,
            "customer_log": customer_log,
            "order_outbox": self.with_repeats(orders),
            "tier_outbox": self.with_repeats(tier_changes),
            "customer_roster": [
                (customer_id, self.or_null(self.pick(*TIERS), 0.2), at(self.time()))
                for customer_id in [*EDGE_CASE_TEXTS, "C2", "LONER"]
            ],
            "offset_commits": [
                self.commit(index, order_log + customer_log) for index in range(150)
            ],
            "events": self.with_repeats([self.event() for _ in range(300)]),
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def or_null(self, value, probability: float = 0.04):
        return None if self.sometimes(probability) else value

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.random.sample(rows, len(rows) // 10) + rows[:1] * 60

    def time(self) -> float:
        return (
            self.pick(1, 2, 3, 3, 5) * DAY_S
            + self.random.randint(-90, 90)
            + self.pick(0, 0, 0, 1e-6, -1e-6)
        )

    def customer_id(self, *extra_ids: str) -> str:
        return (
            "HOT"
            if self.sometimes(0.4)
            else self.pick("C1", "C1", "C2", "C2", *EDGE_CASE_TEXTS, *extra_ids)
        )

    def amount(self) -> float:
        return (
            self.pick(0.0, -3.5, 1e-7, 2.5e7)
            if self.sometimes(0.1)
            else self.random.uniform(10, 500)
        )

    def outbox_order(self, seq: int) -> tuple:
        amount = (
            self.pick(float("nan"), float("inf"), -float("inf"), 1e30)
            if self.sometimes(0.03)
            else self.amount()
        )
        product_id = self.or_null(self.pick("P1", "P2", "P3", "￮", *EDGE_CASE_TEXTS))
        return (
            seq,
            self.or_null(self.customer_id("NO-TIER")),
            product_id,
            self.or_null(amount),
            at(self.time()),
        )

    def outbox_change(self, seq: int) -> tuple:
        return (
            seq,
            self.or_null(self.customer_id("NO-ORDER")),
            self.or_null(self.pick(*TIERS)),
            at(self.time()),
        )

    def event(self) -> tuple:
        event_time = at(self.random.randrange(0, 4 * DAY_S, 7_200)).replace(tzinfo=None)
        event_type = self.pick(
            "purchase", "purchase", "signup", "signup", "Signup", None
        )
        return (
            self.random.randrange(200),
            self.or_null(event_time),
            self.or_null(self.pick(1, 1, 1, 2, 3, 4, 5)),
            event_type,
        )

    def commit(self, index: int, records: list[tuple]) -> tuple:
        topic, partition, offset, *_ = self.pick(*records)
        job = self.pick(*JOINS, *JOINS, "retired-job")
        partition = 99 if self.sometimes(0.05) else partition
        return (
            index * 3,
            job,
            topic,
            partition,
            offset + self.pick(-1, 0, 1),
            at(self.random.randrange(5)),
        )

    def log(self, topic: str, n_messages: int) -> list[tuple]:
        rows, offsets = [], Counter({1: 2**33})
        for _ in range(n_messages):
            event_time = self.time()
            key, value = self.message(topic, event_time)
            partition = self.pick(0, 0, 1, 2)
            for _delivery in range(self.pick(*[1] * 12, 2, 4)):
                delay = self.pick(
                    *[0] * 14,
                    1,
                    4,
                    5,
                    10,
                    11,
                    15,
                    16,
                    60,
                    61,
                    75,
                    130,
                    -8,
                    DAY_S,
                    2 * DAY_S,
                )
                partition = self.pick(partition, partition, 2)
                offsets[partition] += self.pick(1, 1, 7)
                rows.append(
                    (
                        topic,
                        partition,
                        offsets[partition],
                        key,
                        value,
                        at(event_time),
                        at(round(event_time) + delay),
                    )
                )
        return rows

    def message(self, topic: str, event_time: float) -> tuple[str | None, str | None]:
        if topic == ORDERS_TOPIC:
            record = order(
                f"ORD{self.random.randrange(900)}",
                self.customer_id("NO-TIER"),
                event_time,
                amount=self.amount(),
            )
        else:
            record = customer(
                self.customer_id("NO-ORDER"), self.pick(*TIERS), event_time
            )
        key = (
            self.pick(None, "wrong")
            if self.sometimes(0.1)
            else record.order_id or record.customer_id
        )
        payload_time = event_time + self.pick(0, 0, 0, 0, 2, -10, 3_600)
        canonical_json = payload(record.members, payload_time)
        fields = record.members
        if self.sometimes(0.06):
            invalid_payloads = [
                {**fields, "note": 1},
                {**fields, "customerId": None},
                {**fields, "customerId": 7},
            ]
            return key, self.pick(
                None,
                "",
                canonical_json[:-9],
                f"[{canonical_json}]",
                *map(json.dumps, invalid_payloads),
            )
        iso_timestamp = (
            at(payload_time).astimezone(timezone(timedelta(hours=-3.5))).isoformat()
        )
        json_variants = [
            json.dumps(fields),
            json.dumps({"timestamp": iso_timestamp, **fields}, indent=2),
        ]
        return key, self.pick(
            canonical_json,
            canonical_json,
            canonical_json.replace("000}", "999}"),
            *json_variants,
        )

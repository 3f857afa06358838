"""Idempotency of batch jobs that maintain tables: reruns and retries never duplicate or lose data."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tests.builders import (
    DAY_S,
    START_S,
    at,
    customer,
    envelopes,
    make_df,
    make_logs,
    order,
)
from tests.compare import assert_same_rows, collect_rows, run_sql
from timebraid.definitions import load_sql_definition
from timebraid.joins import RESULT_SCHEMA, TABLE_LEFT, WINDOW_OUTER, output_topic
from timebraid.model import (
    CUSTOMER_FORMAT,
    CUSTOMERS_TOPIC,
    ENVELOPE_SCHEMA,
    ORDERS_TOPIC,
    POSITION_COLUMNS,
)
from timebraid.plans import backfill, ingest
from timebraid.plans.customers import CustomerTable
from timebraid.plans.daily import DailyEnrichment, DailyWindowJoin
from timebraid.plans.offsets import get_latest_commits, take_over
from timebraid.sources.dataset import COMMIT_SCHEMA, Dataset
from timebraid.sources.logs import Logs, Quarantine
from timebraid.sources.tables import AppendTable
from timebraid.sources.topics import FolderTopics


@pytest.fixture
def data(spark, rough_dir) -> Dataset:
    return Dataset(spark, rough_dir)


def crash(*_arguments):
    raise OSError("crashed")


def test_decoding_splits_log_into_typed_table_and_rejects(data, home):
    log_df = data.table("order_log")
    typed_df = ingest.write_typed_table(log_df, ORDERS_TOPIC, home)
    rejects_df = Quarantine(home / "rejects").read()
    assert_same_rows(
        rejects_df.drop("reason"),
        log_df.join(typed_df, list(POSITION_COLUMNS), "left_anti").select(
            *log_df.columns
        ),
    )


def test_strict_decoding_fails_and_writes_nothing(spark, data, home):
    with pytest.raises(
        Exception, match=rf"in topic {ORDERS_TOPIC}, partition \d+, offset \d+"
    ):
        ingest.write_typed_table(
            data.table("order_log"), ORDERS_TOPIC, home, strict=True
        )
    assert home.names() == []
    with pytest.raises(Exception, match="Invalid record"):
        ingest.decode_strict_stop(spark, data.path, fail=True)


def test_reencoding_is_idempotent_for_non_negative_timestamps(data, home):
    first_pass_df = ingest.write_standard_log(
        data.table("customer_log"), CUSTOMER_FORMAT, home / "once"
    )
    second_pass_df = ingest.write_standard_log(
        first_pass_df, CUSTOMER_FORMAT, home / "twice"
    )
    assert_same_rows(second_pass_df, first_pass_df.where("unix_micros(record_ts) >= 0"))
    assert (
        first_pass_df.count() + Quarantine(home / "once" / "rejects").read().count()
        == data.table("customer_log").count()
    )


def test_reencoding_quarantine_matches_validation_rejects(spark, data, home):
    ingest.write_standard_log(data.table("customer_log"), CUSTOMER_FORMAT, home)
    rejects_df = ingest.decode_rejects(spark, data.path).where(
        f"topic = '{CUSTOMERS_TOPIC}' and msg_value is not null"
    )
    assert_same_rows(
        Quarantine(home / "rejects").read().select(*rejects_df.columns), rejects_df
    )


@pytest.mark.parametrize(
    "stated, record_time", [("-0.0000001", at(0)), ("-5", at(-START_S - 5))]
)
def test_reencoding_rejects_pre_epoch_payload_timestamp(
    spark, home, stated, record_time
):
    value = f'{{"customerId":"C","tier":"GOLD","timestamp":{stated}}}'
    log_df = make_df(
        spark,
        [(CUSTOMERS_TOPIC, 0, 0, "C", value, record_time, at(0))],
        ENVELOPE_SCHEMA,
    )
    assert ingest.write_standard_log(log_df, CUSTOMER_FORMAT, home).isEmpty()
    assert collect_rows(
        Quarantine(home / "rejects").read().select("msg_value", "reason")
    ) == [(value, "bad_value")]


def test_backfill_overwrites_previous_output(spark, data, home):
    backfill.backfill(data.logs(), home, [WINDOW_OUTER.name])
    backfill.backfill(
        make_logs(spark, envelopes([customer("C", "GOLD", 0)])),
        home,
        [WINDOW_OUTER.name],
    )
    [(key, value)] = collect_rows(
        backfill.open_backfilled_log(home, WINDOW_OUTER.name)
        .read()
        .select("msg_key", "msg_value")
    )
    expected_customer = {"customerId": "C", "tier": "GOLD", "timestamp": 1704067200}
    assert (key, json.loads(value)) == (
        "C",
        {"order": None, "customer": expected_customer},
    )
    assert home.names() == ["customer-orders-stream-stream-outer-topic", "rejects"]


def test_enriched_orders_upsert_is_idempotent(data, home):
    for _ in range(2):
        table = backfill.upsert_enriched_orders(data.logs(), home)
    assert_same_rows(
        table.read(), run_sql(load_sql_definition("enriched_orders_upsert"), data.path)
    )


def test_repeated_or_failed_merge_preserves_tiers_and_timestamps(data, home):
    customers = CustomerTable(home)
    customer_logs = data.logs(CUSTOMERS_TOPIC)
    customers.load(data.table("customer_roster"))
    customers.merge(customer_logs, "first")
    merged_rows = collect_rows(customers.table.read().drop("action"))

    failing_df = data.table("customer_log").where(raise_error("crashed").isNull())
    with pytest.raises(Exception, match="crashed"):
        customers.merge(Logs({CUSTOMERS_TOPIC: failing_df}), "second")
    assert_same_rows(customers.table.read().drop("action"), merged_rows)
    customers.merge(customer_logs, "first")
    assert_same_rows(customers.table.read().drop("action"), merged_rows)


def test_takeover_processes_backlog_exactly_once_and_commits_end_offsets(
    data, home, monkeypatch
):
    topics = FolderTopics(home / "topics")
    commit_table = AppendTable(home / "commits", COMMIT_SCHEMA)
    args = (TABLE_LEFT, data.logs(), data.table("offset_commits"), topics, commit_table)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(commit_table, "append", crash)
        take_over(*args)
    for _ in range(2):
        take_over(*args)

    output_df = topics.open(output_topic(TABLE_LEFT.name), RESULT_SCHEMA).read()
    pending_offsets = run_sql(
        load_sql_definition("resume_from_commits"), data.path
    ).select(list(POSITION_COLUMNS))
    assert_same_rows(
        output_df.select("order_partition", "order_offset"), pending_offsets
    )
    end_offsets_df = (
        data.logs()
        .envelopes()
        .groupBy("topic", "log_partition")
        .agg(F.max("log_offset") + 1)
    )
    assert_same_rows(
        get_latest_commits(commit_table.read()).drop("job_name"), end_offsets_df
    )


def test_daily_window_join_recovers_from_crash_and_is_idempotent(
    data, home, monkeypatch
):
    job = DailyWindowJoin(home)
    job.catch_up(data.logs(), through=date(2024, 1, 2))
    assert (home / "pairs").names() == ["run_day=2024-01-01", "run_day=2024-01-02"]
    monkeypatch.setattr(job.pairs, "append", crash)
    with pytest.raises(OSError):
        job.catch_up(data.logs())
    for _ in range(2):
        DailyWindowJoin(home).catch_up(data.logs())
    assert_same_rows(
        job.pairs.read(),
        run_sql(load_sql_definition("incremental_window_join"), data.path),
    )


def test_late_tier_update_corrects_only_orders_in_its_validity_interval(spark, home):
    records = [
        customer("C", "BRONZE", 0),
        order("before", "C", 10),
        order("between", "C", 30),
        customer("C", "SILVER", 40),
        order("after", "C", 50),
        customer("C", "GOLD", 20, arrival=2 * DAY_S),
    ]
    logs = make_logs(spark, envelopes(records))
    job = DailyEnrichment(home)
    unchanged_rows = [("before", "BRONZE", "BRONZE"), ("after", "SILVER", "SILVER")]
    for end_date, tier in (
        (date(2024, 1, 2), "BRONZE"),
        (None, "GOLD"),
        (None, "GOLD"),
    ):
        job.catch_up(logs, end_date)
        actual_df = job.orders.read().select("order_id", "first_tier", "tier")
        assert_same_rows(actual_df, [*unchanged_rows, ("between", "BRONZE", tier)])


def test_very_late_tier_update_reprocesses_only_later_orders_of_same_customer(
    spark, home
):
    records = [
        order(f"{customer_id}{day}", customer_id, day * DAY_S, arrival=day * DAY_S)
        for day in range(3)
        for customer_id in "AB"
    ]
    records += [
        customer("A", "GOLD", 5, arrival=9 * DAY_S),
        order("new", "C", 9 * DAY_S, arrival=9 * DAY_S),
    ]
    job = DailyEnrichment(home)
    job.catch_up(make_logs(spark, envelopes(records)))
    orders_to_join_df = job.orders_to_join(job.records.read(), date(2024, 1, 10))
    assert_same_rows(orders_to_join_df.select("order_id"), [("A1",), ("A2",), ("new",)])


def test_multi_day_catch_up_scans_logs_once(spark, data, home):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    logs = Logs(
        {
            topic: df.mapInArrow(count_rows, df.schema)
            for topic, df in data.logs().by_topic.items()
        }
    )
    DailyWindowJoin(home).catch_up(logs)
    assert rows_read.value == data.logs().envelopes().count()

"""End-to-end CLI tests, from publishing to reading the results."""

import pytest

from tests.builders import at, customer, envelopes, order, write_dataset
from tests.compare import assert_same_rows, run_sql
from timebraid import catalog, cli
from timebraid.cli import main
from timebraid.definitions import load_sql_definition
from timebraid.joins import RESULT_SCHEMA, TABLE_LEFT, WINDOW_LEFT, output_topic
from timebraid.model import ORDERS_TOPIC
from timebraid.plans.customers import CustomerTable
from timebraid.plans.daily import DailyEnrichment
from timebraid.sources.tables import AppendTable
from timebraid.sources.topics import FolderTopics


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> list[str]:
    tier_change, first_order, second_order = envelopes(
        [customer("A", "GOLD", 0), order("1", "A", 5), order("2", "A", 50)]
    )
    tables = {
        "order_log": [first_order, second_order],
        "customer_log": [tier_change],
        "order_outbox": [(1, "A", "P", 5.0, at(5)), (2, "B", "P", 6.0, at(50))],
        "tier_outbox": [(1, "A", "GOLD", at(0))],
        "customer_roster": [("B", "BRONZE", at(0))],
        "offset_commits": [(1, TABLE_LEFT.name, ORDERS_TOPIC, 0, 2, at(9))],
    }
    return ["--data", write_dataset(tmp_path_factory.mktemp("cli"), tables)]


@pytest.fixture
def topics(home) -> list[str]:
    return ["--topics", (home / "topics").path]


@pytest.fixture
def state(home) -> list[str]:
    return ["--state", (home / "state").path]


def read_output_tiers(home, join):
    log_df = (
        FolderTopics(home / "topics")
        .open(output_topic(join.name), RESULT_SCHEMA)
        .read()
    )
    return join.decode(log_df).select("order_id", "customer_tier")


def test_publish_and_run_default_job(spark, home, data, topics, state):
    common_args = [*data, *topics, "--quarantine", (home / "incomplete").path]
    for source in ("orders", "customers", "rotation"):
        main(
            [
                "publish",
                source,
                *common_args,
                "--part",
                source,
                "--partitions",
                "2",
                "--at",
                "2024-01-01T00:00:20",
            ],
            spark,
        )
    main(["stream", *topics, *state, "--once"], spark)
    assert_same_rows(
        read_output_tiers(home, TABLE_LEFT),
        [("ORD000001", "GOLD"), ("ORD000002", "SILVER")],
    )


def test_streaming_in_time_order_returns_point_in_time_tiers(
    spark, home, sample_dir, topics, state
):
    common_args = [
        "--data",
        sample_dir,
        *topics,
        "--quarantine",
        (home / "incomplete").path,
        "--part",
        "w1",
    ]
    for source in ("orders", "customers"):
        main(["publish", source, *common_args], spark)
    main(
        [
            "stream",
            *topics,
            *state,
            "--in-time-order",
            "--step-records",
            "2000",
            "--once",
        ],
        spark,
    )
    expected = run_sql(load_sql_definition("publish_and_enrich"), sample_dir).select(
        ["order_id", "customer_tier"]
    )
    assert_same_rows(read_output_tiers(home, TABLE_LEFT), expected)


@pytest.mark.parametrize("options, batches", [([], [0, 1]), (["--no-steps"], [0, 0])])
def test_backlog_is_processed_in_steps_by_default(
    spark, home, data, topics, state, monkeypatch, options, batches
):
    monkeypatch.setattr(cli, "STEP_RECORDS", 2)
    main(["stream", *data, *topics, *state, "--once", *options], spark)
    log_df = (
        FolderTopics(home / "topics")
        .open(output_topic(TABLE_LEFT.name), RESULT_SCHEMA)
        .read()
    )
    assert_same_rows(log_df.select("msg_key", "batch_id"), list(zip("12", batches)))


@pytest.mark.parametrize(
    "job, rows",
    [
        ("versioned-join", 2),
        ("watermarked-join", 2),
        ("tier-changes", 1),
        ("clean-orders", 2),
    ],
)
def test_non_default_jobs_support_step_records(
    spark, home, scannable, data, topics, job, rows
):
    main(
        [
            "stream",
            job,
            *data,
            *topics,
            "--state",
            scannable.state.path,
            "--step-records",
            "2",
            "--finish",
        ],
        spark,
    )
    (topic_name,) = (home / "topics").names()
    assert (
        FolderTopics(home / "topics").open(topic_name, "msg_key string").read().count()
        == rows
    )


def test_job_options_are_applied_or_rejected_if_unsupported(
    spark, scannable, data, topics
):
    state_args = ["--state", scannable.state.path]
    main(
        [
            "stream",
            "order-bursts",
            *data,
            *topics,
            *state_args,
            "--size",
            "45",
            "--grace",
            "1",
            "--finish",
        ],
        spark,
    )
    assert_same_rows(
        AppendTable(scannable.state / "order-bursts" / "table", "orders bigint").read(),
        [(2,)],
    )
    for job, *option in map(
        str.split,
        ("order-bursts --within 5", "tier-changes --wait 5", "clean-orders --compact"),
    ):
        with pytest.raises(SystemExit, match=f"{option[0]} does not apply to {job}"):
            main(["stream", job, *topics, *state_args, "--once", *option], spark)


def test_mirror_and_finish_window_join(spark, home, data, topics, state):
    main(["mirror", *data, *topics, *state, "--once"], spark)
    for _ in range(2):
        main(
            ["stream", WINDOW_LEFT.name, *topics, *state, "--within", "5", "--finish"],
            spark,
        )
    assert_same_rows(
        read_output_tiers(home, WINDOW_LEFT), [("1", "GOLD"), ("2", "Unknown")]
    )


def test_take_over_resumes_from_committed_offsets(spark, home, data, topics):
    main(["take-over", *data, *topics, "--out", (home / "commits").path], spark)
    assert_same_rows(read_output_tiers(home, TABLE_LEFT), [("2", "GOLD")])


def test_batch_commands_write_output_tables(spark, home, data, capsys):
    main(
        ["backfill", WINDOW_LEFT.name, *data, "--out", (home / "backfill").path], spark
    )
    assert "Unknown" in capsys.readouterr().out

    main(["daily", "enrichment", *data, "--out", (home / "daily").path], spark)
    assert DailyEnrichment(home / "daily").orders.read().count() == 2

    main(
        ["decode", ORDERS_TOPIC, *data, "--out", (home / "typed").path, "--strict"],
        spark,
    )
    assert_same_rows(
        (home / "typed" / "table").read("order_id string"), [("1",), ("2",)]
    )

    main(
        [
            "merge-customers",
            *data,
            "--roster-from",
            data[1],
            "--out",
            home.path,
            "--part",
            "first",
        ],
        spark,
    )
    assert_same_rows(
        CustomerTable(home).table.read().select("customer_id", "tier"),
        [("A", "GOLD"), ("B", "BRONZE")],
    )


@pytest.mark.parametrize(
    "command, folder, rows",
    [
        (["recode", ORDERS_TOPIC], "log", 2),
        (["rekey", "--partitions", "2"], "log", 3),
        (["split-late", "--grace", "1"], "timing=on_time", 3),
        (["upsert-orders"], "*.snapshot", 2),
    ],
)
def test_log_rewrite_commands_write_expected_row_counts(
    spark, home, data, command, folder, rows
):
    main([*command, *data, "--out", home.path], spark)
    assert spark.read.parquet((home / folder).path).count() == rows


def test_list_describes_all_reports_and_report_writes_output(spark, home, data, capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(catalog.discover_reports())
    assert all(line.endswith(".") for line in lines)

    main(["report", "table_join_inner", *data, "--out", home.path], spark)
    assert_same_rows(home.read("order_seq bigint, customer_tier string"), [(1, "GOLD")])

"""End-to-end tests for the operators on sample, edge-case and empty corpus directories."""

import html
import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import make_arrow_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm import plain
from timebraid.llm import reports
from timebraid.llm.corpus import read_corpus_table
from timebraid.llm.definitions import sql_definition
from timebraid.session import run_concurrently
from timebraid.sources.scratch import stage

REPORTS = [
    reports.document_languages,
    reports.quality_verdicts,
    reports.stored_token_digests,
    reports.page_texts,
    reports.bpe_digests,
    reports.benchmark_overlaps,
    reports.near_duplicate_classes,
    reports.quality_scores,
    reports.secret_findings,
]
SCHEMAS = {
    "documents": f"{plain.DOCUMENTS_SCHEMA}, lang string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "Score accepted kept n_words n_hit contaminated secrets token_ids decoded held_out doc document key words id "
    "label draw host wrapper redacted root count a.b"
).split()


def digest(content: bytes | str) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def write_corpus(corpus_dir, **tables: list[tuple]) -> str:
    """Write the corpus tables (empty if omitted), adding the conflicting columns with their names as values."""
    for name, schema in SCHEMAS.items():
        rows = [(*row, *CONFLICTING_COLUMNS) for row in tables.get(name, [])]
        extra_fields = "".join(f", `{column}` string" for column in CONFLICTING_COLUMNS)
        pq.write_table(
            make_arrow_table(rows, schema + extra_fields),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def test_token_digests(spark, sample_dir, sample_rows):
    sequences = plain.encode_with_reference_tokenizer([text for _, text in sample_rows])
    offsets = np.cumsum([0, *map(len, sequences)]).tolist()
    expected_stored = [
        (offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for offset, ids in zip(offsets, sequences)
    ]
    assert (
        collect_rows(
            reports.stored_token_digests(spark, sample_dir)
            .orderBy("doc_id")
            .drop("doc_id")
        )
        == expected_stored
    )

    encoded = [
        (*row, plain.library_encoding().encode_ordinary(row[1])) for row in sample_rows
    ]
    expected_bpe = [
        (doc_id, len(ids), digest(np.array(ids, "<u4").tobytes()), digest(text))
        for doc_id, text, ids in encoded
    ]
    assert_same_rows(reports.bpe_digests(spark, sample_dir), expected_bpe)


@pytest.mark.parametrize(
    "report", [reports.benchmark_overlaps, reports.near_duplicate_classes]
)
def test_report_matches_sql_definition(spark, sample_dir, report):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        relation = conn.sql(sql_definition(report.__name__))
        columns = relation.columns
        expected = relation.fetchall()
    actual_df = report(spark, sample_dir)
    assert actual_df.columns == columns and {row[-1] for row in expected} == {
        True,
        False,
    }
    assert_same_rows(actual_df, expected)


def test_secret_findings(spark, sample_dir, sample_rows):
    def compute_expected(text: str) -> tuple:
        spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in plain.find_generic_secrets(text)
        )
        return *map(spans.count, reports.GENERIC_SECRET_KINDS), digest(spans), spans

    assert_same_rows(
        reports.secret_findings(spark, sample_dir),
        [(row[0], *compute_expected(row[1])) for row in sample_rows],
    )


def test_page_texts(spark, sample_dir):
    def compute_expected(page_html: str) -> tuple[str, int]:
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        decoded = (html.unescape(re.sub("<.*?>", "", block)) for block in blocks)
        text = "\n\n".join(
            " ".join(block.split()) for block in decoded if block.strip()
        )
        return text, len(text)

    pages = collect_rows(read_corpus_table(spark, sample_dir, "pages"))
    assert_same_rows(
        reports.page_texts(spark, sample_dir),
        [(*row[:2], *compute_expected(row[2])) for row in pages],
    )


@pytest.mark.parametrize(
    "report", [reports.quality_verdicts, reports.benchmark_overlaps]
)
def test_native_reports_avoid_python_udfs_and_text_shuffles(
    spark, sample_dir, capsys, report
):
    report(spark, sample_dir).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange hash", capsys.readouterr().out)


@pytest.mark.parametrize("content", ["awkward", "only nulls", "empty"])
def test_every_report_has_one_row_per_input_row(spark, tmp_path, odd_rows, content):
    rows = {
        "awkward": [
            *odd_rows,
            *odd_rows[3:6],
            (None, "no id"),
            (5, "another text"),
            (None, None),
        ],
        "only nulls": [(None, None), (1, None)],
        "empty": [],
    }[content]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (*row, ["en", "de", None][i % 3], None) for i, row in enumerate(rows)
        ],
        labels=[(row[0], [0, 1, None][i % 3]) for i, row in enumerate(rows)],
        benchmark=rows[:10],
        pages=[(doc_id, text, text) for doc_id, text in rows],
    )
    tasks = [
        lambda job=job: job(spark, corpus_dir).toArrow()
        for job in (*REPORTS, corpus_pipeline.run)
    ]
    *results, encoded = run_concurrently(spark, *tasks)
    assert [result.num_rows for result in results] == [len(rows)] * len(REPORTS)
    assert all(encoded["round_trips"].to_pylist())


def test_each_pipeline_stage_affects_only_targeted_documents(spark, tmp_path):
    def make_text(seed: int) -> str:
        return " ".join(
            np.random.default_rng(seed).choice(
                "the of and water stone river light".split(), 120
            )
        )

    # The password is synthetic test data.
    texts = [
        make_text(0),
        "12345 ???",
        None,
        f"{make_text(0)} again",
        f"{make_text(1)} {make_text(9)[:99]}",
    ]
    texts.append(f"{make_text(2)} password=hunter22")
    documents = [
        (doc_id, text, "en", text and len(text)) for doc_id, text in enumerate(texts)
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=documents, benchmark=[(1, make_text(9))]
    )

    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    for (_, apply_stage), expected_ids in zip(
        corpus_pipeline.STAGES, ([0, 3, 4, 5], [0, 4, 5], [0, 5], [0, 5])
    ):
        docs_df = stage(apply_stage(spark, docs_df, corpus_dir))
        assert_same_rows(
            docs_df.drop("text", "n_chars"),
            [(doc_id, "en", *CONFLICTING_COLUMNS) for doc_id in expected_ids],
        )

    expected = [(0, make_text(0)), (5, make_text(2) + " password=[SECRET]")]
    assert_same_rows(
        docs_df.select("doc_id", "text", "n_chars"),
        [(*row, len(row[1])) for row in expected],
    )
    encoded_df = corpus_pipeline.encode_tokens(spark, docs_df, corpus_dir).drop(
        "n_tokens"
    )
    assert_same_rows(
        encoded_df,
        [
            (doc_id, plain.library_encoding().encode_ordinary(text), True)
            for doc_id, text in expected
        ],
    )

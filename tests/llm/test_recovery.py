"""Test that results are unchanged when all executor data is lost and recomputed."""

from datetime import datetime, timezone

import pytest

from nearstock.llm.main_text import BoilerplateConfig, extract_main_text
from nearstock.llm.mixing import MixTarget, mix_sources
from nearstock.llm.near_duplicates import near_duplicate_classes
from nearstock.llm.warc import fetch_records, write_archive
from nearstock.operators.joins import BROADCAST_LIMIT_SETTING
from nearstock.session import new_work_path
from tests.compare import assert_rows_equal
from tests.llm.texts import replace_words, generate_text, table


def as_pages(docs):
    return docs.toDF("page_id", "url", "html")


def mixed(docs):
    return mix_sources(docs, MixTarget(block_tokens=500))


def extracted(docs):
    return extract_main_text(as_pages(docs), BoilerplateConfig(shard_pages=10))


def archived(docs):
    archive_dir = new_work_path(docs.sparkSession, "archive")
    write_archive(
        as_pages(docs), archive_dir, datetime(2024, 5, 6, tzinfo=timezone.utc)
    )
    return fetch_records(as_pages(docs), archive_dir)


@pytest.mark.parametrize(
    "operator", [mixed, extracted, archived, near_duplicate_classes]
)
def test_result_is_unchanged_without_broadcast_and_after_executor_loss(
    spark, setting, lose_executor, operator
):
    texts = [replace_words(generate_text(120, i // 3), i % 2, 0) for i in range(90)]
    rows = [
        (doc_id, f"site{min(doc_id % 7, 2)}.example", text)
        for doc_id, text in enumerate(texts)
    ]
    docs = table(spark, "doc_id bigint, source string, text string", rows)
    expected = operator(docs).collect()
    assert expected

    setting(BROADCAST_LIMIT_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = operator(docs.repartition(5))
    assert_rows_equal(result_df.collect(), expected)
    lose_executor()
    assert_rows_equal(result_df.collect(), expected)

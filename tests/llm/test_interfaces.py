"""Contract tests for all operators: row and column preservation, and recovery from executor loss."""

import pytest
from pyspark.sql.functions import expr

from snaptrail.llm import (
    bpe,
    decontamination,
    jaccard,
    language,
    licenses,
    pii,
    quality,
    settings,
)
from snaptrail.llm.substring_dedup import remove_repeated_windows
from snaptrail.llm.suffix_dedup import remove_repeated_bytes
from snaptrail.sources.frames import read_table
from tests.support import to_multiset, simulate_executor_loss

OPERATORS = {
    "quality": lambda df: quality.apply_cascade(
        df, quality.plan_cascade(df, text="body"), "body"
    ),
    "language": lambda df: language.identify_languages(
        df,
        language.fit_languages(
            df, [bytes([value]) for value in range(256)], "body", iterations=1
        ),
        "body",
    ),
    "contamination": lambda df: decontamination.mark_contamination(
        df,
        df.selectExpr("string(doc_id) AS item_id", "body AS text").where(
            "length(text) < 900"
        ),
        text="body",
    ),
    "personal data": lambda df: pii.replace_personal_data(df, b"made-up key", "body"),
    "repeated bytes": lambda df: remove_repeated_bytes(df, text="body"),
    "near duplicates": lambda df: jaccard.near_duplicate_components(
        df, text="body", id_column="source"
    ),
    "repeated windows": lambda df: remove_repeated_windows(df, text="body"),
    "tokens": lambda df: bpe.encode(
        df, settings.load_default_tokenizer(df.sparkSession), "body"
    ),
    "licenses": lambda df: licenses.scan_licenses(df, text="body"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_columns_and_survives_executor_loss(
    spark, odd_corpus, name
):
    # Deliberately inject invalid UTF-8 into one document.
    body_col = expr("IF(doc_id = 7, concat(text, CAST(X'FF' AS string), ' end'), text)")
    docs_df = read_table(spark, odd_corpus, "documents").withColumns(
        {"body": body_col, "text": expr("map(1, 2)")}
    )
    conf_before = spark.conf.getAll
    result_df = OPERATORS[name](docs_df)
    assert result_df.sparkSession is spark and spark.conf.getAll == conf_before
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns and len(
        set(result_df.columns)
    ) == len(result_df.columns)
    assert not [column for column in result_df.columns if column.startswith("_")]

    rows = result_df.drop("text").collect()
    expected_df = docs_df.select("doc_id", "body", "`with.dot`")
    assert to_multiset(
        (row.doc_id, row.body, row["with.dot"]) for row in rows
    ) == to_multiset(expected_df)
    simulate_executor_loss(spark)
    assert to_multiset(result_df.drop("text")) == to_multiset(rows)

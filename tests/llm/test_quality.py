import time

import numpy as np

from snaptrail.llm import queries
from snaptrail.llm.quality import RULES, Rule, CascadeStep, apply_cascade, plan_cascade
from tests.llm.corpora import (
    collect_column,
    make_documents_df,
    generate_text,
    read_rows,
)


def make_cascade_steps(rules):
    return [CascadeStep(rule, 0, 0, 0) for rule in rules]


def test_each_rule_rejects_low_quality_text_regardless_of_rule_order(spark):
    words = generate_text(1, 60).split()
    # Synthetic texts mapped to the rule that should reject them, or None if they should pass.
    cases = {
        " ".join(words[:19]): "too_short",
        " ".join(words[:20]): None,
        generate_text(2, 60, "cc"): None,
        " ".join(words[:12] * 2 + words[12:]): "repeated_phrases",
        " ".join(f"{word} {word}" for word in words): "doubled_words",
        " ".join(words).upper(): "mostly_capitals",
        "## ".join(words): "many_symbols",
        " ".join(word * 9 for word in words): "odd_word_length",
        " ".join(f"{word} {i}" for i, word in enumerate(words)): "few_real_words",
        "\nBack to top\n".join(words): "repeated_lines",
        "...\n".join(generate_text(seed, 6) for seed in range(9)): "cut_off_lines",
    }
    docs_df = make_documents_df(spark, list(cases))
    assert collect_column(
        apply_cascade(docs_df, make_cascade_steps(RULES)), "rejected_by"
    ) == list(cases.values())
    for cascade in (make_cascade_steps(RULES[::-1]), plan_cascade(docs_df)):
        assert collect_column(apply_cascade(docs_df, cascade), "kept") == [
            rule is None for rule in cases.values()
        ]


def test_plan_cascade_orders_rules_by_marginal_rejections_per_second(spark):
    def make_rule(name, delay_seconds, should_reject):
        return Rule(
            name, lambda doc: time.sleep(delay_seconds) or should_reject(int(doc.text))
        )

    rules = [
        make_rule("idle", 0.03, lambda value: False),
        make_rule("slow but strict", 0.02, lambda value: value >= 8),
        make_rule("overshadowed", 0.004, lambda value: value < 6),
        make_rule("quick", 0, lambda value: value < 7),
    ]
    cascade = plan_cascade(make_documents_df(spark, list(map(str, range(20)))), rules)
    assert [(step.rule.name, step.reached, step.rejected) for step in cascade] == [
        ("quick", 20, 7),
        ("slow but strict", 13, 12),
        ("overshadowed", 1, 0),
        ("idle", 1, 0),
    ]


def test_plan_cascade_limits_sample_size_and_preserves_order_on_empty_input(spark):
    assert (
        0
        < plan_cascade(make_documents_df(spark, ["text"] * 3000), sample_size=50)[
            0
        ].reached
        <= 50
    )
    assert [step.rule for step in plan_cascade(make_documents_df(spark, []))] == list(
        RULES
    )


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        Rule("empty", lambda doc: doc.n_words == 0),
        Rule("long words", lambda doc: 9 / doc.n_words > 5),
    ]
    result_df = apply_cascade(
        make_documents_df(spark, [None, "one", "two words"]), make_cascade_steps(rules)
    )
    assert collect_column(result_df, "rejected_by") == ["empty", "long words", None]


def test_quality_filter_agrees_with_sample_corpus_labels(spark, sample_corpus):
    rows_by_id = {
        row.doc_id: row
        for row in queries.document_quality(spark, sample_corpus).collect()
    }
    assert not any(row.kept for row in rows_by_id.values() if row.base_failed)
    labelled_rows = [
        (rows_by_id[doc_id], is_high_quality)
        for doc_id, is_high_quality in read_rows(
            sample_corpus, "labels", "doc_id", "quality"
        )
    ]
    assert (
        np.mean(
            [
                row.kept
                for row, is_high_quality in labelled_rows
                if is_high_quality and not row.base_failed
            ]
        )
        > 0.99
    )
    assert (
        np.mean(
            [row.kept for row, is_high_quality in labelled_rows if not is_high_quality]
        )
        < 0.1
    )

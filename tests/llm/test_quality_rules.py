"""Test text metrics against Python and SQL references, and the false rejection bound of certified thresholds."""

import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from exposurelink.llm import queries, queries_sql
from exposurelink.llm.binomial import binomial_cdf
from exposurelink.llm.corpus import in_fold, get_binary_labels, read_table
from exposurelink.llm.quality_rules import (
    RiskConfig,
    QualityRule,
    apply_levels,
    certify_levels,
    compute_text_metrics,
)
from exposurelink.sources.workspace import materialize
from tests.helpers import (
    assert_rows_equal,
    assert_tables_equal,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    run_corpus_sql,
    documents,
    labels,
    add_conflicting_columns,
)

# Level n rejects documents with at least 17 - n symbols.
SYMBOL_RULES = [QualityRule("symbols", "n_symbols", 15.5, 0.5)]


def compute_reference_metrics(text):
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 5 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def certified(spark, groups, risk_config):
    """Return the certified levels and their input metrics for groups of ``(stratum, label, n_symbols, row_count)``."""
    rows = [group[:3] for group in groups for _ in range(group[3])]
    schema = "doc_id bigint, stratum string, label int, n_symbols bigint, n_words bigint, base_failed boolean"
    metrics_df = make_df(
        spark, schema, [(doc_id, *row, 50, False) for doc_id, row in enumerate(rows)]
    )
    return (
        certify_levels(
            metrics_df,
            metrics_df.select("doc_id", "label").dropna(),
            risk_config,
            SYMBOL_RULES,
        ),
        metrics_df,
    )


def test_edge_case_metrics_match_python_reference(spark):
    boundary_text = "a b c d e " * 2 + " ".join(map(str, range(40)))
    rows = EDGE_CASE_ROWS + [
        (1, "a " * 5),
        (2, "a " * 6),
        (3, boundary_text),
        (4, boundary_text[:-3]),
        (5, "x <b>\n\n \nx <b>\n \nx <b>\r"),
    ]
    metrics_df = compute_text_metrics(
        add_conflicting_columns(documents(spark, rows)), "level"
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert_rows_equal(
        collect_sorted_rows(metrics_df, *columns),
        [(doc_id, *compute_reference_metrics(text or "")) for doc_id, text in rows],
    )
    unlabelled_df = apply_levels(
        metrics_df, certify_levels(metrics_df, labels(spark, []))
    )
    assert set(collect_sorted_rows(unlabelled_df, "base_failed", "kept", "level")) == {
        (True, False, 0),
        (False, True, 0),
    }


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 20), (20, 20), (7, 300), (40, 1000), (0, 3000)]
    cdf = binomial_cdf(F.col("k"), F.col("n"), 0.05)
    actual = collect_sorted_rows(
        make_df(spark, "k bigint, n bigint", [*cases, (5 * 10**7, 10**9)]).select(
            "k", "n", cdf
        )
    )
    for k, n, value in actual[:-1]:
        exact = Fraction(
            sum(math.comb(n, count) * 19 ** (n - count) for count in range(k + 1)),
            20**n,
        )
        assert value == pytest.approx(float(exact), rel=1e-9, abs=0)
    assert actual[-1][2] == pytest.approx(0.5, abs=1e-3)


def test_per_stratum_thresholds_avoid_false_rejections(spark):
    groups = [
        ("prose", 1, 0, 200),
        ("prose", 0, 4, 50),
        ("code", 1, 0, 180),
        ("code", 1, 4, 20),
        ("code", 0, 4, 90),
    ]
    groups += [
        ("code", 0, 9, 9),
        ("rare", 1, 0, 60),
        (None, 1, 0, 60),
        ("rare", 0, 3, 5),
        ("new", None, 3, 1),
    ]
    levels_df, metrics_df = certified(spark, groups, RiskConfig(min_good=100))
    thresholds_df = levels_df.select("stratum", "cutoffs.symbols", "good_rejected")
    assert collect_sorted_rows(thresholds_df) == [
        (None, 2.5, 0),
        ("code", 8.5, 0),
        ("prose", 3.5, 0),
    ]
    rejected_df = apply_levels(metrics_df, levels_df, SYMBOL_RULES).filter("NOT kept")
    assert set(collect_sorted_rows(rejected_df, "stratum", "n_symbols")) == {
        ("prose", 4),
        ("code", 9),
        ("rare", 3),
        ("new", 3),
    }


def test_more_strata_require_more_samples_per_stratum(spark, hot_keys):
    single_stratum = [("a", 1, 0, 59), ("a", 0, 20, 5)]
    for groups, expected_level in (
        (single_stratum, 8),
        (single_stratum + [("b", 1, 0, 59)], 0),
    ):
        levels_df, metrics_df = certified(spark, groups, RiskConfig(min_good=1))
        assert set(
            collect_sorted_rows(
                apply_levels(metrics_df, levels_df, SYMBOL_RULES), "level"
            )
        ) == {(expected_level,)}


def test_rejects_low_quality_holdout_documents_within_false_rejection_bound(
    spark, sample_dir
):
    metrics_df = materialize(
        compute_text_metrics(read_table(spark, sample_dir, "documents"), "lang")
    )
    labels_df = get_binary_labels(read_table(spark, sample_dir, "labels"), "quality")
    verdicts_df = apply_levels(
        metrics_df, certify_levels(metrics_df, labels_df.filter(in_fold(0, 2)))
    )
    holdout_df = verdicts_df.filter("NOT base_failed").join(
        labels_df.filter(in_fold(1, 2)), "doc_id"
    )
    acceptance_rates = dict(
        collect_sorted_rows(
            holdout_df.groupBy("label").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert acceptance_rates[1] >= 0.95 and acceptance_rates[0] <= 0.2


def test_empty_input_returns_no_rows(spark):
    metrics_df = compute_text_metrics(documents(spark, []), "doc_id")
    assert (
        apply_levels(
            metrics_df, certify_levels(metrics_df, labels(spark, [(1, 1)]))
        ).collect()
        == []
    )


def test_query_matches_sql_and_uses_no_python_udfs(spark, sample_dir):
    verdicts_df = queries.quality_rule_verdicts(spark, sample_dir)
    expected = run_corpus_sql(sample_dir, queries_sql.TEXT_METRICS)
    assert_tables_equal(verdicts_df.toArrow().select(expected.column_names), expected)
    assert "Python" not in get_physical_plan(verdicts_df)

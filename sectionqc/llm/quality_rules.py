"""Quality rules whose cutoffs have a statistical guarantee on the false rejection rate.

Each cutoff has the null hypothesis that its false rejection rate in a stratum exceeds the rule's
risk. It is used only if an exact binomial test on labelled documents rejects that hypothesis (Learn
then Test; Angelopoulos, Bates, Candès, Jordan and Lei, 2021). Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    exp,
    explode,
    expr,
    flatten,
    floor,
    inline,
    inline_outer,
    length,
    lit,
    log,
    log1p,
    map_from_entries,
    max_by,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from sectionqc.llm.frames import (
    WORD_PATTERN,
    bind,
    doc_id,
    stage_side_table,
    unique_column_name,
    text_or_empty,
)
from sectionqc.workspace import stage_as_parquet


class Rule(NamedTuple):
    """Rejects documents whose ``measure``, a SQL expression over the signals, is too high (or low).

    ``risk`` is the maximum fraction of a stratum's good documents that the rule may reject.
    """

    name: str
    measure: str
    risk: float
    too_low: bool = False


RULES = (
    Rule("symbols", "n_symbols / n_words", 0.03),
    Rule("long_words", "word_chars / n_words", 0.005),
    Rule("short_words", "word_chars / n_words", 0.005, too_low=True),
    Rule("duplicate_lines", "n_dup_lines / n_lines", 0.005),
    Rule("repeated_words", "n_repeat_words / n_words", 0.005),
)
_GRID_STEPS = 500
_POOLED_STRATUM = "*"


def text_signals(text: Column) -> Column:
    """Return a struct of quality signals computed over the full text.

    Fields: ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters in
    ``#*$%&|<>``; ``n_lines``, lines containing a word; ``n_dup_lines``, those that duplicate an
    earlier line; and ``n_repeat_words``, words covered by a trigram that occurs more than once.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_symbols = octet_length(text) - octet_length(
        regexp_replace(text, "[#*$%&|<>]+", "")
    )

    def build_signals(words: Column, nonblank_lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": n_symbols,
            "n_dup_lines": size(nonblank_lines) - size(array_distinct(nonblank_lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(nonblank_lines),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return bind(
        all_words,
        lambda words: bind(
            lines, lambda nonblank_lines: build_signals(words, nonblank_lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting trigrams by a 64-bit hash makes duplicates adjacent, which keeps long texts cheap.
    """
    positions = sequence(lit(0), size(words) - 3)
    hashes = transform(
        positions, lambda i: xxhash64(words[i], words[i + 1], words[i + 2])
    )

    def count_covered_words(trigrams: Column) -> Column:
        duplicate_indices = F.filter(
            sequence(lit(1), size(trigrams) - 1),
            lambda i: trigrams[i]["hash"] == trigrams[i - 1]["hash"],
        )
        spans = transform(
            duplicate_indices,
            lambda i: array(
                *(
                    trigrams[i - lag]["place"] + offset
                    for lag in (0, 1)
                    for offset in range(3)
                )
            ),
        )
        return size(array_distinct(flatten(spans)))

    return bind(
        sort_array(arrays_zip(hashes.alias("hash"), positions.alias("place"))),
        count_covered_words,
    )


def _quantize_measure(rule: Rule) -> Column:
    """Quantize the rule's measure to a fixed logarithmic grid, signed so that higher is worse."""
    level = F.round(log1p(expr(rule.measure)) * _GRID_STEPS).cast("long")
    return when(col("n_words") > 0, -level if rule.too_low else level)


def allowed_rejections(
    n_good: Column, risk: Column, significance: Column | float
) -> Column:
    """Return the largest k with P(Binomial(n_good, risk) <= k) <= significance, or -1 if none."""

    def add_term(acc: Column, k: Column) -> Column:
        tail = acc["tail"] + exp(acc["log_term"])
        ratio = (n_good - k) / (k + 1) * risk / (1 - risk)
        return struct(
            (acc["log_term"] + log(ratio)).alias("log_term"),
            tail.alias("tail"),
            when(tail <= significance, k).otherwise(acc["allowed"]).alias("allowed"),
        )

    initial = struct(
        (n_good * log1p(-risk)).alias("log_term"),
        lit(0.0).alias("tail"),
        lit(-1).cast("long").alias("allowed"),
    )
    return aggregate(sequence(lit(0), floor(n_good * risk)), initial, add_term)[
        "allowed"
    ]


def compute_certified_cutoffs(
    holdout: DataFrame, rules: Sequence[Rule], confidence: float
) -> DataFrame:
    """Return a ``cutoff`` for each ``stratum`` and ``rule`` with enough labels to certify one.

    ``holdout`` must have the signals, ``stratum`` and ``good``. A rule's cutoffs are nested and
    tested from loosest to strictest, which needs no multiple-testing correction; a Bonferroni
    correction applies across rules and strata. Among the certified cutoffs that reject the most
    bad documents, the loosest is selected and set midway to the next labelled value. The cutoff is
    null only if none rejects a bad document.
    """
    levels = [
        struct(
            lit(rule.name).alias("rule"),
            lit(rule.risk).alias("risk"),
            _quantize_measure(rule).alias("level"),
        )
        for rule in rules
    ]
    measured = holdout.select("stratum", "good", inline(array(*levels)))
    measured = measured.withColumn(
        "stratum", explode(array("stratum", lit(_POOLED_STRATUM)))
    )
    histogram = stage_as_parquet(
        measured.dropna(subset="level")
        .groupBy("stratum", "rule", "risk", "level")
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
    )
    n_tests = max(1, histogram.select("stratum", "rule").distinct().count())

    rule_window = Window.partitionBy("stratum", "rule")
    ordered_window = rule_window.orderBy(desc("level"))
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    candidates = histogram.withColumns(
        {
            "n_good": F.sum("good").over(rule_window),
            "lost": zeroifnull(F.sum("good").over(preceding_window)),
            "caught": zeroifnull(F.sum("bad").over(preceding_window)),
            "cutoff": floor((col("level") + F.lag("level").over(ordered_window)) / 2),
        }
    )
    bound = allowed_rejections(col("n_good"), col("risk"), (1 - confidence) / n_tests)
    max_rejections = F.max(when(col("cutoff").isNull(), bound)).over(rule_window)
    certified = candidates.withColumn("allowed", max_rejections).filter(
        "lost <= allowed"
    )
    return certified.groupBy("stratum", "rule").agg(
        max_by("cutoff", struct("caught", "level")).alias("cutoff")
    )


def evaluate_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[Rule] = RULES,
    confidence: float = 0.95,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each row's ``doc_id``, signals, ``base_failed``, ``kept``, ``failed_rules``,
    ``guaranteed`` and ``text_hash``.

    The base rules reject texts that are too short or too repetitive, including null and empty
    ones. Labelled documents that pass them form the holdout set for ``rules``; ``labels`` has
    ``doc_id`` and ``quality`` (1 for good). With probability ``confidence``, the false rejection
    rate on good documents that pass the base rules is at most the sum of the rules' risks, in all
    strata simultaneously.

    Null is treated as its own stratum. A rule is disabled in strata with too few labels to certify
    it. A stratum that cannot certify any rule falls back to the cutoffs pooled across all strata,
    and its rows are not ``guaranteed``. If there are too few labels overall, only the base rules
    apply. Null labels are ignored, conflicting labels resolve to the lowest, duplicate rows count
    once, and a value equal to the cutoff passes.
    """
    stratum_key = concat_ws(
        "", when(col(stratum_col).isNotNull(), "="), col(stratum_col).cast("string")
    )
    signals = docs.select(
        doc_id(),
        stratum_key.alias("stratum"),
        xxhash64(text_or_empty()).alias("text_hash"),
        inline_outer(array(text_signals(text_or_empty()))),
    )
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    signals = stage_as_parquet(signals).withColumn(
        "base_failed", (col("n_words") < min_words) | too_repetitive
    )
    doc_labels = (
        labels.groupBy(doc_id()).agg((F.min("quality") == 1).alias("good")).dropna()
    )
    holdout = signals.filter(~col("base_failed")).distinct().join(doc_labels, "doc_id")
    cutoffs = stage_as_parquet(compute_certified_cutoffs(holdout, rules, confidence))

    pooled_cutoffs = dict(
        cutoffs.filter(col("stratum") == _POOLED_STRATUM)
        .select("rule", "cutoff")
        .collect()
    )
    stratum_cutoffs = cutoffs.groupBy("stratum").agg(
        map_from_entries(collect_list(struct("rule", "cutoff"))).alias("cutoffs")
    )
    has_stratum_cutoffs = col("cutoffs").isNotNull()
    failures = []
    for rule in rules:
        cutoff = when(has_stratum_cutoffs, col("cutoffs")[rule.name]).otherwise(
            pooled_cutoffs.get(rule.name)
        )
        failures.append(when(_quantize_measure(rule) > cutoff, rule.name))
    guaranteed = has_stratum_cutoffs | lit(
        all(cutoff is None for cutoff in pooled_cutoffs.values())
    )
    failed_rules = array_compact(array(*failures))
    payload_bytes = octet_length("stratum") + 40 * len(rules)
    return signals.join(
        stage_side_table(stratum_cutoffs, payload_bytes), "stratum", "left"
    ).select(
        *(name for name in signals.columns if name not in ("stratum", "text_hash")),
        (~col("base_failed") & (size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
        guaranteed.alias("guaranteed"),
        "text_hash",
    )


def drop_rejected_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Drop rows rejected by ``evaluate_quality_rules``, even if their ``doc_id`` is null."""
    key_cols = unique_column_name(docs, "rejected_id"), unique_column_name(
        docs, "rejected_hash"
    )
    rejected = results.filter(~col("kept")).select("doc_id", "text_hash").distinct()
    join_condition = col("doc_id").eqNullSafe(col(key_cols[0]))
    join_condition &= xxhash64(text_or_empty()) == col(key_cols[1])
    return docs.join(
        stage_side_table(rejected.toDF(*key_cols)), join_condition, "left_anti"
    )

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col

from sectionqc.llm.mixing import mix_sources, poisson_quantile, compute_repetition_rates
from sectionqc.workspace import create_local_dataframe
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
)


def test_poisson_quantile_inverts_cdf_including_large_means(spark):
    cases = [
        (u, mean)
        for u in (1e-9, 0.2, 0.5, 0.97, 1 - 1e-7)
        for mean in (0.01, 1.0, 7.5, 2000.0)
    ]
    df = create_local_dataframe(
        spark, [*cases, (0.0, 3.0), (0.9, 0.0)], "u double, mean double"
    )
    actual = [
        row[0] for row in df.select(poisson_quantile(col("u"), col("mean"))).collect()
    ]
    for (u, mean), quantile in zip(cases, actual):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        assert quantile == next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > u)
    assert actual[-2:] == [0, 0]


def test_mixture_matches_weights_and_order_is_independent_of_partitioning(spark):
    sources = (
        ["web"] * 3000 + ["books"] * 300 + [None] * 200 + ["spam"] * 500 + ["law"] * 2
    )
    texts = ["x" * (20 if source == "books" else 10) for source in sources]
    weights = {"web": 3, "books": 4, None: 2, "law": 1, "absent": 5}
    mixed_df, repartitioned_df = (
        mix_sources(
            make_documents(spark, texts, sources=sources, partitions=n),
            weights,
            epochs=2,
        )
        for n in (1, 5)
    )
    rows = mixed_df.collect()
    assert rows == repartitioned_df.collect()
    assert "Python" not in get_executed_plan(mixed_df)

    shares = Counter()
    for row in rows:
        shares[row.source] += len(row.text) / (2 * sum(map(len, texts)))
    assert shares == pytest.approx(
        {"web": 0.3, "books": 0.4, None: 0.2, "law": 0.1}, rel=0.1
    )
    assert len({row.source for row in rows[:100]}) == 4
    copy_counts = {row.doc_id: row.n_copies for row in rows}
    assert sorted((row.doc_id, row.copy_no) for row in rows) == [
        (doc_id, copy_no)
        for doc_id in sorted(copy_counts)
        for copy_no in range(copy_counts[doc_id])
    ]


def test_temperature_flattens_source_distribution(spark):
    docs = make_documents(spark, ["x" * 900, "y" * 100, None], sources=["a", "b", "c"])
    rates = sorted(compute_repetition_rates(docs, temperature=2).collect())
    assert [row.target_share for row in rates] == pytest.approx([0.75, 0.25, 0])
    assert [row.rate for row in rates] == pytest.approx([750 / 900, 2.5, 0])


def test_handles_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id"]
    docs = make_documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 99, 99, None])
    rows = mix_sources(docs, epochs=30).collect()
    assert {row.text for row in rows} == set(texts)
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}
    assert set(Counter(row.copy_no for row in rows if row.doc_id == 99).values()) == {2}
    assert mix_sources(make_documents(spark, [])).isEmpty()
    assert mix_sources(docs, {}).isEmpty()
    with pytest.raises(ValueError):
        mix_sources(docs, {"a": -1})

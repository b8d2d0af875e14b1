from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from sectionqc.workspace import create_local_dataframe, stage_as_parquet
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text


def run_stages(spark, docs, data_dir):
    labels_df = create_local_dataframe(
        spark, [(0, 1), (None, None)], "doc_id long, quality int"
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_as_parquet(stage(spark, docs, str(data_dir)))
        assert docs.dtypes == input_dtypes or name == "sequence_packing"
        results.append(docs.collect())
    return results


def test_each_stage_applies_its_transformation(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 120) for _ in range(30)]
    footer = clean_texts[1].split("\n")[0]
    rewrapped = clean_texts[2].replace("\n", " ")
    texts = [
        *clean_texts,
        clean_texts[0],
        f"{generate_text(rng, 90)}\n{footer}",
        rewrapped,
        "spam " * 99,
        *EDGE_CASE_TEXTS,
    ]
    ids = [*range(len(texts)), 5, None]
    texts += [clean_texts[5], generate_text(rng, 70)]
    docs = make_documents(
        spark, texts, ids, sources=["rare", *[None] * (len(texts) - 1)]
    )
    docs = docs.selectExpr(
        "*", "bigint(length(text)) AS n_chars", "'own' AS n_lines", "7 AS copy_no"
    )
    filtered, line_deduped, doc_deduped, mixed, packed = run_stages(
        spark, docs, tmp_path
    )

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert count_ids(filtered) == Counter([*range(33), 5, None])
    assert count_ids(filtered) - count_ids(line_deduped) == {30: 1}
    assert count_ids(line_deduped) - count_ids(doc_deduped) == {32: 1}
    assert [row.doc_id for row in line_deduped if row.text not in texts] == [31]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert set(mixed) < set(doc_deduped) and count_ids(mixed)[0] > 1
    assert count_ids(row for row in packed if row.start == 0) == count_ids(mixed)


def test_empty_input(spark, tmp_path):
    assert run_stages(spark, make_documents(spark, []), tmp_path) == [[]] * 5


def test_sample_data_packs_with_low_padding(spark, sample_dir):
    packed_df = corpus_pipeline.run(spark, sample_dir)
    sequence_lengths = [
        row[1] for row in packed_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert max(sequence_lengths) == 2048 and sum(sequence_lengths) > 0.98 * 2048 * len(
        sequence_lengths
    )

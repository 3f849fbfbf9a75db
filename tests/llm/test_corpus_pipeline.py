"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm import corpus

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(20)
    alphabets = {"aa": "aeiklmnt", "bb": "ourstnbd"}
    langs = ["aa", "bb"] * 40
    texts = [" ".join(corpus.words(rng, 120, alphabets[lang])) for lang in langs]
    edge_cases = [
        None,
        "123 456",
        "γλώσσα που δεν έμαθε",
        texts[0],
        f"{texts[2]} tail end",
    ]
    edge_cases.append(
        f"{' '.join(corpus.words(rng, 3_000, alphabets['aa']))}\n{texts[4]}!"
    )
    rows = [
        (doc_id, text, lang, [None, "web", "books"][doc_id % 3], len(text or ""))
        for doc_id, (text, lang) in enumerate(
            zip(texts + edge_cases, langs + [None] * 6, strict=True)
        )
    ]
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows, SCHEMA))
    docs = docs.selectExpr("*", "'kept' AS score", "'kept' AS copy_no")
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    stage_dfs = [
        spark.read.parquet(str(path)) for path in sorted(tmp_path.glob("out/*/*"))
    ]
    assert [df.dtypes for df in stage_dfs[:4]] == [docs.dtypes] * 4
    labelled, trimmed, deduplicated, mixed = (df.collect() for df in stage_dfs[:4])
    predicted_langs = dict.fromkeys((83, 84, 85), "aa")
    assert {row.doc_id: row.lang for row in labelled} == dict(
        enumerate(langs)
    ) | predicted_langs
    assert sorted(row.doc_id for row in trimmed) == [*range(80), 84, 85]
    assert all("\n" not in row.text and row.n_chars == len(row.text) for row in trimmed)
    assert sorted(row.doc_id for row in deduplicated) == [*range(80), 85]
    copy_counts = Counter(row.doc_id for row in mixed)
    assert max(copy_counts.values()) == 2 and (mixed[0].score, mixed[0].copy_no) == (
        "kept",
        "kept",
    )
    assert Counter(row.doc_id for row in packed if row.piece == 0) == copy_counts


def test_empty_input(spark, tmp_path):
    corpus.table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

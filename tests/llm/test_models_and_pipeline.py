"""Learned operators by held-out accuracy, fingerprints by brute force, and the pipeline's stages."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from pagetables.llm import imatch, line_quality, queries, stages, toxicity


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.1")


@pytest.mark.parametrize(("query", "label", "least"), [(queries.toxicity_scores, "toxic", 0.85), (queries.quality_scores, "quality", 0.98)])
def test_scores_on_held_out_documents(spark, tables, query, label, least):
    scored = query(spark, tables).cache()
    assert scored.count() == queries.read_table(spark, tables, "documents").count()
    assert scored.filter("score is null or score < 0 or score > 1 or predicted != int(score >= 0.3)").count() == 0
    held = scored.filter("held_out").join(queries.read_table(spark, tables, "labels"), "doc_id")
    rows = [(row.predicted, row[label]) for row in held.select("predicted", label).collect()]
    found = sum(a == b == 1 for a, b in rows)
    assert found / sum(b for _, b in rows) > least and found / sum(a for a, _ in rows) > 0.9


def test_models_without_examples(spark):
    """No judgement, or none of one kind: every text gets a score."""
    docs = spark.createDataFrame([(1, "some text"), (2, None), (None, ""), (2, "x\n" * 5000)], "doc_id long, text string")
    for labels in ([], [(1, 1, 0)], [(None, None, None)]):
        judged = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
        for scored in (toxicity.with_toxicity(docs, toxicity.fit(docs, judged), "s"), line_quality.with_quality(docs, line_quality.fit(docs, judged), "s")):
            assert all(0 <= row.s <= 1 for row in scored.collect())


def test_line_marginals_match_all_labellings():
    unary, moves, at = np.array([0.5, -1.0, 2.0, 0.3]), np.array([[0.4, -0.2], [-0.7, 0.9]]), np.array([0, 3, 3, 4])
    odds = line_quality.marginals(unary, at, moves)[0]
    weight = np.zeros((3, 2))
    for labels in np.ndindex(2, 2, 2):
        score = np.exp(sum(unary[i] * labels[i] for i in range(3)) + moves[labels[0], labels[1]] + moves[labels[1], labels[2]])
        for i in range(3):
            weight[i, labels[i]] += score
    assert np.allclose(odds[:3], np.log(weight[:, 1] / weight[:, 0])) and odds[3] == pytest.approx(0.3)


def test_fingerprints_follow_the_order_of_ids(spark):
    """Made-up texts: equal ones far apart, an empty and a null one."""
    texts = [f"word{i % 7} shared text of{i % 7} some{i % 7} length é{i % 7} " * (1 + i % 3) for i in range(60)] + ["", None]
    rows = imatch.neighbour_fingerprints(spark.createDataFrame([(i * 3, text) for i, text in enumerate(texts)], "doc_id long, text string").repartition(5)).collect()
    found, texts = {row.doc_id // 3: row for row in rows}, [text or "" for text in texts]
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[(i + 1) % len(texts)][:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert found[i].near_next == 1.0 or found[i].fingerprint != found[(i + 1) % len(texts)].fingerprint
    assert found[0].fingerprint == found[21].fingerprint != found[1].fingerprint


def test_no_documents(spark):
    assert imatch.neighbour_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_small_edits_change_few_hashes():
    pick = np.random.default_rng(4)
    text = " ".join(f"w{x}" for x in pick.integers(0, 4000, 400))
    other = " ".join(f"w{x}" for x in pick.integers(4000, 9000, 400))
    prints = imatch.fingerprints(pa.array([text, text.replace(" ", " new ", 1), other]), np.zeros(0, np.uint64))
    assert imatch.likeness(prints[:1], prints[1:2])[0] > 0.8 > 0.1 > imatch.likeness(prints[:1], prints[2:])[0]


def test_only_texts_without_words_have_no_fingerprint():
    texts = [f"word{i}" for i in range(200)]
    prints = imatch.fingerprints(pa.array(["", *texts, "word7", None, " .", "word0 word1"]), np.zeros(0, np.uint64))
    assert prints.any(1).tolist() == [False, *[True] * 201, False, False, True]
    assert len({row.tobytes() for row in prints[1:201]}) == 200 and (prints[8] == prints[201]).all()


def test_pipeline_stages_filter_and_keep_columns(spark, data_root):
    tables = str(data_root / "sf0.01")
    docs = queries.read_table(spark, tables, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).cache()
        assert docs.columns == columns
        assert 0 < docs.count() < before, name
        before = docs.count()
    encoded = corpus_pipeline.run(spark, tables)
    assert encoded.count() == before
    assert encoded.filter("size(token_ids) = 0 and length(trim(text)) > 0").count() == 0


def test_one_row_of_each_group_stays(spark):
    """Made-up texts: ids that repeat, on one text and on several, and rows without an id."""
    a, b, c = (" ".join(f"{word}{i}" for i in range(60)) for word in ("red", "green", "blue"))
    rows = [(1, a), (1, a), (2, a), (5, a), (5, b), (6, b), (7, c), (None, c), (None, c)]
    docs = spark.createDataFrame([(i, text, "made up") for i, text in rows], "doc_id long, text string, source string").repartition(3)
    found = stages.keep_one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((row.doc_id or 0, row.text) for row in found.collect()) == sorted([(1, a), (5, b), (7, c), (0, c), (0, c)])

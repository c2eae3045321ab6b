"""Vector operators against all pairs, and the pipeline's stages on odd tables."""

import numpy as np
import pytest

import corpus_pipeline
from stratus.llm.cap_join import similar_vectors
from stratus.llm.vector_search import nearest

NAN = float("nan")


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 16))
    rows = [(i, (centres[i % 60] + 0.07 * rng.standard_normal(16)).tolist()) for i in range(400)]
    rows += [(400, rows[3][1]), (401, rows[3][1]), (402, None), (403, [0.0] * 16), (404, [NAN] * 16), (405, []), (406, [1.0, None] * 8)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as n_links", "2 as cell")


def _unit(rows):
    good = [(i, np.array(v, np.float32).astype(float)) for i, v in rows if i < 402]
    ids, matrix = np.array([i for i, _ in good]), np.stack([v for _, v in good])
    return ids, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_similar_vectors_equal_all_pairs(spark, vectors):
    rows, table = vectors
    ids, unit = _unit(rows)
    close = unit @ unit.T >= 0.95
    reach = close
    while (now := reach.astype(int) @ reach > 0).sum() > reach.sum():
        reach = now
    found = {r.vec_id: r for r in similar_vectors(table).collect()}
    assert [found[i].n_links for i in ids] == (close.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in ids] == [int(ids[r].min()) for r in reach]
    assert all(found[i].n_links == 0 and found[i].kept for i in range(402, 407))
    assert similar_vectors(table.limit(0)).count() == 0


def test_nearest_equal_all_pairs(spark, vectors):
    rows, table = vectors
    ids, unit = _unit(rows)
    found = {}
    for r in nearest(table, table.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    hits = 0
    for i in range(0, 401, 20):
        score = np.round(unit @ unit[i], 12)
        score[i] = -9
        hits += len(set(ids[np.lexsort((ids, -score))[:5]]) & {v for _, v in found[i]})
        assert [rank for rank, _ in sorted(found[i])] == [1, 2, 3, 4, 5]
    assert hits >= 0.97 * 5 * 21
    assert nearest(table.limit(0), table).count() == 0


@pytest.mark.parametrize("texts", [[], [None, "", "one two", "one two", "mail a@b.example now", "word " * 5000]])
def test_stages_keep_columns_and_clean_documents(spark, table, texts):
    docs = table(texts, clash=True)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == columns, name
        if texts and name == "near_duplicates":
            assert sorted(r.doc_id for r in docs.collect()) == [2, 4, 5]
        if texts and name == "personal_data":
            assert {r.doc_id: r.text for r in docs.collect()}[4] == "mail [email] now"
    last = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert len(last) == docs.count() and all(r.exact for r in last)

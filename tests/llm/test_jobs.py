"""Every job over a data folder, with null, empty and repeated texts and with empty tables.

The addresses and numbers are made up for the tests.
"""

import hashlib

import pytest

from stratus.llm import queries

CARD = "4929348385146306"  # made up; passes the checksum
TEXTS = [f"a@b.example 10.0.0.1 or {CARD} +49 30 1234567", None, "", "same words over and over again", "same words over and over again", "x@y.z, 300.1.1.1"]


@pytest.fixture
def folder(table, tmp_path):
    def write(texts):
        path = str(tmp_path / str(len(texts)))
        table(texts).write.parquet(f"{path}/documents.parquet")
        return path

    return write


def test_personal_data_counts_and_digest(spark, folder):
    found = {r.doc_id: r for r in queries.personal_data(spark, folder(TEXTS)).collect()}
    counts = {i: (r.n_email, r.n_ip, r.n_card, r.n_phone) for i, r in found.items()}
    assert counts == {0: (1, 1, 1, 1), 1: (0,) * 4, 2: (0,) * 4, 3: (0,) * 4, 4: (0,) * 4, 5: (1, 0, 0, 0)}
    spans = "email:0:11,ip:12:20,card:24:40,phone:41:55"
    assert found[0].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert found[1].base_sha256 == hashlib.sha256(b"").hexdigest() and found[1].spans == ""


@pytest.mark.parametrize("job", [queries.similar_embeddings, queries.nearest_embeddings])
def test_vector_jobs(spark, tmp_path, job):
    rows = [(i, [1.0, i / 9, 0.5]) for i in range(60)] + [(100, None), (150, [0.0] * 3)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = job(spark, str(tmp_path)).collect()
    if job is queries.similar_embeddings:
        assert sorted(r.vec_id for r in found) == [i for i, _ in rows]
    else:
        assert sorted((r.query_id, r["rank"]) for r in found) == [(q, k) for q in (0, 50) for k in range(1, 6)]

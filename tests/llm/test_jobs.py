"""The jobs as users run them: result columns, and the same rows as their expected-result statements."""

import hashlib
import os
import random

import duckdb
import pytest

from feedkeeper.llm import jobs
from helpers import assert_same, duck_rows, spark_rows

CASES = {"page_archive": (jobs.page_archive, jobs.PAGE_ARCHIVE_SQL), "source_divergence": (jobs.source_divergence, jobs.SOURCE_DIVERGENCE_SQL)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    for table in ("documents", "pages"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/{table}.parquet')")
    job, sql = CASES[name]
    ours = job(spark, path)
    assert ours.columns == [d[0] for d in con.execute(sql).description]
    assert_same(spark_rows(ours), duck_rows(con, sql))


def test_passages_of_400_bytes_are_removed_and_shorter_ones_stay(spark, documents, scratch):
    rng = random.Random(5)
    prose = lambda size: "".join(rng.choices("abcdefgh ", k=size))  # made up for the test
    long, short = prose(400), prose(399)
    around = [(prose(90) + "1", "2" + prose(70)), (prose(300) + "3", "4" + prose(20))]
    texts = [before + passage + after for passage in (long, short) for before, after in around]
    kept = [before + after for before, after in around] + texts[2:]
    documents(list(enumerate(texts))).write.parquet(os.path.join(scratch, "documents.parquet"))
    found = jobs.repeated_passages(spark, scratch)
    assert found.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    sizes = [(491 + 71, 400, 1), (701 + 21, 400, 1), (490 + 71, 0, 0), (700 + 21, 0, 0)]
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in kept]
    assert sorted(map(tuple, found.collect())) == [(i, *size, digest) for i, (size, digest) in enumerate(zip(sizes, digests))]

"""Intermediate tables go when the block that saved them ends; what it hands on stays."""

import glob
import os

import pytest

from feedkeeper.llm.simhash import near_duplicates
from feedkeeper.llm.storage import saved, temporary_tables
from feedkeeper.workspace import state_root


def tables(spark, name):
    return glob.glob(f"{state_root(spark).removeprefix('file:')}/runs/{name}-*")


def test_tables_are_removed_when_their_block_ends(spark):
    with temporary_tables(spark):
        with temporary_tables(spark):
            saved(spark.range(3), "inner")
            handed_on = saved(spark.range(4), "handed-on", keep=True)
        assert not tables(spark, "inner") and handed_on.count() == 4
        result = saved(handed_on.where("id > 1"), "result", keep=True)
    assert not tables(spark, "handed-on") and result.count() == 2


def test_a_failed_block_leaves_no_tables(spark):
    with pytest.raises(ValueError), temporary_tables(spark):
        saved(spark.range(3), "unfinished")
        raise ValueError
    assert not tables(spark, "unfinished")


def test_near_duplicates_leave_only_what_their_result_reads(spark, documents):
    before = {name for path in tables(spark, "*") for name in [os.path.basename(path)]}
    result = near_duplicates(documents([(1, "one two three four"), (2, "one two three four"), (3, "else")]))
    made = {os.path.basename(path) for path in tables(spark, "*")} - before
    assert {name.rsplit("-", 1)[0] for name in made} == {"fingerprints", "fingerprint-groups"}
    assert sorted((r["doc_id"], r["component_id"]) for r in result.collect()) == [(1, 1), (2, 1), (3, 3)]

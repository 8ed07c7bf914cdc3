"""Shared work folders and the command-line runner."""

from __future__ import annotations

import pytest

from loadkit import workspace
from loadkit.__main__ import main, resolve
from loadkit.plans import words


def test_shared_root_uses_checkpoint_dir(spark):
    root = workspace.shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = workspace.new_folder(spark, "x"), workspace.new_folder(spark, "x")
    assert a != b and a.startswith(root + "/loadkit/x-")


def test_resolve_jobs():
    assert resolve("words.word_count_top10") is words.word_count_top10
    with pytest.raises(SystemExit):
        resolve("words.nothing_here")
    with pytest.raises(SystemExit):
        resolve("word_count_top10")


def test_cli_writes_result(spark, sf0001, scratch):
    main(["words.word_count_top10", sf0001, f"{scratch}/top"])
    got = spark.read.parquet(f"{scratch}/top").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, words.word_count_top10(spark, sf0001).collect()))

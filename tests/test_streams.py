"""Streaming ingest, merge and word counts: stops, restarts and replayed batches."""

from __future__ import annotations

import glob
import os

import pytest

from pyspark.sql import functions as F

from loadkit.operators import landing as L
from loadkit.operators import words as W
from loadkit.streaming import hires as SH
from loadkit.streaming import words as SW
from tests.compare import spark_rows


def _landed_files(spark, folder):
    lines = spark.read.parquet(f"{folder}/landed_lines.parquet").where(F.col("target") == L.HIRES)
    files = [r.file_name for r in lines.select("file_name", "landed_at").distinct().orderBy("landed_at", "file_name").collect()]
    return lines, files


def _stage(lines, files, source, wave):
    lines.where(F.col("file_name").isin(files)).repartition("file_name").write.parquet(f"{source}/wave={wave}")


def _forget_last_batch(checkpoint):
    """Drop the newest batch commit, as if the job stopped after writing but before committing."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_ingest_restarts_and_replays(spark, odd, scratch):
    lines, files = _landed_files(spark, odd)
    source, table, quarantine, ckpt, log = (f"{scratch}/{x}" for x in ("src", "t", "q", "ck", "log"))
    half = len(files) // 2
    for wave, chunk in enumerate((files[:half], files[half:])):
        _stage(lines, chunk, source, wave)
        SH.ingest_hires(SH.read_landed_stream(spark, f"{source}/*", 2), table, quarantine, ckpt, log_table=log)
    _forget_last_batch(ckpt)
    SH.ingest_hires(SH.read_landed_stream(spark, f"{source}/*", 2), table, quarantine, ckpt, log_table=log)
    totals = spark.read.parquet(log).agg(F.sum("records"), F.sum("loaded"), F.sum("rejected")).first()
    per_file = L.counts_by_file(lines).agg(F.sum("records"), F.sum("loaded"), F.sum("rejected")).first()
    assert tuple(totals) == tuple(per_file)
    want = L.accepted_hires(lines).drop("landed_at")
    assert spark_rows(SH.read_ingested(spark, table)) == spark_rows(want)
    rejected = L.quarantine(lines).where("rejected").select("file_name", "line_no", "line", "reason")
    assert spark_rows(SH.read_ingested(spark, quarantine, SH.QUARANTINE_SCHEMA)) == spark_rows(rejected)
    assert SH.read_ingested(spark, f"{scratch}/never_written").count() == 0


@pytest.mark.parametrize("compact_every", [None, 3])
def test_merge_restarts_and_replays(spark, odd, scratch, compact_every):
    lines, files = _landed_files(spark, odd)
    source, table, ckpt = (f"{scratch}/{x}" for x in ("src", "t", "ck"))
    half = len(files) // 2
    want = spark_rows(L.upsert_hires(lines))
    # Later files arrive first: the merge must still apply landings in landing order.
    for wave, chunk in enumerate((files[half:], files[:half])):
        _stage(lines, chunk, source, wave)
        SH.merge_hires(SH.read_landed_stream(spark, f"{source}/*", 1), table, ckpt, compact_every=compact_every)
    _forget_last_batch(ckpt)
    SH.merge_hires(SH.read_landed_stream(spark, f"{source}/*", 1), table, ckpt, compact_every=compact_every)
    assert spark_rows(SH.read_current_hires(spark, table)) == want
    if compact_every is not None:
        last = max(int(os.path.basename(p)) for p in glob.glob(f"{ckpt}/commits/[0-9]*"))
        SH.compact_hires(spark, table, through=last)
        SH.compact_hires(spark, table, through=last)
        assert spark_rows(SH.read_current_hires(spark, table)) == want


def test_folds_write_in_proportion_to_the_changes(spark, scratch):
    source, table, checkpoint = (f"{scratch}/{x}" for x in ("src", "t", "ck"))
    rows = spark.range(12 * 200).select(
        F.format_string("f%02d.csv", F.floor(F.col("id") / 200)).alias("file_name"),
        F.lit(L.HIRES).alias("target"),
        (F.col("id") % 200 + 1).cast("int").alias("line_no"),
        F.concat("id", F.lit(",Made Up,2024-01-01T00:00:00Z,1,1")).alias("line"),
        F.timestamp_seconds(F.floor(F.col("id") / 200)).alias("landed_at"),
    )
    for wave in range(12):
        _stage(rows, [f"f{wave:02}.csv"], source, wave)
    SH.merge_hires(SH.read_landed_stream(spark, f"{source}/*", 1), table, checkpoint, compact_every=1)
    assert len(glob.glob(f"{checkpoint}/commits/[0-9]*")) == 12
    assert 2 <= len(glob.glob(f"{table}/_commits/[0-9]*")) <= 6
    assert spark_rows(SH.read_current_hires(spark, table)) == spark_rows(L.upsert_hires(rows))


def test_running_word_counts(spark, odd, scratch):
    books = spark.read.parquet(f"{odd}/book_lines.parquet")
    ids = sorted(r.book_id for r in books.select("book_id").distinct().collect())
    source, table, ckpt = (f"{scratch}/{x}" for x in ("src", "t", "ck"))
    half = len(ids) // 2
    for wave, chunk in enumerate((ids[:half], ids[half:])):
        (
            books.where(F.col("book_id").isin(chunk))
            .repartition("book_id")
            .sortWithinPartitions("book_id", "line_no")
            .select("book_id", "line")
            .write.partitionBy("book_id")
            .text(f"{source}/wave={wave}")
        )
        SW.running_word_counts(SW.read_text_stream(spark, f"{source}/*/*", 3), table, ckpt)
    _forget_last_batch(ckpt)
    SW.running_word_counts(SW.read_text_stream(spark, f"{source}/*/*", 3), table, ckpt)
    want = W.word_count(W.tokenize(books, positions=False))
    assert spark_rows(SW.read_word_counts(spark, table)) == spark_rows(want)

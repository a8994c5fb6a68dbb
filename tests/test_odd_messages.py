"""Messages that are damaged on purpose for these tests, and micro-batches that empty a table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chatterlens.functions.timefns import event_time
from chatterlens.plans import messages as plans
from chatterlens.schemas import ENVELOPE
from chatterlens.sources import messages as msg
from chatterlens.streaming import jobs

NOON = dt.datetime(2025, 6, 6, 12)


def envelope(spark, payloads, start=0):
    rows = [(None, p.encode(), "comments", 0, start + i, NOON - dt.timedelta(seconds=start), 0, None)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE)


@pytest.mark.parametrize("rest", [" trailing", ', {"id":"b"}', "] x", "} x", "]", ', "v":1', "{}"])
def test_text_after_the_object_is_not_a_comment(spark, rest):
    good = '{"id":"a","created":1,"body":"[x]}"}'
    df = envelope(spark, [good + rest, f" {good}\n"])
    assert [r.id for r in msg.decode_messages(df).orderBy("offset").collect()] == [None, "a"]
    assert [r.offset for r in msg.undecodable_messages(df).collect()] == [0]


def test_payloads_that_are_no_text_are_quarantined(spark):
    rows = [(None, v, "comments", 0, i, NOON, 0, None)
            for i, v in enumerate([b"\xff\xfe{", b'{"id":"a\xe9', b"\xf0\x9f\x98", None, b""])]
    df = spark.createDataFrame(rows, ENVELOPE)
    found = [r.payload for r in msg.undecodable_messages(df).orderBy("offset").collect()]
    assert found == ["\ufffd\ufffd{", '{"id":"a\ufffd', "\ufffd", None, ""]


def test_creation_times_out_of_range(spark, tmp_path):
    times = [1749222000, 1749222000000, 1749222000000000, 2**63 - 1, -(2**63)]
    found = spark.createDataFrame([(t,) for t in times], "t long").select(event_time("t").isNotNull().alias("ok"))
    assert [r.ok for r in found.collect()] == [True, False, False, False, False]
    payloads = [f'{{"id":"a{i}","created":{t},"community":"c"}}' for i, t in enumerate(times)]
    envelope(spark, payloads).write.parquet(f"{tmp_path}/comment_messages.parquet")
    row = plans.late_arrivals(spark, str(tmp_path)).first()
    assert (row.messages, row.early) == (5, 4)


def test_a_batch_can_empty_the_word_table(spark, data_dir):
    root = jobs.new_run_dir(spark, "test_empty_words")
    ctx = jobs.JobContext(spark, data_dir)
    pipeline = jobs.CommentPipeline(spark, root, ctx.sentiment, ctx.stop_words, None, ("words",))
    comment = '{{"id":"a","created":1749222000,"community":"c","body":"{}"}}'
    pipeline.process(envelope(spark, [comment.format("hello world")]), 0)
    assert {r.ngram for r in pipeline.word_table().collect()} == {"hello", "world"}
    pipeline.process(envelope(spark, [comment.format("")], start=60), 1)  # sent earlier, so it is the first copy
    assert pipeline.word_table().count() == 0


def test_sketch_counts_within_its_error(spark, data_dir):
    exact = {(r.community, r.ngram): r.frequency for r in plans.global_word_stats(spark, data_dir).collect()}
    totals: dict = {}
    for (community, _), n in exact.items():
        totals[community] = totals.get(community, 0) + n
    rows = plans.approx_top_words_sketch(spark, data_dir).collect()
    assert rows and {r.community for r in rows} == totals.keys()
    assert all(abs(r.frequency_estimate - exact[r.community, r.ngram]) <= totals[r.community] / 1000 for r in rows)


def test_open_windows_are_in_the_watermarked_totals(spark, small_dir):
    found = jobs.watermarked_word_stats(spark, small_dir).agg(F.max("window_end")).first()[0]
    newest = jobs.stream_enrich(spark, small_dir).agg(F.max("timestamp")).first()[0]
    assert found > newest - dt.timedelta(hours=1)

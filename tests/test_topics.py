"""Topic streams: resumed by offset, without lost or repeated messages. All messages are made up."""

from collections import Counter, defaultdict

import pytest

from tidepool.streaming import jobs

MESSAGE = "partition int, msg_offset long, msg_key string, value string"


def publish(spark, topic, rows):
    spark.createDataFrame(rows, MESSAGE).repartition(2).sortWithinPartitions("msg_offset").write.mode("append").partitionBy("partition").parquet(topic)


def messages(start, end):
    """Two partitions that share offsets, with gaps; the second starts late."""
    texts = ["to be or not", " to  be ", None, "", "   ", "Be\tto été", "to"]
    return [(p, 3 * k, None if k % 4 else "room", texts[(k + p) % 7]) for k in range(start, end) for p in (0, 1) if p == 0 or k > 4]


def test_counts_go_on_from_the_committed_offsets(spark, tmp_path):
    topic, root = str(tmp_path / "topic"), str(tmp_path / "job")
    rows = messages(0, 40)
    publish(spark, topic, rows[:50])
    jobs.topic_token_counts(spark, topic, root=root, until={0: 31, 1: 33})
    jobs.topic_token_counts(spark, topic, root=root)
    publish(spark, topic, rows[50:])
    got = jobs.topic_token_counts(spark, f"file://{topic}", root=root).collect()
    seen, expected = Counter(), []
    for p, offset, _, value in sorted(rows, key=lambda r: r[:2]):
        for pos, token in enumerate((value or "").rstrip(" ").split(" ") if (value or "").strip(" ") else []):
            seen[p, token] += 1
            expected.append((p, offset, pos, token, seen[p, token]))
    assert sorted(tuple(r)[:5] for r in got) == expected
    by_token, last = defaultdict(list), {}
    for r in sorted(got, key=lambda r: (r.partition, r.msg_offset, r.pos)):
        by_token[r.token].append(r.n)
        assert r.n > last.get((r.partition, r.token), 0)
        last[r.partition, r.token] = r.n
    assert all(sorted(n) == list(range(1, len(n) + 1)) for n in by_token.values())


def test_messages_arrive_once(spark, tmp_path):
    topic, root = str(tmp_path / "topic"), str(tmp_path / "job")
    rows = messages(0, 20)
    publish(spark, topic, rows)
    assert jobs.topic_ingest(spark, topic, root=root, until={0: 10}).where("partition = 0").count() == 4
    assert sorted(map(str, map(tuple, jobs.topic_ingest(spark, topic, root=root).collect()))) == sorted(map(str, rows))
    with pytest.raises(Exception, match="already read"):
        jobs.topic_ingest(spark, topic, root=root, until={0: 5})

from quarry.plans import topics
from tests.conftest import rows, sort_rows


def _messages(small_dir):
    import pyarrow.parquet as pq

    return pq.read_table(small_dir + "/topic_messages.parquet").to_pylist()


def _dec(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def _words(line):
    if line == "":
        return [""]
    s = line.rstrip(" ")
    return s.split(" ") if s else []


def test_read_topic_decodes(spark, small_dir):
    want = sort_rows((m["topic"], m["partition_id"], m["msg_offset"], _dec(m["msg_key"]), _dec(m["msg_value"]))
                     for m in _messages(small_dir) if m["topic"] in ("words", "access"))
    got = rows(topics.read_topic(spark, small_dir), "topic", "partition_id", "msg_offset", "msg_key", "msg_value")
    assert got == want


def test_write_topic_publishes_word_counts(spark, small_dir):
    from quarry.plans.documents import corpus_word_counts

    counts = {r.word: r.cnt for r in corpus_word_counts(spark, small_dir).collect()}
    got = topics.write_topic(spark, small_dir).collect()
    assert {r.topic for r in got} == {"word_counts"} and all(r.msg_key is None for r in got)
    assert sorted(r.msg_value for r in got) == sorted(f"{w}\t{c}" for w, c in counts.items())

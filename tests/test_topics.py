from keyroute.sources.topics import (read_topic,
                                     write_topic)


def test_folder_topic_round_trip(spark, sf_small, workdir):
    raw = spark.read.parquet(f"{sf_small}/wire_log.parquet")
    write_topic(raw, workdir, "in.orders")
    back = read_topic(spark, workdir, "in.orders")
    assert sorted(back.collect(), key=repr) == sorted(raw.collect(), key=repr)

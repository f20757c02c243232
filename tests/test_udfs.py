from pyspark.sql import functions as F

from eventide.operators import patterns, udfs


def test_keyed_process_matches_fold(spark, odd):
    orders = spark.read.parquet(f"{odd}/order_log.parquet")
    events = orders.select(
        "oid",
        F.col("action_time").alias("t"),
        F.when(F.col("status") == "create", 0).when(F.col("status") == "pay", 1).alias("k"),
    ).where("k IS NOT NULL")

    def machine(key, pdf):
        is_open, ct = False, 0
        for t, k in zip(pdf["t"], pdf["k"]):
            if is_open and ct + 900 <= t:
                yield key[0], "timeout", ct, 0
                is_open = False
            if k == 0 and not is_open:
                is_open, ct = True, int(t)
            elif k == 1 and is_open:
                yield key[0], "paid", ct, int(t)
                is_open = False
        if is_open:
            yield key[0], "timeout", ct, 0

    got = udfs.keyed_process(events, ["oid"], ["t", "k"], machine,
                             "oid string, msg string, create_time bigint, pay_time bigint")
    fold = patterns.followed_or_timeout(orders, "oid", "action_time", F.col("status") == "create",
                                        F.col("status") == "pay", 900)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, fold.collect()))

from ledgerwatch.session import configure_for_input, input_bytes


def test_partitions_follow_input_size(spark, data_root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert input_bytes(spark, f"{data_root}/sf0.001/ledger_rows.parquet") > 0
        small = configure_for_input(spark, 10 << 20)
        assert small["spark.sql.shuffle.partitions"] == "200"
        big = configure_for_input(spark, 100 << 40)
        assert big["spark.sql.shuffle.partitions"] == str((100 << 40) // (256 << 20))
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

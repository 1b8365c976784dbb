"""Test that stored tables have low storage overhead."""


def test_hashed_key_compresses_to_about_half_its_length(spark, store):
    store.replace("keys", spark.range(20_000).selectExpr("md5(string(id)) AS key"))
    assert store.size("keys", ["all"]) < 20 * 20_000

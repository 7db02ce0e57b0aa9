"""Hash keys and fingerprints against values computed independently with hashlib."""

import hashlib

from pyspark.sql import functions as F

from cdcvault.functions import hashing as H
from cdcvault.presets import TRANSACTION_HASHDIFF
from tests.golden import feed


def md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def test_hash_vectors(spark):
    rows = {r["id"]: r for r in feed(spark).where(F.col("operation") == "I").select(
        "id",
        H.hub_hash_key("id").alias("tx"),
        H.hub_hash_key("client_id").alias("client"),
        H.link_hash_key("id", "client_id").alias("link"),
        H.composite_hash_key("transaction_type", "subtype").alias("type"),
        H.row_hashdiff(TRANSACTION_HASHDIFF).alias("hash"),
    ).collect()}
    one, two, three = rows[1], rows[2], rows[3]
    assert one["tx"] == md5("1") == "c4ca4238a0b923820dcc509a6f75849b"
    assert one["client"] == md5("10")
    assert one["link"] == md5(md5("1") + md5("10"))
    assert one["type"] == md5("debitpos")
    assert one["hash"] == md5("50" + "2024-01-01 09:00:00" + md5("debit") + md5("acme") + "I")
    # A missing client leaves its hash out of the link key, which is never NULL.
    assert two["client"] is None
    assert two["link"] == md5(md5("2"))
    # Unseparated parts merge ('ab', 'a') and ('a', 'ba').
    assert two["type"] == three["type"] == md5("aba")
    assert two["hash"] == md5("2024-01-01 09:00:00" + md5("ab") + "I")


def test_all_null_parts_hash_empty_text(spark):
    df = spark.createDataFrame([(None, None)], "a string, b string")
    got = df.select(H.composite_hash_key("a", "b").alias("k")).first()["k"]
    assert got == md5("") == "d41d8cd98f00b204e9800998ecf8427e"


def test_separated_key_keeps_pairs_apart(spark):
    df = spark.createDataFrame([("credit", "card"), ("creditcard", None), ("a", None), (None, "a")], "t string, s string")
    raw = [r[0] for r in df.select(H.composite_hash_key("t", "s")).collect()]
    sep = [r[0] for r in df.select(H.separated_hash_key("t", "s")).collect()]
    assert raw[0] == raw[1] and raw[2] == raw[3]
    assert len(set(sep)) == 4
    assert all(len(k) == 32 for k in sep)


def test_text_forms(spark):
    df = spark.sql(
        "select cast('2024-01-01 12:00:00.5' as timestamp_ntz) a, cast('2024-01-01 12:00:00' as timestamp_ntz) b,"
        " cast(-42 as int) c, cast(7 as bigint) d"
    )
    row = df.select(*[H.text(c).alias(c) for c in "abcd"]).first()
    assert (row["a"], row["b"], row["c"], row["d"]) == ("2024-01-01 12:00:00.5", "2024-01-01 12:00:00", "-42", "7")


def test_float_inputs_are_rejected(spark):
    import pytest

    df = spark.createDataFrame([(1.5,)], "x double")
    with pytest.raises(TypeError):
        H.check_textable(df.schema, ["x"])

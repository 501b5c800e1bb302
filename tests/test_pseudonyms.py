"""Exports for analysts: keyed hashes instead of ids, no rare profiles, no personal data."""

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import pseudonyms
from tillroll.sources import RAW_TABLES


@pytest.mark.parametrize("secret", ["short", "é" * 90])
def test_keys_are_keyed_hashes(spark, secret):
    ids = spark.createDataFrame([(1,), (-77,), (2**60,), (None,)], "customer_id long").withColumn("k", pseudonyms.customer_key(spark, secret))
    for row in ids.collect():
        expected = None if row.customer_id is None else hmac.new(secret.encode(), str(row.customer_id).encode(), hashlib.sha256).hexdigest()
        assert row.k == expected


def test_a_secret_is_needed_and_stays_out_of_plans(spark):
    with pytest.raises(ValueError):
        pseudonyms.customer_key(spark, "")
    plan = spark.range(1).withColumn("k", pseudonyms.customer_key(spark, "s3cret-for-test", "id"))._jdf.queryExecution().toString()
    pad = bytes(b ^ 0x36 for b in b"s3cret-for-test")
    assert "s3cret" not in plan and pad.hex().upper() not in plan.upper().replace(" ", "")


def test_rare_profiles_are_hidden(spark):
    # Made-up customers.
    rows = [(i, "18-25", "DE") for i in range(10)] + [(i, None, None) for i in range(10, 19)] + [(19, "18-25", "FR")]
    people = spark.createDataFrame(rows, "customer_id long, age_group string, country_code string").withColumn("registration_date", F.lit("2020-05-01").cast("timestamp_ntz"))
    found = pseudonyms.pseudonymous_customers(people, F.col("customer_id").cast("string")).collect()
    assert len(found) == 20
    assert {tuple(r)[1:] for r in found if int(r.customer_key) < 10} == {("18-25", "DE", 2020)}
    assert {tuple(r)[1:] for r in found if int(r.customer_key) >= 10} == {(None, None, None)}


def test_exported_tables_join_without_personal_data(spark, sf001, scratch_dir):
    clean = {t: getattr(jobs, f"{t}_clean")(spark, sf001) for t in RAW_TABLES}
    clean["orders"] = clean["orders"].withColumn("delivery_address", F.lit("made up"))
    paths = pseudonyms.export_pseudonymous(spark, clean, "a secret", f"{scratch_dir}/export")
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    personal = {"customer_id", "first_name", "last_name", "email", "phone", "date_of_birth", "city", "title", "review_text", "delivery_address"}
    assert len(tables) == 5 and not any(personal & set(t.columns) for t in tables.values())
    sizes = lambda df, key: sorted(r[0] for r in df.groupBy(F.col(key).isNull(), key).count().select("count").collect())
    for name in ("orders", "reviews"):
        assert sizes(tables[name], "customer_key") == sizes(clean[name], "customer_id")
    known = tables["orders"].join(tables["customers"], "customer_key").count()
    assert known == clean["orders"].join(clean["customers"].select("customer_id").distinct(), "customer_id").count()

"""Pattern streams over many keys that have few events each."""

from pyspark.sql import functions as F

from larkspur import schemas
from larkspur.sources.tables import read_table_stream
from larkspur.streaming import filtered_clicks, patterns
from larkspur.streaming.sinks import run_until_done, start, state_on_disk

START = 1_772_409_600
KEYS = 20_000


def run(spark, tmp_path, table, rows, stream):
    """What ``stream`` returns for made-up ``rows``, counted by its last column, and the most values its state had."""
    schema = schemas.TABLES[table]
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in rows.columns]
    rows.select("*", *missing).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.parquet(str(tmp_path / f"{table}.parquet"))
    found = {}

    def count(batch, _):
        for value, n in batch.groupBy(batch.columns[-1]).count().collect():
            found[value] = found.get(value, 0) + n

    with state_on_disk(spark):
        query = start(stream(read_table_stream(spark, str(tmp_path), table)), str(tmp_path / "checkpoint"), "append", sink=count)
        run_until_done(query)
    return found, max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress)


def test_orders_share_state(spark, tmp_path):
    end = f"{START} + if(id = 2 * {KEYS}, 5000, id % 500)"
    rows = spark.range(2 * KEYS + 1).selectExpr("id AS seq", f"id % {KEYS} AS order_id", f"{end} AS epoch_s",
                                                f"if(id < {KEYS}, 'create', if(id % 2 = 0, 'pay', 'other')) AS event_type")
    found, values = run(spark, tmp_path, "order_events", rows, patterns.order_timeouts_stream)
    assert found == {"paid": KEYS // 2, "timeout": KEYS // 2} and values < KEYS / 2


def test_capped_clicks_share_state(spark, tmp_path):
    rows = spark.range(KEYS + 1).selectExpr("id AS seq", "id AS user_id", "id % 9 AS ad_id", f"{START} + if(id = {KEYS}, 5000, id % 500) AS epoch_s")
    found, values = run(spark, tmp_path, "ad_clicks", rows, patterns.ad_click_cap_stream)
    assert found == {"pass": KEYS} and values < KEYS / 2


def test_filtered_clicks_share_state(spark, tmp_path):
    rows = spark.range(KEYS).selectExpr("id AS seq", "id AS user_id", "id % 9 AS ad_id", f"{START} + id % 500 AS epoch_s")
    found, values = run(spark, tmp_path, "ad_clicks", rows, filtered_clicks.capped_clicks_stream)
    assert found == {"pass": KEYS} and values < KEYS / 2


def two_fails_each(spark):
    return spark.range(2 * KEYS + 1).selectExpr("id AS seq", f"id % {KEYS} AS user_id", f"{START} + if(id = 2 * {KEYS}, 5000, id div {KEYS}) AS epoch_s",
                                                "'fail' AS event_type")


def test_login_bursts_share_state(spark, tmp_path):
    found, values = run(spark, tmp_path, "login_events", two_fails_each(spark), patterns.login_fail_bursts_stream)
    assert found == {2: KEYS} and values < KEYS / 2


def test_login_pairs_share_state(spark, tmp_path):
    found, values = run(spark, tmp_path, "login_events", two_fails_each(spark), patterns.login_fail_pairs_stream)
    assert found == {"fail!!": KEYS} and values < KEYS / 2

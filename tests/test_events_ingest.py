"""Event streams, the limiter replay, and the ingest checks."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from shoplens.plans import ingest as ingest_plans
from shoplens.plans import sales
from shoplens.sources import ingest, store, tables
from shoplens.streaming import events, limiter, live_limiter


def _brute_force_limiter(calls, limit, length):
    out = {}
    by_client = {}
    for eid, ip, t in sorted(set(calls), key=lambda c: (c[1], c[2], c[0])):
        by_client.setdefault(ip, []).append((eid, t))
    for ip, seq in by_client.items():
        start, count = None, 0
        for eid, t in seq:
            if start is None or (t - start).total_seconds() >= length:
                start, count, ok = t, 1, True
            elif count >= limit:
                ok = False
            else:
                count, ok = count + 1, True
            out[eid] = (start, ok)
    return out


def _call_log(seed: int) -> list[tuple]:
    """Made-up calls (id, time, client): busy and quiet clients, pauses, equal times, redelivered copies."""
    rng = random.Random(seed)
    rows, t = [], dt.datetime(2024, 6, 1)
    for eid in range(1500):
        ip = "198.51.100.7" if rng.random() < 0.6 else f"203.0.113.{rng.randint(1, 5)}"
        t = t + dt.timedelta(seconds=rng.choice([0, 0.2, 0.5, 1, 3] + [30, 90] * (seed % 2)))
        rows.append((eid, t, ip))
    return rows + rows[:40]


def _save_calls(spark, rows, path):
    spark.createDataFrame([(e, ts, None, ip, None, "page_view", "{}") for e, ts, ip in rows], EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize(("seed", "blocks"), [(2, 12), (3, None), (4, 40)])
def test_limiter_replay_equals_the_limiter(spark, tmp_path, seed, blocks):
    rows, src = _call_log(seed), str(tmp_path / "events")
    _save_calls(spark, rows, src)
    expected = _brute_force_limiter([(e, ip, ts) for e, ts, ip in rows], 5, 10)
    batch = limiter.rate_window_audit(spark.read.parquet(src), limit=5, length_seconds=10, blocks=blocks).collect()
    assert len(batch) == len(expected) and {r["event_id"]: (r["window_start"], r["allowed"]) for r in batch} == expected


def test_limiter_stream_takes_files_in_any_order_and_sets_late_calls_aside(spark, tmp_path):
    rows, src, out = _call_log(4), str(tmp_path / "events"), str(tmp_path / "stream")
    expected = _brute_force_limiter([(e, ip, ts) for e, ts, ip in rows], 5, 10)
    run = {"limit": 5, "length_seconds": 10, "delay": "2 hours"}
    for part in (rows[1000:], rows[:500]):  # the later calls come first
        _save_calls(spark, part, src)
        live_limiter.replay_limiter_stream(spark, src, out, f"{out}/_checkpoint", **run)
    _save_calls(spark, rows[500:1000], src)
    live_limiter.replay_limiter_stream(spark, src, out, f"{out}/_checkpoint", **run, complete=True)
    stream = events.read_batches(spark, f"{out}/audit", live_limiter.AUDIT_SCHEMA).collect()
    assert len(stream) == len(expected) and {r["event_id"]: (r["window_start"], r["allowed"]) for r in stream} == expected
    _save_calls(spark, [(9999, dt.datetime(2024, 6, 1), "203.0.113.1")], src)
    live_limiter.replay_limiter_stream(spark, src, out, f"{out}/_checkpoint", **run)
    late = events.read_batches(spark, f"{out}/late", live_limiter.LATE_SCHEMA).collect()
    assert [(r.event_id, r.client_ip) for r in late] == [(9999, "203.0.113.1")]
    assert events.read_batches(spark, f"{out}/audit", live_limiter.AUDIT_SCHEMA).count() == len(expected)


def _events(spark, rows, path):
    """Write (event_id, received_at, client_ip, event, properties) as one file of the event folder."""
    spark.createDataFrame([(e, at, at, ip, None, name, props) for e, at, ip, name, props in rows], EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(path)


EVENT_SCHEMA = (
    "event_id long, received_at timestamp, sent_at timestamp, client_ip string, user_id string, event string, properties string"
)


def test_ingest_stream_validates_dedups_and_survives_restart(spark, tmp_path):
    # Made-up events for the test: blank names, bad payloads, a redelivery.
    at, later = dt.datetime(2024, 6, 2, 12, 0), dt.datetime(2024, 6, 20, 12, 0)
    payloads = {
        1: ("signup", '{"plan": "pro"}'), 2: ("", "{}"), 3: (None, None), 4: ("  ", None), 5: ("page_view", "[1, 2]"),
        6: ("page_view", '{"a": '), 7: ("client_signup", None), 8: (" Business_Client_Signup ", '{"n": {"deep": 1}}'),
        9: ("x", "{'a': 1}"), 10: ("x", '{"a":1}{"b":2}'), 11: ("x", ' {"a":1}\n'), 12: ("x", '{"a":1},{"b":2}'),
        13: ("x", '{"a":1},"y":{"b":2}'), 14: ("x", '{"a":1}] , [{"b":2}'), 15: ("x", '{"a":1}} {"x":{"b":1}'),
    }
    source = str(tmp_path / "src")
    _events(spark, [(e, at, "192.0.2.9", *p) for e, p in [*payloads.items(), (7, payloads[7])]], source)
    out, counters = str(tmp_path / "out"), str(tmp_path / "counters")
    for _ in range(2):  # a restart over the same files and checkpoint adds nothing
        events.ingest_events(spark, source, out, f"{out}/_checkpoint")
        events.count_signups(spark, source, counters, f"{counters}/_checkpoint")
    valid = {r["event_id"]: r for r in events.read_batches(spark, f"{out}/valid", events.VALID_SCHEMA).collect()}
    rejected = {r["event_id"]: r["reason"] for r in spark.read.parquet(f"{out}/rejected").collect()}
    assert sorted(valid) == [1, 4, 7, 8, 11] and valid[7]["properties"] == "{}"
    assert {e for e, r in rejected.items() if r == events.NAME_REQUIRED} == {2, 3}
    assert {e for e, r in rejected.items() if r == events.BAD_PAYLOAD} == {5, 6, 9, 10, 12, 13, 14, 15}
    # A later file with new events and a copy of an old one, which is found at any distance.
    _events(spark, [(20, later, "192.0.2.9", "client_signup", None), (7, at, "192.0.2.9", *payloads[7])], source)
    events.ingest_events(spark, source, out, f"{out}/_checkpoint")
    events.count_signups(spark, source, counters, f"{counters}/_checkpoint")
    assert events.read_batches(spark, f"{out}/valid", events.VALID_SCHEMA).count() == 6
    assert events.latest_counters(spark, counters).first()[:] == (1, 2, 3)


def test_call_windows_count_late_calls(spark, tmp_path):
    source, out = str(tmp_path / "src"), str(tmp_path / "out")
    day = dt.datetime(2024, 6, 20)
    _events(spark, [(i, day + dt.timedelta(seconds=i), "192.0.2.1", "x", None) for i in range(90)], source)
    events.count_call_windows(spark, source, out, f"{out}/_checkpoint", limit=59)
    first = [tuple(r)[3:] for r in events.final_windows(spark, out).orderBy("window_start").collect()]
    assert first == [(60, True), (30, False)]
    # Weeks late by its receipt time, and one more call for a window that was written.
    _events(spark, [(200, day - dt.timedelta(days=20), "192.0.2.1", "x", None), (201, day + dt.timedelta(seconds=70), "192.0.2.1", "x", None)], source)
    for _ in range(2):
        events.count_call_windows(spark, source, out, f"{out}/_checkpoint", limit=59)
    assert [r["calls"] for r in events.final_windows(spark, out).orderBy("window_start").collect()] == [1, 60, 31]
    assert spark.read.parquet(f"{out}/windows").count() == 4  # each window once per run that had calls for it


def test_upload_rejects_and_profiles(spark):
    rows = [
        (1, " 2024-01-05 ", 10.0), (2, "", 5.0), (3, None, 5.0), (4, "2024-02-30", 5.0),
        (5, "2024-01-05", 123456789.0), (6, "2024-01-05", 99999999.994),
    ]
    lines = spark.createDataFrame(
        [(lid, 1, "t", None, d, "10:00", 9, "s", "n", "c", 1, 1.0, 0.0, total, "USD", None, None, "st",
          dt.datetime(2024, 1, 6)) for lid, d, total in rows],
        "line_id long, shop_id long, transaction_id string, customer_id string, transaction_date string, "
        "transaction_time string, product_id long, sku string, product_name string, category string, quantity int, "
        "unit_price double, discount double, line_total double, currency string, store_type string, "
        "payment_method string, store_id string, uploaded_at timestamp",
    )
    reasons = {r["line_id"]: r["reason"] for r in ingest.ingest_rejects(lines).collect()}
    assert reasons == {2: "missing date", 3: "missing date", 4: "bad date", 5: "amount out of range"}
    accepted = {r["line_id"]: r for r in ingest.accepted_lines(lines).collect()}
    assert sorted(accepted) == [1, 6] and accepted[1]["sale_date"] == dt.date(2024, 1, 5)
    shops = spark.createDataFrame(
        [(1, "Retail", None, None), (2, " Food", 3, "09:00"), (3, "retail", 1, "08:00"), (4, None, 2, "07:00"), (5, "", 1, "x")],
        "shop_id long, store_type string, digest_day int, digest_time string")
    checked = {r["shop_id"]: r for r in ingest.shop_profile_check(shops).collect()}
    assert [checked[i]["valid"] for i in range(1, 6)] == [True, False, False, True, False]
    assert (checked[1]["digest_day"], checked[1]["digest_time"]) == (1, "08:00")


def test_replacing_shops_keeps_the_others_and_clears_the_empty(spark, tmp_path):
    table, schema = str(tmp_path / "stored"), "line_id long, shop_id long, v string"
    shops = spark.createDataFrame([(1,), (2,), (3,)], "shop_id long")
    store.replace_shops(spark.createDataFrame([(1, 1, "a"), (2, 2, "b"), (3, 3, "c")], schema), shops, table)
    # The next upload speaks for shops 1 and 3, but has rows for shop 1 only.
    returned = store.replace_shops(spark.createDataFrame([(4, 1, "d")], schema), shops.filter("shop_id <> 2"), table)
    assert [tuple(r) for r in returned.collect()] == [(4, 1, "d")]
    assert sorted(r["line_id"] for r in store.stored_rows(spark, table).collect()) == [2, 4]


def test_compacted_table_keeps_its_rows_and_later_uploads(spark, tmp_path):
    table, schema = str(tmp_path / "stored"), "line_id long, shop_id long, v string"

    def upload(rows, shops):
        store.replace_shops(spark.createDataFrame(rows, schema), spark.createDataFrame([(s,) for s in shops], "shop_id long"), table)

    def stored(**one):
        return sorted(r["line_id"] for r in store.stored_rows(spark, table, **one).collect())

    for n in range(3):
        upload([(n, 1, "a"), (10 + n, 2, "b")], [1, 2, 3])
    store.compact(spark, table)
    assert stored() == [2, 12] and stored(shop_id=2) == [12]
    upload([(20, 3, "c")], [1, 3])
    assert stored() == [12, 20] and stored(shop_id=1) == []
    plan = store.stored_rows(spark, table, shop_id=2)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "shop_group" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]


def test_first_report_takes_uploads_then_stored_lines_then_nothing(spark, tmp_path):
    # Made-up shops: 1 uploads a file, 2 has stored lines, 3 has neither, 4 uploads a file without valid rows.
    folder, other, at = str(tmp_path / "new"), str(tmp_path / "old"), dt.datetime(2025, 1, 1)
    spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "shop_id long").write.parquet(f"{folder}/shops.parquet")
    content = "Transaction_Date,Transaction_ID,Product_ID,Product_Name,Quantity,Line_Total\n2024-01-02,a,7,,1,5\n2024-01-03,a,7,x,1,50\n2024-01-03,b,8,y,-1,9\n2024-01-04,b,9,z,,2\n"
    files = [(1, 1, "s.csv", at, content), (2, 4, "s.csv", at, "Transaction_Date,Quantity\nnever,1\n")]
    spark.createDataFrame(files, tables.SALE_FILE_SCHEMA).write.parquet(f"{folder}/sale_files.parquet")
    got = {r.shop_id: r for r in ingest_plans.first_report_run(spark, folder).collect()}
    assert [got[i].source for i in (1, 2, 3, 4)] == ["upload", "stored", "stored", "upload"]
    assert tuple(got[1])[2:] == (2, 2, 0, 7.0, dt.date(2024, 1, 2), dt.date(2024, 1, 4), "7", "7")
    assert all(tuple(got[i])[2:] == (0, 0, 0, 0.0, None, None, None, None) for i in (2, 3, 4))
    line = (1, 2, "t", "c", "2024-02-01", "10:00", 5, "s", "Tea", "x", 2, 1.0, 0.0, 2.0, "USD", None, None, "1", at)
    spark.createDataFrame([line], tables.SALE_LINE_SCHEMA).write.parquet(f"{other}/shop_lines.parquet")
    row = ingest_plans.first_report_run(spark, folder, fallback=other).filter("shop_id = 2").first()
    assert (row.source, row.lines, row.customers, row.revenue, row.top_product_name) == ("stored", 1, 1, 2.0, "Tea")


def test_refused_stock_rows_leave_the_stored_ones(spark, tmp_path):
    # Made-up stock uploads: a price that is no number, one too large, and a row without a product.
    first, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [(1, 1.005, 2.0, None, None, first), (1, float("nan"), 2.0, 5, 5, later), (2, 1.0, 1e9, 1, 1, first), (None, 1.0, 1.0, 1, 1, first)]
    source = spark.createDataFrame(rows, "product_id long, cost_price double, retail_price double, current_stock int, reorder_level int, updated_at timestamp")
    texts = {c: F.lit("x") for c in ("sku", "product_name", "category", "supplier", "last_sold_date", "active")}
    source.withColumns(texts | {"shop_id": F.lit(1).cast("long")}).write.parquet(str(tmp_path / "stock_levels.parquet"))
    out = str(tmp_path / "out")
    got = ingest_plans.stock_upload_ingest(spark, str(tmp_path), out_dir=out).collect()
    assert [(r.product_id, r.cost_price, r.current_stock, r.reorder_level) for r in got] == [(1, 1.0, 0, 10)]
    assert sorted(r.reason for r in spark.read.parquet(f"{out}/refused").collect()) == ["cost_price out of range", "no product id", "retail_price out of range"]


def test_stock_merge_is_idempotent(spark, tiny_dir, tmp_path):
    table = str(tmp_path / "stock")
    first = sales.stock_upsert(spark, tiny_dir, store=table).count()
    again = sales.stock_upsert(spark, tiny_dir, store=table)
    assert again.count() == first == spark.read.parquet(table).count()


def test_sale_files_with_quotes_and_odd_headers(spark, tmp_path):
    # Made-up uploads: quoted line breaks, a byte-order mark, renamed and missing columns, bad records.
    at = dt.datetime(2025, 1, 1)
    files = [
        (1, 1, "old.csv", at, "Transaction_Date,Quantity\n2024-01-01,1\n"),
        (2, 1, "new.CSV", at + dt.timedelta(days=1),
         '\ufeffQuantity,Product_Name,Line_Total_USD,Transaction_Date\r\n3,"Tea, ""fine""\nleaf", 4.50 ,2024-02-29\r\n\r\n'
         "x,Mug,1,2024-01-02\r\n1,Mug,1,2024-02-30\r\n1,Mug,1\r\n-2,,,2024-01-03\r\n"),
        (3, 2, "no_date.csv", at, "Quantity\n1\n"), (4, 2, "empty.csv", at, ""), (5, 2, "notes.txt", at, "hello"),
        (6, 3, "header.csv", at, "Transaction_Date,Category\n"),
    ]
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")
    spark.createDataFrame(files, "file_id long, shop_id long, file_name string, uploaded_at timestamp, content string").write.parquet(f"{folder}/sale_files.parquet")
    rows = {r["row_number"]: r for r in ingest_plans.csv_upload_run(spark, folder, out_dir=out).collect()}
    assert set(rows) == {1, 5} and {r["file_id"] for r in rows.values()} == {2}
    assert (rows[1]["product_name"], rows[1]["line_total"], rows[1]["quantity"]) == ('Tea, "fine"\nleaf', 4.5, 3)
    assert (rows[5]["product_name"], rows[5]["line_total"], rows[5]["quantity"]) == (None, None, -2)
    reasons = {r["file_id"]: r["reason"] for r in spark.read.parquet(f"{out}/files").collect()}
    assert [k for k, v in sorted(reasons.items()) if v is None] == [1, 2, 6] and len(set(reasons.values())) == 4
    assert spark.read.parquet(f"{out}/refused_records").count() == 3


def test_quoted_csv_doubles_quotes_and_writes_json(spark, tmp_path):
    # Made-up rows: a quote inside a name and a nested column.
    df = spark.createDataFrame([(1, 'Mug "XL"', ["a", "b"])], "id long, name string, tags array<string>")
    out = str(tmp_path / "csv")
    ingest.export_quoted_csv(df, out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines[0] == '"id","name","tags"'
    assert lines[1] == '"1","Mug ""XL""","[""a"",""b""]"'


def test_json_requests_apply_the_default_and_refuse_incomplete(spark, tmp_path):
    folder = tmp_path / "requests"
    folder.mkdir()
    (folder / "a.json").write_text('{"shop_id": 1, "rows": [{"Product_ID": 5, "Product_Name": "x", "Current_Stock": 3}, '
                                   '{"Product_ID": 6, "Product_Name": null, "Current_Stock": 1, "Reorder_Level": 4}]}\n')
    (folder / "b.json").write_text('{"shop_id": 2, "rows": [{"Product_ID": 7, "Current_Stock": 3}]}\n')
    (folder / "c.json").write_text('{"shop_id": 3, "rows": [{"Product_ID": 8, "Product_Name": "y", "Current_Stock": null}]}\n')
    rows, refused = ingest.read_stock_requests(spark, str(folder))
    got = sorted((r["product_id"], r["reorder_level"]) for r in rows.collect())
    assert got == [(5, 10.0), (6, 4.0), (8, 10.0)]
    assert [r["missing_fields"] for r in refused.collect()] == ["Product_Name"]


def test_upload_folder_audit(spark, tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()
    (folder / "a.csv").write_text('x,y\n1,"multi\nline"\n2,b\n')
    (folder / "B.CSV").write_text('x,"y, or y",z\n')
    (folder / "empty.csv").write_text("")
    (folder / "notes.txt").write_text("hello")
    got = {r["file_name"]: r for r in ingest.audit_upload_folder(spark, str(folder), max_bytes=1000).collect()}
    assert (got["a.csv"]["row_count"], got["a.csv"]["column_count"]) == (2, 2)
    assert got["B.CSV"]["accepted"] and (got["B.CSV"]["row_count"], got["B.CSV"]["column_count"]) == (0, 3)
    assert got["empty.csv"]["reason"] == "File is empty"
    assert got["notes.txt"]["reason"] == "Only CSV files are accepted"
    big = ingest.audit_upload_folder(spark, str(folder), max_bytes=5).filter("file_name = 'a.csv'").collect()[0]
    assert big["reason"] == "File exceeds size limit"
    assert os.path.exists(folder / "a.csv")


def test_upload_folder_audit_sorts_no_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    audit = ingest.audit_upload_folder(spark, str(tmp_path))
    assert "SortAggregate" not in audit._jdf.queryExecution().executedPlan().toString()


def test_uploaded_csv_round_trip_and_unreadable_rows(spark, tiny_dir, tmp_path):
    lines = spark.read.parquet(f"{tiny_dir}/shop_lines.parquet")
    folder = str(tmp_path / "csv")
    lines.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).csv(folder)
    rows, unreadable = ingest.read_uploaded_lines(spark, folder)
    assert unreadable.count() == 0
    assert rows.exceptAll(lines).count() == 0 and lines.exceptAll(rows).count() == 0
    # Made-up broken upload: a quantity that is not a number.
    bad = tmp_path / "bad"
    bad.mkdir()
    header = ",".join(f.name for f in ingest.SALE_LINE_CSV_SCHEMA.fields)
    (bad / "x.csv").write_text(header + "\n1,1,t,c,2024-01-01,10:00,5,s,n,cat,lots,1.0,0,1.0,USD,,,st,2024-01-02 00:00:00\n")
    rows, unreadable = ingest.read_uploaded_lines(spark, str(bad))
    assert rows.count() == 0 and unreadable.count() == 1

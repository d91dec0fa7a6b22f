import hashlib

from quayside.llm import warc
from quayside.llm.common import shared_folder

LONG = "<p>café\r\n\r\nWARC/1.1\r\n\r\n</p>" * 9
PAGES = [
    (5, "http://a.example/x", LONG),
    (3, "http://b.example/\r\ny", LONG),
    (9, None, LONG),
    (4, "http://a.example/1", "short"),
    (6, "http://a.example/2", "short"),
    (7, "http://a.example/3", None),
    (8, "http://a.example/4", "\r\n\r\n" * 40),
    (10, "http://a.example/5", "ends in a break\r"),
    (11, "http://a.example/6", "ends in a break\r\n"),
    (12, "http://a.example/7", "\r\n"),
    (None, "http://a.example/8", "has no id\r\n\r\n\r\n"),
]


def pages(spark, rows=PAGES):
    rows = [(*r, "clash", 1) for r in rows]
    return spark.createDataFrame(rows, "page_id long, url string, html string, payload string, original int")


def test_archives_hold_every_page_and_each_payload_once(spark):
    path = shared_folder(spark, "archives")
    warc.write_archives(pages(spark).repartition(3), path)
    archived = warc.read_archives(spark, path)
    rows = {r["page_id"]: r for r in archived.collect()}
    assert archived.count() == len(PAGES)
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        r = rows[page_id]
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == hashlib.sha256(payload).hexdigest()
        revisit = page_id in (5, 9)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 3) if revisit else ("response", None))
        assert r["payload"] == (None if revisit else html or "")
    resolved = {r["page_id"]: r["payload"] for r in warc.resolve_revisits(archived).collect()}
    assert resolved == {i: html or "" for i, _, html in PAGES}


def test_pages_without_an_id_refer_to_one_with_an_id(spark):
    path = shared_folder(spark, "archives")
    warc.write_archives(pages(spark, [(None, "http://a.example/1", LONG), (3, "http://a.example/2", LONG)]), path)
    rows = warc.read_archives(spark, path).select("page_id", "refers_to", "payload").collect()
    assert {tuple(r) for r in rows} == {(None, 3, None), (3, None, LONG)}


def test_no_pages(spark):
    path = shared_folder(spark, "archives")
    warc.write_archives(pages(spark, PAGES[:1]).limit(0), path)
    assert warc.read_archives(spark, path).count() == 0


def test_dates_are_utc_in_any_session(spark):
    from datetime import datetime, timezone

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("America/New_York", "Asia/Tokyo", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", name)
            written = datetime.strptime(spark.range(1).select(warc.utc_now()).first()[0], "%Y-%m-%dT%H:%M:%SZ")
            assert abs((datetime.now(timezone.utc).replace(tzinfo=None) - written).total_seconds()) < 120
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

"""Pulling a paged feed, with saved answers in place of a service. Records are made up for the test."""

import gzip
import json
import os
import shutil

import pytest
from rafline.sources import paged_feed
from rafline.streaming import pull


def save_answers(root, records, cursor=None, size=3):
    """Save the pages that a feed with ``records`` gives after ``cursor``."""
    folder = root / f"after-{cursor or ''}"
    folder.mkdir(parents=True, exist_ok=True)
    found = [r for r in records if cursor is None or (r.get("updated_at") or "") > cursor]
    pages = max(1, -(-len(found) // size))
    for page in range(1, pages + 1):
        data = found[(page - 1) * size : page * size]
        (folder / f"{page}.json").write_text(json.dumps({"page": page, "limit": size, "total_pages": pages, "total_records": len(found), "data": data}))
    return {"url": f"file://{root}/after-{{updated_after}}/{{page}}.json", "attempts": "1"}


def record(claim, stamp, **also):
    return {"DESYNPUF_ID": "P1", "CLM_ID": claim, "CLM_FROM_DT": "", "updated_at": stamp, **also}


def test_pulls_go_on_where_the_last_one_ended(spark, tmp_path):
    base, feed = str(tmp_path / "bronze"), tmp_path / "feed"
    records = [record(str(i), f"2026-01-0{i}T00:00:00") for i in range(1, 8)] + [record("0", None)]
    source = save_answers(feed, records)
    assert pull.pull(spark, base, source) == 8
    assert pull.last_cursor(spark, base) == "2026-01-07T00:00:00"

    save_answers(feed, records, "2026-01-07T00:00:00")
    assert pull.pull(spark, base, source) == 0
    assert pull.finished_pulls(spark, base).count() == 1 and len(os.listdir(base + "/bronze_claims")) == 1

    records += [record("9", "2026-01-09T00:00:00", CLM_PMT_AMT="1.00")] * 2
    save_answers(feed, records, "2026-01-07T00:00:00")
    assert pull.pull(spark, base, source) == 2
    rows = pull.pulled_records(spark, base).collect()
    assert sorted((r["pull"], r["page"], r["CLM_ID"]) for r in rows) == sorted([(1, i // 3 + 1, str((i + 1) % 8)) for i in range(8)] + [(2, 1, "9")] * 2)
    first = next(r for r in rows if r["CLM_ID"] == "1")
    assert first["CLM_FROM_DT"] == "" and first["SEGMENT"] is None
    assert pull.pulled_records(spark, base, after=2).count() == 0


def test_a_stopped_pull_does_not_count(spark, tmp_path):
    base, feed = str(tmp_path / "bronze"), tmp_path / "feed"
    source = save_answers(feed, [record(str(i), "2026-01-01T00:00:00") for i in range(7)])
    lost = (feed / "after-" / "2.json").read_text()
    (feed / "after-" / "2.json").write_text("{")
    with pytest.raises(Exception):
        pull.pull(spark, base, source)
    assert pull.last_cursor(spark, base) is None and pull.pulled_records(spark, base).count() == 0
    (feed / "after-" / "2.json").write_text(lost)
    assert pull.pull(spark, base, source) == 7 and pull.pulled_records(spark, base).count() == 7


def test_failed_requests_are_repeated(monkeypatch, tmp_path):
    source = save_answers(tmp_path, [record("1", "2026-01-01T00:00:00")])
    asked, real = [], paged_feed.urlopen

    def unsteady(request, timeout):
        asked.append(request)
        if len(asked) < 3:
            raise TimeoutError
        return real(request, timeout=timeout)

    monkeypatch.setattr(paged_feed, "urlopen", unsteady)
    assert paged_feed.fetch_page({**source, "attempts": "3", "apiKey": "made up"}, 1)["total_records"] == 1
    assert len(asked) == 3 and asked[0].get_header("X-api-key") == "made up"
    asked.clear()
    with pytest.raises(TimeoutError):
        paged_feed.fetch_page({**source, "attempts": "2"}, 1)


def test_pages_come_and_land_compressed(spark, tmp_path):
    base, feed = str(tmp_path / "bronze"), tmp_path / "feed"
    source = save_answers(feed, [record(str(i), "2026-01-01T00:00:00") for i in range(7)])
    pages = {page: gzip.compress(page.read_bytes()) for page in (feed / "after-").iterdir()}
    for page, content in pages.items():
        page.write_bytes(content)
    assert pull.pull(spark, base, source) == 7 and pull.pulled_records(spark, base).count() == 7
    landed = [name for _, _, names in os.walk(f"{base}/bronze_claims") for name in names if name.startswith("part-")]
    assert landed and all(name.endswith(".json.gz") for name in landed)

    (feed / "after-" / "1.json").write_bytes(pages[feed / "after-" / "1.json"][:-9])
    with pytest.raises(EOFError):
        paged_feed.fetch_page(source, 1)

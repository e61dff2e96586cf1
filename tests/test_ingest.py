"""Ingest scenarios against a small catalog and a local file mirror built here."""

import datetime as dt
import io
import os

import pytest

from farebox.session import run_dir
from farebox.sources import fetch_task
from farebox.sources.fetch import SourceError, fetch_and_land, incremental_ingest

BASE = "https://source.example.test/monthly/"  # made-up source host for the test


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def name(m):
    return f"yellow_tripdata_{m}.parquet"


def setup(spark, answers, landed, sizes=None):
    """answers: {month: status}; landed: names already in the landing area."""
    root = _local(run_dir(spark, "ingest-test"))
    mirror = root + "/mirror"
    os.makedirs(mirror)
    rows = []
    for i, (m, status) in enumerate(answers.items()):
        size = (sizes or {}).get(m, 100 + i)
        if status == 200:
            with open(os.path.join(mirror, name(m)), "wb") as f:
                f.write(bytes([i % 256]) * size)
        y, mo = map(int, m.split("-"))
        rows.append((name(m), dt.date(y, mo, 1), BASE + name(m), status, size if status == 200 else None, dt.datetime(2024, 1, 1, 0, i)))
    catalog = spark.createDataFrame(
        rows, "file_name string, period date, url string, http_status int, content_length bigint, checked_at timestamp_ntz"
    )
    listing = spark.createDataFrame(
        [(n, 1, dt.datetime(2023, 1, 1)) for n in landed], "file_name string, size_bytes bigint, landed_at timestamp_ntz"
    )
    return catalog, listing, root + "/landing", "file://" + mirror + "/"


def run(spark, answers, landed, **kw):
    catalog, listing, landing, mirror = setup(spark, answers, landed)
    out = incremental_ingest(listing, catalog, landing, source_base=BASE, mirror_base=mirror, **kw)
    return sorted(f"{r['period']:%Y-%m}" for r in out.collect()), landing


def test_first_run_starts_in_january_of_start_year(spark):
    got, landing = run(spark, {"2021-12": 200, "2022-01": 200, "2022-02": 200}, [], start_year=2022)
    assert got == ["2022-01", "2022-02"]
    assert sorted(os.listdir(landing)) == [name("2022-01"), name("2022-02")]


def test_resume_over_a_year_end(spark):
    got, _ = run(spark, {"2022-11": 200, "2022-12": 200, "2023-01": 200}, [name("2022-11"), name("2022-12")])
    assert got == ["2023-01"]


def test_gap_at_the_source_stops(spark):
    got, _ = run(spark, {"2022-01": 200, "2022-02": 200, "2022-04": 200}, [name("2022-01")])
    assert got == ["2022-02"]


def test_up_to_date_and_stray_names(spark):
    got, _ = run(spark, {"2022-01": 200}, [name("2022-01"), "zzz.txt"])
    assert got == []
    got, _ = run(spark, {"2022-01": 200, "2022-02": 200}, [name("2022-01"), "zzz.txt"])
    assert got == ["2022-02"]


def test_absent_month_ends_the_run_quietly(spark):
    got, _ = run(spark, {"2022-01": 200, "2022-02": 404, "2022-03": 200}, [name("2022-01")])
    assert got == []


def test_server_error_raises_after_keeping_earlier_months(spark):
    catalog, listing, landing, mirror = setup(spark, {"2022-01": 200, "2022-02": 200, "2022-03": 500}, [name("2022-01")])
    with pytest.raises(SourceError):
        incremental_ingest(listing, catalog, landing, source_base=BASE, mirror_base=mirror)
    assert os.listdir(landing) == [name("2022-02")]


def test_fetch_copies_bytes_unchanged_and_twice_is_once(spark):
    catalog, listing, landing, mirror = setup(spark, {"2022-01": 200, "2022-02": 403, "2022-03": 200}, [], sizes={"2022-01": 3_000_000})
    for _ in range(2):
        out = {r["file_name"]: (r["status"], r["bytes"]) for r in fetch_and_land(catalog, landing, source_base=BASE, mirror_base=mirror).collect()}
    assert out[name("2022-01")] == ("landed", 3_000_000)
    assert out[name("2022-02")] == ("absent", None)
    assert sorted(os.listdir(landing)) == [name("2022-01"), name("2022-03")]
    src = open(os.path.join(_local(mirror[len("file://"):]), name("2022-01")), "rb").read()
    assert open(os.path.join(landing, name("2022-01")), "rb").read() == src


def test_a_file_corrected_since_the_last_check_lands(spark):
    catalog, listing, landing, mirror = setup(spark, {"2022-01": 200, "2022-02": 200}, [])
    corrected = f"{mirror[len('file://'):]}{name('2022-01')}"
    with open(corrected, "wb") as file:  # made-up correction: longer than the catalog says
        file.write(b"x" * 5_000)
    incremental_ingest(listing, catalog, landing, start_year=2022, source_base=BASE, mirror_base=mirror)
    assert os.path.getsize(os.path.join(landing, name("2022-01"))) == 5_000


class CutOff(io.BytesIO):
    """Made-up answer that breaks off before the announced length."""

    headers = {"Content-Length": "10"}


class Unannounced(io.BytesIO):
    """Made-up answer without a length."""

    headers = {}


@pytest.mark.parametrize("answer,size,lands", [(CutOff, None, False), (CutOff, 7, False), (Unannounced, 7, True), (Unannounced, 8, False), (Unannounced, None, True)])
def test_a_cut_off_answer_never_lands(tmp_path, monkeypatch, answer, size, lands):
    monkeypatch.setattr(fetch_task.urllib.request, "urlopen", lambda url, timeout: answer(b"7 bytes"))
    fetch = lambda: fetch_task.fetch_one("https://source.example.test/x", str(tmp_path), "x.parquet", 1.0, size)
    if lands:
        assert fetch() == 7
    else:
        with pytest.raises(OSError, match="got 7 of"):
            fetch()
    assert os.listdir(tmp_path) == (["x.parquet"] if lands else [])

"""Ingest of raw comma-separated lines: splitting, number rules, rejects and coercions."""

from __future__ import annotations

import pyspark.sql.functions as F
import pytest

from bidscope.operators import ingest as I
from bidscope.plans import ingest as ingest_plans
from bidscope.schema import LOG_COLUMNS, LOG_FIELDS


def _line(values: dict[int, str], n: int = 85) -> str:
    return ",".join(values.get(i, "") for i in range(n))


def test_field_counts_decide_what_is_kept(spark):
    rows = [
        ("short", _line({0: "a"}, 84)),
        ("exact", _line({0: "b"}, 85)),
        ("long", _line({0: "c", 85: "extra"}, 86)),
        ("commas", "," * 84),
        ("empty", ""),
        ("quoted", _line({0: "d", 79: '"x', 80: 'y"'}, 85)),
    ]
    lines = spark.createDataFrame(rows, "name string, value string")
    kept = I.ingest_log(lines.select("value"))
    assert sorted(r.sessionid for r in kept.collect()) == ["b", "c", "d"]
    rejects = {r.value: r.fields for r in I.ingest_rejects(lines.select("value")).collect()}
    assert rejects == {_line({0: "a"}, 84): 84, "," * 84: 85, "": 1}


def test_numbers_follow_java_rules(spark):
    pos = {name: i for i, (name, _) in enumerate(LOG_FIELDS)}
    cases = [("+12", 12), (" 12", 0), ("1.5", 0), ("2147483648", 0), ("", 0), ("１２", 0), ("12\r", 0)]
    dcases = [(" 12", 12.0), ("1e3", 1000.0), ("1.5d", 1.5), ("inf", 0.0), ("Infinity", float("inf")),
              ("0x1p3", 8.0), ("N/A", 0.0)]
    lines = [_line({0: f"s{i}", pos["client"]: text}) for i, (text, _) in enumerate(cases)]
    lines += [_line({0: f"d{i}", pos["winprice"]: text}) for i, (text, _) in enumerate(dcases)]
    lines.append(_line({0: "nan", pos["winprice"]: "NaN"}))
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r.sessionid: (r.client, r.winprice) for r in I.ingest_log(df).collect()}
    for i, (_, want) in enumerate(cases):
        assert got[f"s{i}"][0] == want
    for i, (_, want) in enumerate(dcases):
        assert got[f"d{i}"][1] == want
    nan = got["nan"][1]
    assert nan != nan
    coerced = {(r.sessionid, r.field, r.raw) for r in I.ingest_coercions(df).collect()}
    assert ("s1", "client", " 12") in coerced
    assert ("s0", "client", "+12") not in coerced
    assert ("d3", "winprice", "inf") in coerced
    assert ("d4", "winprice", "Infinity") not in coerced
    assert ("nan", "winprice", "NaN") not in coerced
    # Every int field of a line of empty fields is invalid and reported.
    assert sum(1 for s, f, _ in coerced if s == "s4" and f != "client") == sum(
        1 for _, k in LOG_FIELDS if k != "s") - 1


def test_every_raw_line_is_ingested_or_rejected(spark, tables_odd):
    lines = spark.read.parquet(f"{tables_odd}/raw_log_lines.parquet")
    kept = I.ingest_log(lines).count()
    dropped = I.ingest_rejects(lines).count()
    assert kept + dropped == lines.count()


@pytest.mark.parametrize("which", ["tables_mid", "tables_odd"])
def test_coercions_and_rejects_match_a_python_reading_of_the_lines(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{tables_dir}/raw_log_lines.parquet")
    import re

    int_ok = re.compile(r"[+-]?[0-9]+\Z")
    dbl_ok = re.compile(
        r"[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|"
        r"(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x00-\x20]*\Z")
    expected = []
    rejected = []
    for (value,) in lines.collect():
        limit = len(value)
        fields = value.split(",", limit - 1) if limit > 0 else [value]
        if len(fields) < 85:
            rejected.append((value, value.count(",") + 1))
            continue
        for i, (name, kind) in enumerate(LOG_FIELDS):
            text = fields[i]
            if kind == "i":
                ok = bool(int_ok.match(text)) and -2**31 <= int(text) < 2**31
            elif kind == "d":
                ok = bool(dbl_ok.match(text))
            else:
                continue
            if not ok:
                expected.append((fields[0], name, text))
    got = [tuple(r) for r in ingest_plans.ingest_coercions(spark, tables_dir).collect()]
    assert sorted(got) == sorted(expected)
    got_rejects = [tuple(r) for r in I.ingest_rejects(lines).collect()]
    assert sorted(got_rejects) == sorted(rejected)


def test_ingest_round_trip_through_both_layouts(spark, tables_small, scratch):
    flat = ingest_plans.ingest_log(spark, tables_small, out_dir=f"{scratch}/flat")
    parted = ingest_plans.ingest_log(spark, tables_small, out_dir=f"{scratch}/parted", partitioned=True)
    assert flat.columns == LOG_COLUMNS == parted.columns
    direct = I.ingest_log(spark.read.parquet(f"{tables_small}/raw_log_lines.parquet"))
    key = [F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in LOG_COLUMNS]
    a = sorted(tuple(r) for r in flat.select(*key).collect())
    b = sorted(tuple(r) for r in parted.select(*key).collect())
    c = sorted(tuple(r) for r in direct.select(*key).collect())
    assert a == b == c


def test_partitioned_layout_keeps_empty_and_leading_zero_places(spark, scratch):
    line = _line({0: "x", 24: "01", 25: ""})
    df = spark.createDataFrame([(line,)], "value string")
    from bidscope.sinks.files import write_log_partitioned
    from bidscope.sources.tables import read_partitioned_log

    write_log_partitioned(I.ingest_log(df), f"{scratch}/p")
    row = read_partitioned_log(spark, f"{scratch}/p").first()
    assert (row.provincename, row.cityname) == ("01", "")


def test_bzip2_text_reads_like_plain_text(spark, tables_small, scratch):
    import bz2

    from bidscope.sources.tables import read_raw_log

    lines = [r.value for r in spark.read.parquet(f"{tables_small}/raw_log_lines.parquet").collect()]
    # Keep lines without line breaks inside, as a text file holds one line per row.
    lines = [v for v in lines if "\n" not in v and "\r" not in v]
    with bz2.open(f"{scratch}/log.bz2", "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    from_text = I.ingest_log(read_raw_log(spark, f"{scratch}/log.bz2"))
    from_rows = I.ingest_log(spark.createDataFrame([(v,) for v in lines], "value string"))
    key = [F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in LOG_COLUMNS]
    assert sorted(tuple(r) for r in from_text.select(*key).collect()) == sorted(
        tuple(r) for r in from_rows.select(*key).collect())

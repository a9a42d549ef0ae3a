"""Physical plan shapes: pruned scans, one exchange per report, no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import re

from bidscope.plans import reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def tree(text: str) -> str:
    return text.split("\n\n", 1)[0]


def log_scans(text: str) -> list[str]:
    return re.findall(r"Location: InMemoryFileIndex \[[^\]]*bid_events\.parquet\]\n(?:PushedFilters: [^\n]*\n)?ReadSchema: (struct<[^\n]*>)", text)


def test_region_report_reads_only_its_columns_and_shuffles_once(spark, tables_small):
    text = plan_text(reports.region_kpi_report(spark, tables_small))
    scans = log_scans(text)
    assert len(scans) == 1
    cols = set(re.findall(r"(\w+):", scans[0]))
    assert cols == {"provincename", "cityname", "requestmode", "processnode", "iseffective", "isbilling",
                    "isbid", "iswin", "adorderid", "winprice", "adpayment"}
    assert tree(text).count("Exchange") == 1
    assert "EvalPython" not in text


def test_terminal_reports_share_one_scan(spark, tables_small):
    text = plan_text(reports.terminal_kpi_reports(spark, tables_small))
    assert len(log_scans(text)) == 1
    assert "Expand" in tree(text)
    assert tree(text).count("Exchange") == 1

"""CSV exports come back exactly, and one bad file leaves the staging table as it was."""

from __future__ import annotations

import csv
import datetime
from decimal import Decimal

import pytest

from churnwise.sources.csv_exports import _one_record_a_line, read_csv_exports, stage_csv_exports
from churnwise.sources.ledger import RAW_SCHEMA

NAMES = RAW_SCHEMA.fieldNames()
TIME = "2021-03-04T05:06:07.000089Z"
#: Made-up texts that a careless reader changes.
TEXTS = [' lead, "quoted"', "tail \t", "two\nlines", "win\r\nlines", "back\\slash\\", "Þorri ?x=1", "NULL", "#1", "'"]


def _write(folder, name, rows, header=NAMES):
    with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])


def _row(i, text, price="12.50", time=TIME):
    return [i, "", text, "2021-02-30", "MAX", price, "", "", text, text, time, "f.csv"]


def test_values_come_back_exactly(spark, scratch_dir):
    _write(scratch_dir, "a.csv", [_row(i, t) for i, t in enumerate(TEXTS)])
    _write(scratch_dir, "b.csv", [_row(7, "x")] * 2 + [_row(8, "", "-3", "2021-03-04 05:06:07")])
    found = read_csv_exports(spark, scratch_dir).collect()
    assert sorted(r.referral_type or "" for r in found) == sorted([*TEXTS, "x", "x", ""])
    odd = next(r for r in found if r.event_seq == 8 and r.referral_type is None)
    assert (odd.cust_id, odd.transaction_date, odd.subscription_price) == (None, "2021-02-30", Decimal("-3.00"))
    exact = datetime.datetime(2021, 3, 4, 5, 6, 7, 89, datetime.timezone.utc).timestamp()
    assert {r.loaded_at.timestamp() for r in found if r.event_seq < 7} == {exact}


@pytest.mark.parametrize("text, shared", [('say ""hi"", x', True), ("", True), *[(t, "\n" not in t) for t in TEXTS]])
def test_tasks_share_a_large_file_unless_a_value_breaks_a_line(spark, scratch_dir, text, shared):
    _write(scratch_dir, "a.csv", [_row(i, text if i % 50 == 7 else f"{i}, x") for i in range(2000)])
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "20000")
    try:
        found = read_csv_exports(spark, scratch_dir, large_file=50_000)
        assert (found.rdd.getNumPartitions() > 5) == shared
        rows = found.select("event_seq", "referral_type").collect()
    finally:
        spark.conf.set(name, before)
    assert sorted(map(tuple, rows)) == [(i, (text or None) if i % 50 == 7 else f"{i}, x") for i in range(2000)]


@pytest.mark.parametrize("line", ['x"y,"a', '"a" b,c', "   ", "a,b\rc", '"a', 'a,"'])
def test_a_large_file_with_an_unclear_line_is_read_whole(spark, scratch_dir, line):
    with open(f"{scratch_dir}/a.csv", "w", newline="") as file:
        file.write(f'h,"i"\n1,"2 ""3"""\n{line}\n')
    assert not _one_record_a_line(spark, scratch_dir)


@pytest.mark.parametrize(
    "header, row",
    [
        (NAMES[:-1], _row(1, "x")[:-1]),
        ([*NAMES, "extra"], [*_row(1, "x"), "y"]),
        ([*NAMES[:-1], "file"], _row(1, "x")),
        (NAMES, _row(1, "x")[:-1]),
        (NAMES, [*_row(1, "x"), "y"]),
        (NAMES, _row("1.5", "x")),
        (NAMES, _row(1, "x", price="1,250")),
        (NAMES, _row(1, "x", price="12.505")),
        (NAMES, _row(1, "x", time="yesterday")),
        (NAMES, _row("99999999999999999999", "x")),
        (None, None),
    ],
)
def test_one_bad_file_leaves_the_table_as_it_was(spark, scratch_dir, header, row):
    table = f"staging.t{abs(hash(str((header, row))))}"
    _write(scratch_dir, "a.csv", [_row(i, "x") for i in range(3)])
    assert stage_csv_exports(spark, scratch_dir, table).count() == 3
    assert stage_csv_exports(spark, scratch_dir, table).count() == 3
    if header:
        _write(scratch_dir, "b.csv", [row], header)
    else:
        open(f"{scratch_dir}/b.csv", "w").close()
    with pytest.raises(Exception):
        stage_csv_exports(spark, scratch_dir, table)
    assert spark.table(table).count() == 3

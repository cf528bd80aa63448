"""Packing small files keeps every record and gives each date the files that its size calls for."""

import gzip
import os
from collections import Counter

from fraudlake.streaming.compaction import compact_zone
from fraudlake.streaming.records import LANDED_TEXT

RECORDS = ['{"a":null}', '{"a":"NaN"}', '{"a":""}', '{"a":" é\\n"}', '{"a":\r1}', '{"a":null}']


def write(zone, day, name, records):
    folder = f"{zone}/year=2025/month=03/day={day}"
    os.makedirs(folder, exist_ok=True)
    with gzip.open(f"{folder}/{name}.txt.gz", "wt", encoding="utf-8", newline="") as out:
        out.write("".join(r + "\n" for r in records))


def contents(spark, zone):
    return Counter(map(tuple, spark.read.schema(LANDED_TEXT).option("lineSep", "\n").text(zone).collect()))


def test_dates_are_packed_and_keep_their_records(spark, scratch):
    for i in range(6):
        write(f"{scratch}/raw", "07", f"f{i}", [*RECORDS, f'{{"file":{i}}}'])
    write(f"{scratch}/raw", "08", "only", ['{"a":1}'])
    expected = contents(spark, f"{scratch}/raw")
    report = compact_zone(spark, f"{scratch}/raw", f"{scratch}/packed")
    assert [tuple(r) for r in report.collect()] == [("2025", "03", "07", 42, 6, 1), ("2025", "03", "08", 1, 1, 1)]
    assert contents(spark, f"{scratch}/packed") == expected == contents(spark, f"{scratch}/raw")
    again = compact_zone(spark, f"{scratch}/packed", f"{scratch}/again")
    assert [tuple(r)[3:] for r in again.collect()] == [(42, 1, 1), (1, 1, 1)]
    assert contents(spark, f"{scratch}/again") == expected


def test_a_large_date_gets_several_files(spark, scratch):
    for i in range(20):
        write(f"{scratch}/raw", "07", f"f{i}", [f'{{"file":{i},"row":{n * n}}}' for n in range(200)])
    size = sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(f"{scratch}/raw") for f in files)
    row = compact_zone(spark, f"{scratch}/raw", f"{scratch}/packed", size // 4).first()
    assert row["records"] == 4000 and 2 <= row["files_after"] <= 8
    assert contents(spark, f"{scratch}/packed") == contents(spark, f"{scratch}/raw")


def test_an_empty_zone_has_no_dates(spark, scratch):
    assert compact_zone(spark, scratch, f"{scratch}/packed").count() == 0

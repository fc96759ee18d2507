"""Records with quoted line breaks, read in blocks much smaller than the file."""

import csv
import io
import random

import pytest
from pyspark.sql import types as T

from cadenza.sources.records import parse_records, read_records

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("note", T.StringType())])


def made_up_rows(seed):
    """Rows with quotes, commas and line breaks at random places."""
    rng = random.Random(seed)
    text = lambda: "".join(rng.choice(["a", "é", ",", '"', "\n", "\r\n", " ", "word "]) for _ in range(rng.choice([0, 3, 20, 900])))
    return [(i, rng.choice([None, text()]), text()) for i in range(400)]


def as_csv(rows, end="\n"):
    out = io.StringIO()
    for i, *texts in rows:
        out.write(",".join([str(i), *("" if t is None else '"' + t.replace('"', '""') + '"' for t in texts)]) + end)
    return out.getvalue()


@pytest.mark.parametrize("block", [700, 64 << 20])
def test_records_of_any_block_size(spark, tmp_path, block):
    rows = made_up_rows(block)
    (tmp_path / "a.csv").write_bytes(as_csv(rows[:250]).encode())
    (tmp_path / "b.csv").write_bytes(as_csv(rows[250:], "\r\n").rstrip().encode())
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {k: spark.conf.get(k) for k in names}
    try:
        spark.conf.set(names[0], block)
        spark.conf.set(names[1], 1)
        records = read_records(spark, str(tmp_path))
        found = [tuple(r) for r in parse_records(records, SCHEMA).collect()]
        ordered = [r["record"] for r in records.orderBy("file", "block", "line").collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(found) == rows
    assert [int(next(csv.reader(io.StringIO(r, newline="")))[0]) for r in ordered] == list(range(400))


def test_empty_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n\n")
    assert read_records(spark, str(tmp_path)).count() == 0

import csv
import io
import os
import random

import pytest

from riskloom.sources.csv_records import MISSING_MARKS, read_csv_text


def made_up_rows():
    """Text fields invented for the test, with everything that may stand in quotes."""
    rng = random.Random(1)
    odd = ['a,b', 'say "so"', "two\nlines", '"', '""', "\n\n", " spaced ", "x" * 3000, "ends with\r\n", "₹ 5 é", "tab\t", "\\", "'",
           'quote at "end"', "\n" * 40 + '"' + "\n" * 40]
    return [[str(i), rng.choice(odd), rng.choice(["", "plain", rng.choice(odd)]), rng.choice(MISSING_MARKS + ["NAN", "none"])]
            for i in range(3000)]


def write_csv(path, rows, end):
    text = io.StringIO()
    csv.writer(text, lineterminator=end).writerows([["id", "free text", "Note", "note"], *rows])
    with open(path, "w", newline="", encoding="utf-8") as file:
        file.write(text.getvalue())


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_file_is_read_whole_by_many_tasks(spark, tmp_path, end):
    rows = made_up_rows()
    write_csv(tmp_path / "a.csv", rows, end)
    size = os.path.getsize(tmp_path / "a.csv")
    settings = {"spark.sql.files.maxPartitionBytes": str(size // 40), "spark.sql.files.openCostInBytes": "1",
                "spark.sql.caseSensitive": "true"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        assert spark.read.text(str(tmp_path / "a.csv"), lineSep="\n").rdd.getNumPartitions() >= 40
        table = read_csv_text(spark, str(tmp_path / "a.csv"))
        assert table.columns == ["id", "free text", "Note", "note"]
        got = sorted((tuple(row) for row in table.collect()), key=lambda row: int(row[0]))
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert got == [tuple(None if value in ("", *MISSING_MARKS) else value for value in row) for row in rows]


def test_folder_of_files_and_short_records(spark, tmp_path):
    for name, rows in {"a": 'x,y\n1,"open', "b": "x,y\n2\n\n3,4,5\n", "c": "x,y\n", "d": ""}.items():
        (tmp_path / f"{name}.csv").write_text(rows)
    rows = read_csv_text(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, rows), key=str) == [("1", "open"), ("2", None), ("3", "4")]
    (tmp_path / "e.csv").write_text("y,x\n1,2\n")
    with pytest.raises(ValueError, match="different headers"):
        read_csv_text(spark, str(tmp_path))
    (tmp_path / "none").mkdir()
    (tmp_path / "none" / "a.csv").write_text("")
    with pytest.raises(ValueError, match="no header"):
        read_csv_text(spark, str(tmp_path / "none"))

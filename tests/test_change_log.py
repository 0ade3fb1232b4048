import os
import random

from riskloom.streaming.change_log import change_writer, current_rows


def test_few_runs_hold_the_last_rows(spark, tmp_path):
    rng, wanted, path = random.Random(4), {}, str(tmp_path / "log")
    write = change_writer(path, ["name", "part"])
    assert current_rows(spark, path, ["name", "part"]) is None
    for number in range(23):
        rows = {(rng.choice(["a", "b", None]), rng.randrange(6)): number for _ in range(number % 4)}
        batch = spark.createDataFrame([(*key, value) for key, value in rows.items()], "name string, part int, value int")
        for _ in range(2 if number in (9, 12, 19) else 1):  # twice, as after a crash
            write(batch, number)
        wanted |= rows
        if number in (0, 8, 9, 22):
            found = current_rows(spark, path, ["name", "part"])
            assert {(row.name, row.part): row.value for row in found.collect()} == wanted
            assert len({os.path.dirname(file) for file in found.inputFiles()}) <= 9 + 9
    assert len({os.path.dirname(file) for file in current_rows(spark, path, ["name", "part"]).inputFiles()}) == 5

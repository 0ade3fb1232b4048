from pyspark.sql import functions as F

from riskloom.llm import multiset_fingerprint as mf

PARAGRAPHS = [f"This made-up paragraph number {i} speaks of {i * 37} things in a row, and of {i} more." for i in range(30)]


def lanes(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("lanes", F.lit(1)).withColumn("p", F.lit(2))
    return {r.doc_id: r.lanes for r in mf.fingerprints(rows, ["doc_id"]).collect()}


def test_order_insertion_and_deletion(spark):
    whole = "\n".join(PARAGRAPHS)
    got = lanes(spark, [whole, "\n\n".join(reversed(PARAGRAPHS)), "\n".join(PARAGRAPHS[1:]), PARAGRAPHS[0],
                        whole + "\n" + PARAGRAPHS[0], whole.replace("37", "38"), None, "", " \n "])
    assert got[0] == got[1] and len({tuple(v) for v in got.values()}) == 6
    assert set(got[6]) == {0} and got[6] == got[7] == got[8]
    pair = spark.createDataFrame([(got[0], got[2], got[3], got[4])],
                                 "a array<bigint>, b array<bigint>, c array<bigint>, d array<bigint>")
    row = pair.select(mf.insert("b", "c"), mf.delete("a", "c"), mf.insert("a", "c"),
                      mf.likeness("a", "b"), mf.likeness("a", "a"), mf.as_text("a")).first()
    assert (row[0], row[1], row[2]) == (got[0], got[2], got[4])
    assert 0.8 < row[3] < 1 and row[4] == 1 and len(row[5]) == 8 * (mf.EXACT + mf.SIGNS)


def test_likeness_follows_the_shared_part(spark):
    texts = ["\n".join(PARAGRAPHS[:30 - cut] + [p[::-1] for p in PARAGRAPHS[:cut]]) for cut in (0, 10, 30)]
    got = lanes(spark, [*texts, "x" * 100_000, "x" * 60_000 + "y" * 40_000])
    rows = spark.createDataFrame([(got[0], got[k]) for k in (0, 1, 2)] + [(got[3], got[4])],
                                 "a array<bigint>, b array<bigint>")
    same, part, other, run = [r[0] for r in rows.select(mf.likeness("a", "b")).collect()]
    assert same == 1 and 0.4 < part < 0.9 and other < 0.4 and run > 0.5


def test_empty_table(spark):
    assert lanes(spark, [])== {}

"""Document fingerprints that add up: a homomorphic hash of the set of paragraphs.

A paragraph hashes to a wide vector of whole numbers, and a document's
fingerprint is the sum of its paragraphs' vectors modulo 2**32 in every lane.
The order of paragraphs does not matter, and inserting or deleting a paragraph
adds or subtracts its vector, without reading the rest of the document.

The first ``EXACT`` lanes are hashes of the whole paragraph and tell different
documents apart. The other lanes are themselves sums, over short pieces of the
paragraph, of +1 or -1 by one bit of the piece's hash. The angle between these
lanes of two documents estimates how much of their text is the same, with a
standard error of about 1/8.

Everything is DataFrame expressions. A document's pieces are summed in the task
that reads it, so a long document costs no more memory than a short one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = 8
SIGNS = 64
LANE = 1 << 32
BLANKS = " \t\n\r\f\v"
#: Pieces end after a word with one of these last letters, at a line end, or after 40 characters.
PIECE_END = r"(?<=[adeghlmnru])\s|\n|(?<=\G.{40})"


def fingerprints(rows: DataFrame, by: list[str], text_column: str = "text") -> DataFrame:
    """The ``by`` columns and ``lanes``, the fingerprint vector of each row's text.

    Rows that agree in ``by`` are one document and their texts are taken
    together, so pass columns that identify a document. Paragraphs are lines
    that are not blank; null, empty and blank texts have the zero vector.
    """
    keys = [F.col(name).alias(f"__key{i}") for i, name in enumerate(by)]
    names = [f"__key{i}" for i in range(len(by))]
    text = F.coalesce(F.col(text_column), F.lit(""))
    # One list holds the paragraphs, marked by a leading line end, and the pieces of them all.
    paragraphs = F.transform(F.filter(F.split(text, "\n"), lambda p: F.trim(p, F.lit(BLANKS)) != ""),
                             lambda p: F.concat(F.lit("\n"), p))
    parts = rows.select(*keys, F.explode_outer(F.concat(paragraphs, F.split(text, PIECE_END))).alias("part"))
    parts = parts.select("*", F.col("part").startswith("\n").alias("whole"))
    hashed = parts.select(*names, F.when(~F.col("whole") & (F.trim("part", F.lit(BLANKS)) != ""), F.xxhash64("part")).alias("h"),
                          *[F.when(F.col("whole"), F.xxhash64("part", F.lit(i))).alias(f"x{i}")
                            for i in range(EXACT // 2)])
    low = F.lit(LANE - 1)
    exact = [F.coalesce(F.sum(part), F.lit(0)) for i in range(EXACT // 2)
             for part in (F.col(f"x{i}").bitwiseAND(low), F.shiftrightunsigned(f"x{i}", 32))]
    both = F.lit((1 << 32) + 1)  # the same bit of the low and the high half
    counts = [F.coalesce(F.sum(F.shiftrightunsigned("h", bit).bitwiseAND(both)), F.lit(0))
              for bit in range(SIGNS // 2)]
    summed = hashed.groupBy(*names).agg(F.count("h").alias("n"), *[c.alias(f"e{i}") for i, c in enumerate(exact)],
                                        *[c.alias(f"s{i}") for i, c in enumerate(counts)])
    lanes = [F.pmod(f"e{i}", F.lit(LANE)) for i in range(EXACT)]
    for i in range(SIGNS // 2):
        for count in (F.col(f"s{i}").bitwiseAND(low), F.shiftrightunsigned(f"s{i}", 32)):
            lanes.append(F.pmod(2 * count - F.col("n"), F.lit(LANE)))
    return summed.select(*[F.col(f"__key{i}").alias(name) for i, name in enumerate(by)], F.array(*lanes).alias("lanes"))


def insert(document: Column | str, paragraph: Column | str) -> Column:
    """The fingerprint after adding a paragraph (or all paragraphs of a text)."""
    return F.zip_with(document, paragraph, lambda a, b: F.pmod(a + b, F.lit(LANE)))


def delete(document: Column | str, paragraph: Column | str) -> Column:
    """The fingerprint after taking a paragraph (or all paragraphs of a text) out."""
    return F.zip_with(document, paragraph, lambda a, b: F.pmod(a - b, F.lit(LANE)))


def as_text(lanes: Column | str) -> Column:
    """A fingerprint as a string, eight hexadecimal digits a lane."""
    return F.concat_ws("", F.transform(lanes, lambda lane: F.lpad(F.lower(F.hex(lane)), 8, "0")))


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimated likeness of two fingerprints' texts, from 0 to 1; equal ones have 1.

    It is the cosine of the sign lanes. An empty text is like nothing but
    another empty one.
    """
    left, right = (F.col(c) if isinstance(c, str) else c for c in (left, right))

    def signed(lanes: Column) -> Column:
        return F.transform(F.slice(lanes, EXACT + 1, SIGNS),
                           lambda v: F.when(v >= LANE // 2, v - LANE).otherwise(v).cast("double"))

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, v: total + v)

    a, b = signed(left), signed(right)
    norm = F.sqrt(dot(a, a) * dot(b, b))
    cosine = F.when(norm > 0, dot(a, b) / norm).otherwise(0.0)
    return F.when(left == right, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))

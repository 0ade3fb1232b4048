"""Reading CSV with line breaks inside quotes, each file by many tasks.

A line break ends a record only outside quotes, which no task can tell from its
part of a file alone. So the quotes of each file part are counted first. Their
running total says whether a part begins inside quotes, and then every task cuts
its own lines into records. Only records that lie across the border of two parts
are put together afterwards.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.sources.stages import checkpoint

#: Fields that mean "missing", besides the empty one.
MISSING_MARKS = ["NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND",
                 "1.#QNAN", "-1.#QNAN", "NULL", "null", "None"]
_PARTS = "spark.sql.files.minPartitionNum"


class FilePart(NamedTuple):
    """Where a part of a file stands among all, whether it starts the file, and whether it begins inside quotes."""

    number: int
    first: bool
    inside: bool


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns of the CSV file or folder at ``path`` as text, by the names in its header.

    Fields with commas, quotes or line breaks stand in double quotes, and inner
    quotes are doubled. Empty fields and ``MISSING_MARKS`` are null; other text
    keeps its case, outer white space and line breaks. Records end with a line
    feed, or a carriage return and a line feed; blank ones are skipped, absent
    last fields are null, and a quote that is never closed takes in the rest of
    its file. All files of a folder must have the same header.
    """
    with _steady_file_parts(spark):
        lines = spark.read.text(path, lineSep="\n").select(
            "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
        parts = _file_parts(lines)
        cut = checkpoint(lines.select("value", F.xxhash64("file", "start").alias("part"))
                         .mapInArrow(_record_cutter(parts), "kind string, part bigint, text string"))
    headers = [row.text for row in cut.where("kind = 'header'").select(F.rtrim("text", F.lit("\r")).alias("text")).distinct().limit(2).collect()]
    if len(headers) != 1:
        raise ValueError(f"the files of {path} have different headers" if headers else f"{path} has no header")
    names = next(csv.reader([headers[0].removeprefix("\ufeff")], strict=True))
    records = cut.where("kind = 'record'").select("text").unionAll(_joined_pieces(cut.where("kind in ('begun', 'continued')")))
    fields = F.from_csv("text", ", ".join(f"c{i} string" for i in range(len(names))),
                        {"quote": '"', "escape": '"', "multiLine": "true", "maxColumns": str(len(names) + 1)})
    records = records.select(F.rtrim("text", F.lit("\r")).alias("text")).where("text <> ''")
    rows = records.select(fields.alias("fields"))
    return rows.select(*[F.when(~F.col(f"fields.c{i}").isin("", *MISSING_MARKS), F.col(f"fields.c{i}")).alias(name)
                         for i, name in enumerate(names)])


@contextmanager
def _steady_file_parts(spark: SparkSession) -> Iterator[None]:
    """Cut files the same way in every scan, even if the cluster grows in between."""
    given = spark.conf.get(_PARTS, None)
    spark.conf.set(_PARTS, given or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if given is None:
            spark.conf.unset(_PARTS)


def _file_parts(lines: DataFrame) -> dict[int, FilePart]:
    """Every file part by its hash: one entry for each task of the scan."""
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    counted = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"), F.xxhash64("file", "start").alias("part"))
    parts, file, inside = {}, None, False
    for number, row in enumerate(sorted(counted.collect())):
        first = row.file != file
        file, inside = row.file, inside and not first
        parts[row.part] = FilePart(number, first, inside)
        inside ^= row.quotes % 2 == 1
    return parts


def _record_cutter(parts: dict[int, FilePart]):
    """Lines of file parts to whole records and, at the borders of parts, pieces of records.

    A piece is ``begun`` if its record starts there and ``continued`` if not.
    """
    def rows(kind: str, part: int, texts: pa.Array | list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([kind] * len(texts), pa.string()), pa.array([part] * len(texts), pa.int64()),
                                           pa.array(texts, pa.string())], ["kind", "part", "text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, here, inside, kind, piece = None, None, False, "record", []
        for batch in batches:
            values, part = batch.column(0), batch.column(1).to_numpy()
            borders = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True][:len(part) + 1]) if len(part) else []
            for start, end in zip(borders[:-1], borders[1:]):
                if part[start] != current:
                    if piece:
                        yield rows("begun" if kind == "record" else kind, here.number, ["\n".join(piece)])
                    current, here, piece = part[start], parts[int(part[start])], []
                    inside = here.inside
                    kind = "continued" if inside else "header" if here.first else "record"
                own = values[start:end]
                odd = pc.count_substring(own, '"').to_numpy() % 2 == 1
                after = np.logical_xor.accumulate(np.r_[inside, odd])
                inside = bool(after[-1])
                alone = ~after[:-1] & ~after[1:]
                if kind == "header" and not piece and alone[0]:
                    yield rows(kind, here.number, own[:1])
                    alone[0], kind = False, "record"
                    rest = np.flatnonzero(~alone)[1:]
                else:
                    rest = np.flatnonzero(~alone)
                ended, texts = [], []
                for line in rest.tolist():
                    piece.append(own[line].as_py())
                    if not after[line + 1]:
                        if kind == "record":
                            ended.append(line)
                            texts.append("\n".join(piece))
                        else:
                            yield rows(kind, here.number, ["\n".join(piece)])
                        kind, piece = "record", []
                # Records of one line and of several leave in the order of the file.
                whole = pa.concat_arrays([own.filter(pa.array(alone)), pa.array(texts, own.type)])
                yield rows("record", here.number, whole.take(pa.array(np.argsort(np.r_[np.flatnonzero(alone), np.array(ended, np.int64)]))))
        if piece:
            yield rows("begun" if kind == "record" else kind, here.number, ["\n".join(piece)])
    return cut


def _joined_pieces(pieces: DataFrame) -> DataFrame:
    """Records put together from their pieces, of which every file part has two at most."""
    order = Window.orderBy("part", F.desc("kind"))  # what a part continues comes before what it begins
    numbered = pieces.withColumn("record", F.sum((F.col("kind") == "begun").cast("int")).over(order))
    parts = F.sort_array(F.collect_list(F.struct("part", "text")))
    return numbered.groupBy("record").agg(F.array_join(F.transform(parts, lambda piece: piece.text), "\n").alias("text")).select("text")

"""Strict reading of large CSV files by many tasks, also where quoted cells hold line breaks.

A line break ends a record only if an even number of quotes stands before it. So the quotes of each
byte range are counted first; the sums tell which ranges begin inside a quoted cell. Every range
then cuts its own lines into records. Only what crosses the border of two ranges is put
together apart, at most two pieces for each range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANGE = ["file", "start"]
_COLUMNS = ["record", *RANGE, "opens", "header"]
_PIECES = "record string, file string, start long, opens boolean, header boolean"


def _records(inside: set[tuple[str, int]]):
    """Cuts lines (value, file, start) into records; inside names the ranges that begin in a quoted cell.

    Whole records have no file. Pieces of records that cross a border name their range, and opens
    tells whether the record begins there. header marks what begins a file.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, quoted, opens, header = None, [], False, True, False

        def rest() -> Iterator[pa.RecordBatch]:
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(["\n".join(held)]), pa.array([place[0]]), pa.array([place[1]], pa.int64()), pa.array([opens]), pa.array([header])], _COLUMNS)

        for batch in batches:
            if not len(batch):
                continue
            lines, files, starts = batch.columns
            changed = pc.or_(pc.not_equal(files[1:], files[:-1]), pc.not_equal(starts[1:], starts[:-1])).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(changed) + 1), len(batch)]
            for begin, end in zip(cuts[:-1], cuts[1:]):
                here = (files[begin].as_py(), starts[begin].as_py())
                if here != place:
                    yield from rest()
                    place, held, quoted, header = here, [], here in inside, here[1] == 0
                    opens = not quoted
                part = lines[begin:end]
                odd = (np.cumsum(pc.count_substring(part, '"').to_numpy()) + quoted) % 2 == 1
                quoted = bool(odd[-1])
                ends = np.flatnonzero(~odd) + 1
                if not len(ends):
                    held += part.to_pylist()
                    continue
                if not held and opens and len(ends) == len(part):
                    found = part  # every line is a record
                else:
                    texts = part.to_pylist()
                    first = "\n".join([*held, *texts[: ends[0]]])
                    if not opens:
                        yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([place[0]]), pa.array([place[1]], pa.int64()), pa.array([False]), pa.array([False])], _COLUMNS)
                    found = pa.array([*([first] if opens else []), *("\n".join(texts[a:b]) for a, b in zip(ends[:-1], ends[1:]))], pa.string())
                    held, opens = texts[ends[-1] :], True
                if len(found):
                    flags = np.zeros(len(found), bool)
                    flags[0], header = header, False
                    nothing = [pa.nulls(len(found), kind) for kind in (pa.string(), pa.int64())]
                    yield pa.RecordBatch.from_arrays([found, *nothing, pa.array(np.ones(len(found), bool)), pa.array(flags)], _COLUMNS)
        yield from rest()

    return cut


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(record): the text of every record of headed CSV files, without the headers and empty lines."""
    # The name of the quote is fixed: the exports both quote and escape with a double quote.
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    counts = lines.groupBy(*RANGE).agg(F.sum(quotes).alias("quotes"))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    inside = {(row.file, row.start) for row in counts.withColumn("before", before).where("before % 2 = 1").collect()}  # at most one for each range
    found = lines.mapInArrow(_records(inside), _PIECES)
    # Both parts read the files; only the second one, which is small, is shuffled.
    pieces = found.where("file IS NOT NULL")
    number = F.count_if("opens").over(Window.partitionBy("file").orderBy("start", "opens"))
    joined = pieces.withColumn("number", number).groupBy("file", "number").agg(F.sort_array(F.collect_list(F.struct("start", "opens", "record"))).alias("parts"), F.max("header").alias("header"))
    crossing = joined.select(F.array_join("parts.record", "\n").alias("record"), "header")
    records = found.where("file IS NULL").select("record", "header").unionByName(crossing).where("NOT header")
    return records.select(F.regexp_replace("record", "\r$", "").alias("record")).where("record != ''")


def split_csv_scan(spark: SparkSession, path: str, schema: T.StructType | str, options: dict[str, str]) -> DataFrame:
    """Headed CSV files read strictly with the given schema; a malformed record fails the job."""
    kind = schema if isinstance(schema, str) else schema.toDDL()
    return csv_records(spark, path).select(F.from_csv("record", kind, {**options, "mode": "FAILFAST"}).alias("row")).select("row.*")

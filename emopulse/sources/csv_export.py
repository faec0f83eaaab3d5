"""CSV exports of any size, read in parallel although quoted values may hold line breaks.

A file is read as plain lines, which Spark can split anywhere.  Whether a split begins inside a
quoted value follows from the number of quotes before it: quotes are counted for each split and
summed in file order.  Each split then parses the records that lie in it whole; the ends of records that
cross a boundary are put together afterwards.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..runtime import new_workspace, ship_by_value, write_table

ship_by_value(__name__)


def header_names(line: str) -> list[str]:
    """Column names of a file's first line, which may carry a byte order mark."""
    return next(csv.reader([line.removeprefix("﻿").rstrip("\r\n")]))


def parse_records(text: str, names: Sequence[str], columns: Sequence[str]) -> list[pa.Array]:
    """``columns`` of whole records as text; a record with too few or too many values is an error."""
    data = text.encode()
    table = arrow_csv.read_csv(
        pa.BufferReader(data),
        read_options=arrow_csv.ReadOptions(use_threads=False, block_size=len(data) + 1, column_names=list(names)),
        parse_options=arrow_csv.ParseOptions(newlines_in_values=True, ignore_empty_lines=len(names) > 1),
        convert_options=arrow_csv.ConvertOptions(column_types={n: pa.string() for n in names}, include_columns=list(columns), strings_can_be_null=False))
    return [c.combine_chunks() for c in table.columns]


class SplitReader:
    """Parses the lines of one split, given in order."""

    def __init__(self, starts_inside: bool, has_header: bool):
        self.inside = self.is_rest = starts_inside
        self.skip = int(has_header)
        self.waiting: list[str] = []

    def read(self, lines: pa.Array) -> Iterator[tuple[str, str]]:
        """Yields ``("rest", text)`` for the end of a record begun before the split, and ``("records", text)``."""
        lines, self.skip = lines.slice(self.skip), max(0, self.skip - len(lines))
        if not len(lines):
            return
        inside = (np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) + self.inside) % 2
        ends = (np.flatnonzero(inside == 0) + 1).tolist()
        texts = lines.to_pylist()
        self.inside = bool(inside[-1])
        done = 0
        if self.is_rest and ends:
            done = ends.pop(0)
            yield "rest", "\n".join(self.waiting + texts[:done])
            self.waiting, self.is_rest = [], False
        if ends:
            yield "records", "\n".join(self.waiting + texts[done:ends[-1]])
            self.waiting, done = [], ends[-1]
        self.waiting += texts[done:]

    def finish(self) -> Iterator[tuple[str, str]]:
        """What is left: the ``"begin"`` of a record, or more of one that neither begins nor ends here."""
        if self.waiting:
            yield "rest" if self.is_rest else "begin", "\n".join(self.waiting)


def read_csv_export(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Every record of the CSV files at ``path`` as text columns, written below the checkpoint folder and read back.

    Each file starts with a header line; columns are found by name, so their order may differ between
    files.  Without ``columns``, those of the first header by alphabet are returned.  Values with commas, quotes or line
    breaks stand in double quotes, quotes within them doubled; everything else, white space and
    backslashes included, is kept as it is.  An empty field is an empty string.  A missing column, a record of the wrong length and a quote
    that is never closed are errors.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    splits = (lines.withColumn("line", F.monotonically_increasing_id()).groupBy("file", "split")
              .agg(F.sum(quotes).alias("quotes"), F.min_by(F.when(F.col("split") == 0, F.col("value")), "line").alias("header")))
    total = F.sum("quotes").over(Window.partitionBy("file").orderBy("split"))
    splits = splits.select("file", "split", "header", ((total - F.col("quotes")) % 2 == 1).alias("inside"),
                           (F.sum("quotes").over(Window.partitionBy("file")) % 2 == 1).alias("unclosed"))
    # One row for each file and each split that begins inside quotes: fewer than the splits Spark's driver plans.
    marks = splits.where("inside or header is not null").collect()
    if any(m.unclosed for m in marks):
        raise ValueError(f"{path}: a quoted value is never closed")
    inside = {(m.file, m.split) for m in marks if m.inside}
    texts = {m.header for m in marks if m.header is not None}
    headers = {text: header_names(text) for text in sorted(texts)}
    names = {m.file: headers[m.header] for m in marks if m.header is not None}
    if columns is None:
        columns = next(iter(headers.values()), [])
    missing = [c for c in columns if any(c not in header for header in headers.values())]
    if missing:
        raise ValueError(f"{path}: " + "; ".join(f"missing column {c}" for c in missing))
    columns = list(columns)
    part_types = {"_file": pa.int64(), "_split": pa.int64(), "_begins": pa.int32(), "_part": pa.string()}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, reader = None, None

        def rows(found: Iterator[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
            for kind, text in found:
                if kind == "records":
                    values = parse_records(text, names[key[0]], columns)
                    own = [pa.nulls(len(values[0]), t) for t in part_types.values()]
                else:
                    own = [pa.array([v], t) for v, t in zip((*key, int(kind == "begin"), text), part_types.values())]
                    values = [pa.nulls(1, pa.string())] * len(columns)
                yield pa.RecordBatch.from_arrays([*own, *values], [*part_types, *columns])

        for batch in batches:
            file, split = (batch.column(c).to_numpy() for c in ("file", "split"))
            cuts = np.flatnonzero((np.diff(file) != 0) | (np.diff(split) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(file)]):
                if a == b:
                    continue
                if key != (file[a], split[a]):
                    if reader:
                        yield from rows(reader.finish())
                    key = (int(file[a]), int(split[a]))
                    reader = SplitReader(key in inside, key[1] == 0)
                yield from rows(reader.read(batch.column("value").slice(a, b - a)))
        if reader:
            yield from rows(reader.finish())

    schema = ", ".join(["_file long", "_split long", "_begins int", "_part string", *(f"`{c.replace('`', '``')}` string" for c in columns)])
    parsed = write_table(lines.mapInArrow(parse, schema), f"{new_workspace(spark, 'csv_export')}/records")

    # The parts of a record that crosses splits: those up to the next beginning belong together.
    number = F.sum("_begins").over(Window.partitionBy("_file").orderBy("_split", "_begins"))
    parts = parsed.where("_part is not null").select("_file", number.alias("number"), F.struct("_split", "_begins", "_part").alias("part"))
    crossing = parts.groupBy("_file", "number").agg(F.array_join(F.transform(F.array_sort(F.collect_list("part")), lambda p: p["_part"]), "\n").alias("text"))

    def parse_crossing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, text in zip(batch.column("_file").to_pylist(), batch.column("text").to_pylist()):
                yield pa.RecordBatch.from_arrays(parse_records(text, names[file], columns), columns)

    quoted = [F.col(f"`{c.replace('`', '``')}`") for c in columns]
    whole = parsed.where("_part is null").select(*quoted)
    return whole.union(crossing.select("_file", "text").mapInArrow(parse_crossing, whole.schema))

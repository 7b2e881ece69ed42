"""A partitioned, replayable source over a stored log ordered by an integer position.

Registered as the ``seq_range`` format.  Offsets are positions of the
``seq`` column, and a stream serves ``(start, end]`` ranges between offsets.  A range is
dealt by row groups into parts of about ``rowsPerRange`` rows.  Each part is read on an
executor straight from the Parquet files with a pushed position filter, so only the
row groups that overlap the range are scanned and nothing passes through the driver.  A stream restarted on its checkpoint
resumes after the last committed offset; since the log does not change,
replaying a range returns the same rows.

Options: ``path`` (Parquet file or folder), ``schema`` columns are taken from
the user schema or the files, ``seq`` (position column, default ``seq``),
``rowsPerRange`` (default 250,000), ``endSeq`` (optional highest position served).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader,
                                    InputPartition)
from pyspark.sql.types import StructType

NAME = "seq_range"


@dataclass(frozen=True)
class RowGroup:
    """A row group of one of the log's files: its smallest and largest position and its rows."""

    file: str
    number: int
    first: int
    last: int
    rows: int


@dataclass
class SeqRange(InputPartition):
    """Positions ``lo < seq <= hi`` in some row groups of the log."""

    lo: int
    hi: int
    groups: tuple[RowGroup, ...] = ()


def _row_groups(path: str, seq: str) -> list[RowGroup]:
    """The log's row groups that hold positions, from the Parquet footers' statistics."""
    import pyarrow.dataset as pads

    found = []
    for fragment in pads.dataset(path, format="parquet").get_fragments():
        meta = fragment.metadata
        idx = meta.schema.to_arrow_schema().get_field_index(seq)
        for g in range(meta.num_row_groups):
            s = meta.row_group(g).column(idx).statistics
            if s is None or (not s.has_min_max and s.null_count != s.num_values + s.null_count):
                raise ValueError(f"{fragment.path} has no statistics for column {seq}")
            if s.has_min_max:
                found.append(RowGroup(fragment.path, g, s.min, s.max, meta.row_group(g).num_rows))
    return found


def _read_range(seq: str, columns: list[str], part: SeqRange):
    import pyarrow.compute as pc
    import pyarrow.dataset as pads
    import pyarrow.parquet as pq

    flt = (pc.field(seq) > part.lo) & (pc.field(seq) <= part.hi)
    for group in part.groups:
        (fragment,) = pads.dataset(group.file, format="parquet").get_fragments()
        # Page by page: a dataset would unpack the whole row group, which can be as large as the file.
        with fragment.open() as source, pq.ParquetFile(source, pre_buffer=False, buffer_size=1 << 20) as file:
            for batch in file.iter_batches(50_000, row_groups=[group.number], columns=list({*columns, seq})):
                batch = batch.filter(flt).select(columns)
                if batch.num_rows:
                    yield batch


def _split(groups: list[RowGroup], lo: int, hi: int, rows: int) -> list[SeqRange]:
    """``(lo, hi]`` dealt into parts of about ``rows`` rows.

    Parts are made of whole row groups, so each is read once even where the files overlap.
    Only a row group with more than ``rows`` rows is cut by position.
    """
    found: list[SeqRange] = []
    held: list[RowGroup] = []
    for group in groups:
        if group.first > hi or group.last <= lo:
            continue
        if group.rows > rows:
            a, b = max(lo, group.first - 1), min(hi, group.last)
            width = max(1, -(-(b - a) // -(-group.rows // rows)))
            found += [SeqRange(x, min(x + width, b), (group,)) for x in range(a, b, width)]
            continue
        if sum(g.rows for g in held) + group.rows > rows:
            found.append(SeqRange(lo, hi, tuple(held)))
            held = []
        held.append(group)
    return [part for part in [*found, SeqRange(lo, hi, tuple(held))] if part.groups]


class SeqRangeSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return NAME

    def schema(self):
        import pyarrow.dataset as pads

        from pyspark.sql.pandas.types import from_arrow_schema

        return from_arrow_schema(pads.dataset(self.options["path"], format="parquet").schema)

    def reader(self, schema: StructType) -> DataSourceReader:
        return _BatchReader(self.options, schema)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _StreamReader(self.options, schema)


class _Base:
    def __init__(self, options, schema: StructType):
        self.path = options["path"]
        self.seq = options.get("seq", "seq")
        self.rows = int(options.get("rowsPerRange", "250000"))
        self.end = int(options["endSeq"]) if "endSeq" in options else None
        self.columns = [f.name for f in schema.fields]

    def _last(self, hi):
        return hi if self.end is None else min(hi, self.end)

    def read(self, partition: SeqRange):
        yield from _read_range(self.seq, self.columns, partition)


class _BatchReader(_Base, DataSourceReader):
    def partitions(self):
        groups = _row_groups(self.path, self.seq)
        if not groups:
            return [SeqRange(0, 0)]
        lo, hi = min(g.first for g in groups), max(g.last for g in groups)
        return _split(groups, lo - 1, self._last(hi), self.rows) or [SeqRange(0, 0)]


class _StreamReader(_Base, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"seq": min((g.first - 1 for g in _row_groups(self.path, self.seq)), default=0)}

    def latestOffset(self) -> dict:
        groups = _row_groups(self.path, self.seq)
        if not groups:
            return {"seq": 0}
        return {"seq": max(min(g.first for g in groups) - 1, self._last(max(g.last for g in groups)))}

    def partitions(self, start: dict, end: dict):
        return _split(_row_groups(self.path, self.seq), int(start["seq"]), int(end["seq"]), self.rows)

    def commit(self, end: dict) -> None:
        pass


def register(spark) -> None:
    """Make the ``seq_range`` format available to ``spark.read`` and ``spark.readStream``."""
    spark.dataSource.register(SeqRangeSource)

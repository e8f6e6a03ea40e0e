"""Structural validation of raw CSV files before their values are parsed.

Spark's reader accepts records with too many fields, and an unclosed quote makes it consume the following records.
One parallel scan covers the common case, where every line is a complete, well-formed record. Other files get a second
pass, also by input split. A split may start inside a quoted field, so it is parsed from both possible initial states,
and the per-split summaries are then merged in order.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

BROKEN_QUOTE = "broken_quote"
TOO_MANY_FIELDS = "too_many_fields"

_UNCLOSED_FIELD_PATTERN = r'"[^"]*(?:""[^"]*)*'
_FIELD_PATTERN = rf'(?:{_UNCLOSED_FIELD_PATTERN}"|[^",][^,]*|)'
_NEXT_FIELD_RE = re.compile(f"{_FIELD_PATTERN},")
_PARSE_STATE_TYPE = pa.struct(
    {
        "inside": "bool",
        "records": "int64",
        "commas": "int64",
        "first_commas": "int64",
        "fault": "string",
    }
)
_SPLIT_SCHEMA = pa.schema(
    {"file": "string", "start": "int64", "readings": pa.list_(_PARSE_STATE_TYPE)}
)


class MalformedCsvError(ValueError):
    """Raised with the ``status`` of the first malformed record in ``file``. The header is ``record_no`` 0."""

    def __init__(self, file: str, status: str, record_no: int):
        self.file = unquote(file)
        self.status = status
        self.record_no = record_no
        super().__init__(f"{self.file} is refused: {status} in record {record_no}")


def validate_csv(spark: SparkSession, paths: list[str], max_fields: int) -> list[str]:
    """Return the files that contain multiline fields, or raise ``MalformedCsvError`` for the first malformed file.

    A quoted field must close right before a comma or the end of a line, and a record may have up to ``max_fields``.
    """
    lines_df = spark.read.text(paths).selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    # Possessive quantifiers prevent stack overflows in Java's regex engine on long fields.
    field_regex = _FIELD_PATTERN.replace("*", "*+")
    unmatched_df = lines_df.where(
        ~col("value").rlike(
            rf"\A{field_regex}(?:,{field_regex}){{0,{max_fields - 1}}}+\z"
        )
    )
    flagged_files = [
        file for (file,) in unmatched_df.select("file_path").distinct().collect()
    ]
    if flagged_files:
        splits_df = lines_df.where(col("file_path").isin(flagged_files)).mapInArrow(
            lambda batches: _summarise_splits(batches, max_fields),
            from_arrow_schema(_SPLIT_SCHEMA),
        )
        for file, file_splits in groupby(sorted(splits_df.collect()), itemgetter(0)):
            _validate_file_splits(file, file_splits, max_fields)
    return flagged_files


@dataclass
class _ParseState:
    """Parser state for one split: the completed record count and the delimiters in its first and current records."""

    inside: bool
    records: int = 0
    commas: int = 0
    first_commas: int = 0
    fault: str = ""

    def take(self, line: str, max_fields: int) -> None:
        if self.fault or not line:
            return
        if '"' in line:
            self._follow_quotes(line)
        elif not self.inside:
            self.commas += line.count(",")
        if self.inside:
            return
        if self.commas >= max_fields:
            self.fault = TOO_MANY_FIELDS
        else:
            self.first_commas = self.first_commas if self.records else self.commas
            self.records, self.commas = self.records + 1, 0

    def _follow_quotes(self, line: str) -> None:
        line, pos = f'"{line}' if self.inside else line, 0
        while match := _NEXT_FIELD_RE.match(line, pos):
            pos, self.commas = match.end(), self.commas + 1
        self.inside = not re.fullmatch(_FIELD_PATTERN, line[pos:])
        if self.inside and not re.fullmatch(_UNCLOSED_FIELD_PATTERN, line[pos:]):
            self.fault = BROKEN_QUOTE


def _summarise_splits(
    batches: Iterator[pa.RecordBatch], max_fields: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (file, start), split_rows in groupby(rows, itemgetter(0, 1)):
        states = _ParseState(inside=False), _ParseState(inside=True)
        for _, _, line in split_rows:
            for state in states:
                state.take(line, max_fields)
        yield pa.record_batch(
            [[file], [start], [list(map(vars, states))]], _SPLIT_SCHEMA
        )


def _validate_file_splits(file: str, splits: Iterable[Row], max_fields: int) -> None:
    in_quotes, record_count, comma_count = False, 0, 0
    for split in splits:
        state = split.readings[in_quotes]
        if state.records and comma_count + state.first_commas >= max_fields:
            raise MalformedCsvError(file, TOO_MANY_FIELDS, record_count)
        in_quotes = state.inside
        record_count = record_count + state.records
        comma_count = state.commas + (0 if state.records else comma_count)
        if state.fault:
            raise MalformedCsvError(file, state.fault, record_count)
    if in_quotes:
        raise MalformedCsvError(file, BROKEN_QUOTE, record_count)

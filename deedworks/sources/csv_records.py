"""Parallel reader for CSV files of any size with multiline fields.

Spark's built-in reader uses one task per multiline file, because a task starting mid-file cannot tell whether a line
break is inside quotes. There are only two possible quote states, so the first pass evaluates both for each byte range
(input split), then chains the results to find each range's starting state and record number. The second pass assembles
lines into records within each partition; only the few records that span a range boundary are shuffled.

A quote opens a quoted field only at the start of the field. Elsewhere it is literal, as in ``12" tiles``. An unclosed
field extends to the next quote, producing one malformed record, or fails the read once it exceeds ``MAX_RECORD_BYTES``.
"""

import csv
import re
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedworks.functions.expressions import (
    extend,
    literal,
    to_aliased_columns,
    is_in,
    project,
)
from deedworks.sources.scratch import checkpoint_with

MAX_RECORD_BYTES = 64 * 2**20
MAX_DISTINCT_HEADERS = 100

_MAX_HEADER_CHARS = 2**16
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_FIELD = literal(r'("(?:[^"]++|"")*+"|[^,]*+),')
_UNQUOTE_CELL_EXPR = """IF(cell LIKE '"%"', replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell)"""
# Skips unquoted text, literal mid-field quotes and closed quoted fields, and matches if a quote remains.
_OPEN_QUOTE_TEMPLATE = r'\A(?:[^"]++|(?<=[^,])"|"(?:[^"]++|"")*+"{after_field})*+"'
_ENDS_QUOTED_PATTERN = _OPEN_QUOTE_TEMPLATE.format(after_field="")
_MALFORMED_QUOTE_PATTERN = _OPEN_QUOTE_TEMPLATE.format(after_field="(?![^,])")
# Matches comma-terminated fields that are either fully quoted or contain no quotes.
_WELL_FORMED_PATTERN = r'\A(?:(?:"(?:[^"]|"")*"|[^",]*),)*\z'


def _read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    # Both passes need identical input splits. By default, split size depends on the current number of executors.
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    if not isinstance(paths, str):
        paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    return project(
        spark.read.text(paths, lineSep="\n", recursiveFileLookup=True),
        line="value",
        file="_metadata.file_path",
        start="_metadata.file_block_start",
        range_id="xxhash64(_metadata.file_path, _metadata.file_block_start, _metadata.file_block_length)",
    )


def _quote_state_sql(starts_quoted: bool) -> str:
    """Return a SQL expression that computes a byte range's final quote state from the given initial state.

    The result holds whether the range ends ``quoted`` and how many of its lines start ``inside`` quotes. Each element
    of ``turns`` bit-packs the state transition of one line containing quotes: its position, whether it ends quoted when
    starting outside quotes, and whether it ends quoted when starting inside.
    """

    def build_state(quoted: object, position: str, inside_count: str) -> str:
        return f"named_struct('quoted', {quoted}, 'place', {position}, 'inside', {inside_count})"

    def advance_state(position: str, quoted: str) -> str:
        return build_state(
            quoted,
            position,
            f"so_far.inside + IF(so_far.quoted, {position} - so_far.place, 0)",
        )

    initial_state = build_state(starts_quoted, "last - lines", "0L")
    final_state = advance_state("last", "so_far.quoted")
    next_state = advance_state(
        "shiftright(turn, 2)", "(turn & IF(so_far.quoted, 1, 2)) > 0"
    )
    return f"aggregate(turns, {initial_state}, (so_far, turn) -> {next_state}, so_far -> {final_state})"


def _summarise_byte_ranges(lines: DataFrame) -> DataFrame:
    """Return each byte range's file ``header``, start and end quote states, and count of records started ``before`` it."""
    quote = literal('"')
    ends_quoted_pattern = literal(_ENDS_QUOTED_PATTERN)
    transition_expr = f"4 * place + 2 * int(line RLIKE {ends_quoted_pattern}) + int(concat({quote}, line) RLIKE {ends_quoted_pattern})"
    range_stats = extend(lines, place="monotonically_increasing_id()").groupBy(
        "file", "start", "range_id"
    )
    range_stats = range_stats.agg(
        *to_aliased_columns(
            lines="count(*)",
            last="max(place)",
            turns=f"sort_array(collect_list(IF(contains(line, {quote}), {transition_expr}, NULL)))",
            header=f"min_by(IF(start = 0, left(line, {_MAX_HEADER_CHARS}), NULL), place)",
        )
    )
    # A range preserves, toggles or resets the quote state. Only toggles since the last reset matter.
    file_window = "OVER (PARTITION BY file ORDER BY start)"
    states = extend(
        range_stats,
        from_outside=_quote_state_sql(False),
        from_inside=_quote_state_sql(True),
    ).drop("turns")
    states = extend(
        states,
        odd=f"count_if(from_outside.quoted AND NOT from_inside.quoted) {file_window} % 2 = 1",
    )
    reset_state_expr = (
        "IF(from_outside.quoted = from_inside.quoted, from_outside.quoted <> odd, NULL)"
    )
    states = extend(
        states,
        ends_quoted=f"coalesce(last_value({reset_state_expr}) IGNORE NULLS {file_window}, false) <> odd",
    )
    states = extend(
        states,
        starts_quoted=f"lag(ends_quoted, 1, false) {file_window}",
        header=f"first_value(header) {file_window}",
    )
    continuation_count_expr = (
        "IF(starts_quoted, from_inside.inside, from_outside.inside)"
    )
    record_counts = extend(
        states, records=f"lines - {continuation_count_expr} - int(start = 0)"
    )
    # This unpartitioned window covers only one row per scan task.
    record_offset_expr = "sum(records) OVER (ORDER BY file, start) - records"
    output_columns = ("range_id", "starts_quoted", "ends_quoted", "header")
    return project(
        record_counts,
        *output_columns,
        header_id="xxhash64(header)",
        before=record_offset_expr,
    )


def _make_record_splitter(
    crlf_header_ids: Sequence[int],
) -> Callable[[pa.StructArray], pa.RecordBatch]:
    """Return a vectorised function that parses a batch of records and appends their fields as ``cells``.

    ``cells`` is null for records with irregular quoting. In all other records, a comma is a delimiter if and only if
    an even number of quotes precede it.
    """
    well_formed_pattern = _WELL_FORMED_PATTERN
    quote = ord('"')
    comma = ord(",")

    def split_records(records: pa.StructArray) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_struct_array(records)
        texts = batch["record"]
        is_crlf = pc.is_in(batch["header_id"], pa.array(crlf_header_ids, pa.int64()))
        texts = pc.if_else(
            pc.and_(is_crlf, pc.ends_with(texts, "\r")),
            pc.binary_slice(texts, 0, -1),
            texts,
        )
        texts = pc.binary_join_element_wise(texts, b"", b",")
        is_well_formed = pc.match_substring_regex(texts, well_formed_pattern)
        _, record_offsets, content = pc.if_else(is_well_formed, texts, b",").buffers()
        record_offsets = np.frombuffer(record_offsets, np.int32, len(texts) + 1)
        content = np.frombuffer(content, np.uint8, record_offsets[-1])

        keep_mask = content != quote
        comma_positions = np.flatnonzero(content == comma)
        quote_positions = np.flatnonzero(~keep_mask)
        field_ends = comma_positions[
            np.searchsorted(quote_positions, comma_positions) % 2 == 0
        ]
        opening_quotes = quote_positions[::2]
        # An escaped quote ("") parses as a closing quote followed by an opening one; keep the second as a literal.
        keep_mask[field_ends], keep_mask[opening_quotes] = (
            False,
            content[opening_quotes - 1] == quote,
        )
        cell_offsets = np.append(
            0, field_ends - np.searchsorted(np.flatnonzero(~keep_mask), field_ends)
        ).astype(np.int32)
        buffers = (
            np.packbits(np.diff(cell_offsets) > 0, bitorder="little"),
            cell_offsets,
            content[keep_mask],
        )
        cells = pa.Array.from_buffers(
            pa.string(), len(field_ends), [pa.py_buffer(buffer) for buffer in buffers]
        )
        list_offsets = pa.array(np.searchsorted(field_ends, record_offsets), pa.int32())
        return batch.append_column(
            "cells",
            pa.ListArray.from_arrays(
                list_offsets, cells, mask=pc.invert(is_well_formed)
            ),
        )

    return split_records


def _get_crlf_header_ids(headers: Mapping[int, str]) -> list[int]:
    return [header_id for header_id, header in headers.items() if header.endswith("\r")]


def _pieces(lines_with_ranges: DataFrame, headers: Mapping[int, str]) -> DataFrame:
    """Assemble lines into records within each byte range.

    A record that spans a range boundary is returned as fragments, each with its range's start offset in ``cut``.
    """
    max_bytes = MAX_RECORD_BYTES
    ends_quoted_pattern = re.compile(_ENDS_QUOTED_PATTERN.encode())
    split_records = _make_record_splitter(_get_crlf_header_ids(headers))
    record_type = pa.struct(
        {
            "record_no": pa.int64(),
            "header_id": pa.int64(),
            "record": pa.binary(),
            "cut": pa.int64(),
        }
    )

    def assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_records = []
        line_buffer = []
        record_size = 0
        current_range_id = range_start = header_id = record_no = in_quotes = (
            spans_boundary
        ) = None

        def flush_record(is_fragment: bool) -> None:
            if line_buffer:
                output_records.append(
                    (
                        record_no,
                        header_id,
                        b"\n".join(line_buffer),
                        range_start if is_fragment else None,
                    )
                )
                line_buffer.clear()

        for batch in batches:
            if batch["before"].null_count:
                raise RuntimeError(
                    "The files, or the size of their splits, changed while they were being read."
                )
            for line, range_id, *range_state in zip(
                *(column.to_numpy(False).tolist() for column in batch), strict=True
            ):
                if range_id != current_range_id:
                    flush_record(True)
                    current_range_id, (range_start, header_id, record_no, in_quotes) = (
                        range_id,
                        range_state,
                    )
                    spans_boundary = in_quotes
                    if range_start == 0:
                        continue
                record_size = len(line) + (record_size if line_buffer else 0)
                if record_size > max_bytes:
                    raise ValueError(
                        f"Record {record_no} has more than {max_bytes} bytes. Is there a stray quote in it?"
                    )
                line_buffer.append(line)
                record_no += not in_quotes
                if b'"' in line:
                    in_quotes = bool(
                        ends_quoted_pattern.match(b'"' + line if in_quotes else line)
                    )
                if not in_quotes:
                    flush_record(spans_boundary)
                    spans_boundary = False
            if output_records:
                yield split_records(pa.array(output_records, record_type))
                output_records.clear()
        flush_record(True)
        if output_records:
            yield split_records(pa.array(output_records, record_type))

    input_df = lines_with_ranges.selectExpr(
        "CAST(line AS BINARY)",
        "range_id",
        "start",
        "header_id",
        "before",
        "starts_quoted",
    )
    output_schema = "record_no bigint, header_id bigint, record binary, cut bigint, cells array<string>"
    return extend(
        input_df.mapInArrow(assemble_records, output_schema),
        record="CAST(record AS STRING)",
    )


def _read_records(
    spark: SparkSession, paths: str | Sequence[str]
) -> tuple[DataFrame, dict[int, str]]:
    """Return all records with their record number and header id, and a mapping of header id to header line."""
    lines = _read_lines(spark, paths)
    ranges, metrics = checkpoint_with(
        _summarise_byte_ranges(lines),
        ranges="count(*)",
        crossings="count_if(ends_quoted)",
    )
    headers = dict(
        ranges.select("header_id", "header")
        .distinct()
        .limit(MAX_DISTINCT_HEADERS + 1)
        .collect()
    )
    if len(headers) > MAX_DISTINCT_HEADERS:
        raise ValueError(
            f"The files have more than {MAX_DISTINCT_HEADERS} different headers."
        )
    # The range metadata is only five values per scan task. Broadcasting it also preserves line order.
    ranges = F.broadcast(ranges.drop("header"))
    records = (
        _pieces(lines.join(ranges, "range_id", "left"), headers)
        .filter("cut IS NULL")
        .drop("cut")
    )
    if metrics["crossings"]:
        fragments = _pieces(
            lines.join(ranges.filter("starts_quoted OR ends_quoted"), "range_id"),
            headers,
        )
        concat_expr = (
            r"array_join(sort_array(collect_list(struct(cut, record))).record, '\n')"
        )
        spanning_records = (
            fragments.filter("cut IS NOT NULL")
            .groupBy("record_no", "header_id")
            .agg(*to_aliased_columns(record=concat_expr))
        )
        records = records.unionByName(spanning_records, allowMissingColumns=True)
    if metrics["ranges"] < spark.sparkContext.defaultParallelism:
        records = records.hint("rebalance", "record_no")
    return records, headers


def _get_column_indices(header: str, columns: Sequence[str], exact: bool) -> list[int]:
    header_columns = next(csv.reader([header.removesuffix("\r")]))
    if missing := [column for column in columns if column not in header_columns]:
        raise ValueError(f"A file's header lacks {', '.join(missing)}: {header}")
    if exact and header_columns != list(columns):
        raise ValueError(
            f"A file's header has further columns or another order: {header}"
        )
    return [header_columns.index(column) for column in columns]


def _index_by_header_sql(places: Mapping[int, int]) -> str:
    if len(set(places.values())) <= 1:
        return str(next(iter(places.values()), 0))
    return f"map({', '.join(f'{header_id}L, {index}' for header_id, index in places.items())})[header_id]"


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    exact: bool = False,
) -> DataFrame:
    """Read ``columns`` from UTF-8 CSV files as verbatim strings, matching them to each file's header by name.

    ``paths`` is a file, a directory or a list of files. Each file's line ending (LF or CRLF) is inferred from its
    header. Empty and missing fields are null. With ``exact``, every header must contain only ``columns``, in order.

    Also returns ``record_no`` (1-based, ordered by file name and position), the raw ``record``, its ``field_count``,
    and ``is_broken``, which flags an unclosed quote, text after a closing quote, or more fields than the header has.
    Blank lines are dropped but still consume a record number.
    """
    records, headers = _read_records(spark, paths)
    column_indices = {
        header_id: _get_column_indices(header, columns, exact)
        for header_id, header in headers.items()
    }
    column_counts = {
        header_id: len(next(csv.reader([header.removesuffix("\r")])))
        for header_id, header in headers.items()
    }
    is_crlf = is_in("header_id", _get_crlf_header_ids(headers))
    stripped_records = extend(
        records,
        record=rf"IF({is_crlf} AND endswith(record, '\r'), left(record, length(record) - 1), record)",
    )
    fallback_cells_expr = f"transform(regexp_extract_all(record || ',', {_FIELD}), cell -> nullif({_UNQUOTE_CELL_EXPR}, ''))"
    return project(
        extend(
            stripped_records.filter("record <> ''"),
            _cells=f"IF(cells IS NOT NULL AND is_valid_utf8(record), cells, {fallback_cells_expr})",
        ),
        "record_no",
        "record",
        field_count="size(_cells)",
        is_broken=f"size(_cells) > {_index_by_header_sql(column_counts)} OR (cells IS NULL AND record RLIKE {literal(_MALFORMED_QUOTE_PATTERN)})",
        **{
            column: f"get(_cells, {_index_by_header_sql({header_id: indices[index] for header_id, indices in column_indices.items()})})"
            for index, column in enumerate(columns)
        },
    )

"""Read delimited files in parallel even when quoted values contain line breaks.

A task that starts mid-file cannot know whether it is inside quotes, so each block is scanned for both initial quote
states. A prefix sum over the blocks then resolves each block's actual state and the number of preceding records.
Most lines are complete records and need no shuffle; only fragments of multiline records are shuffled for reassembly.

In a well-formed file, the quote state is the parity of the preceding quotes. A quote in the middle of an unquoted
value, as in ``5" pipe``, is a literal character and is not counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from featureyard.session import checkpoint, create_local_df

# Sort key for records: file path, then position within the file.
POSITION_COLUMNS = ("_file", "_block", "_line")
# Block summaries are collected to the driver, one per file split. At 128 MB per block, this covers 256 TB.
MAX_BLOCKS = 2_000_000
# A single task reassembles each record, so limit the total size of the blocks fully contained in one record.
MAX_RECORD_BYTES = 64 << 20

_QUOTE_STATE_COLUMNS = ("if_outside", "if_inside")
_SCANNED_LINES_SCHEMA = (
    "_file string, _block bigint, value binary, _line bigint, "
    + ", ".join(
        f"{name} struct<record: bigint, starts_inside: boolean, ends_inside: boolean>"
        for name in _QUOTE_STATE_COLUMNS
    )
)


class UnterminatedQuoteError(ValueError):
    """A quoted value is too long for one task, most likely because its closing quote is missing."""


def read_records(spark: SparkSession, files: Sequence[str], sep: str) -> DataFrame:
    """Return each raw ``record`` with its ``POSITION_COLUMNS``, skipping headers and blank lines between records.

    Records end in LF or CRLF, and line breaks inside values are preserved. If a file ends inside quotes, each line of
    the incomplete record becomes a separate record, so one malformed value cannot consume the rest of the file. A
    quote that closes only after blocks totalling more than ``MAX_RECORD_BYTES`` raises ``UnterminatedQuoteError``.
    """
    lines = spark.read.text(list(files), lineSep="\n").selectExpr(
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _block",
        "CAST(value AS binary)",
    )
    scanned = checkpoint(
        lines.mapInArrow(partial(_scan_quote_states, sep), _SCANNED_LINES_SCHEMA)
    )
    scanned = scanned.withColumns(
        {
            "value": F.col("value").cast("string"),
            "block_key": F.xxhash64("_file", "_block"),
        }
    )

    quote_state = F.when(F.col("block_inside"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )
    record_no = F.col("records_before") + quote_state["record"]
    is_fragment = (quote_state["starts_inside"] | quote_state["ends_inside"]) & (
        record_no < F.col("records_in_file")
    )
    data_lines = scanned.join(
        F.broadcast(_compute_block_start_states(scanned)), "block_key"
    ).filter(F.col("_line") > F.col("header_line"))

    sorted_lines = F.sort_array(F.collect_list(F.struct("_block", "_line", "value")))
    fragments = (
        data_lines.filter(is_fragment)
        .groupBy("_file", record_no)
        .agg(sorted_lines.alias("lines"))
    )
    reassembled = fragments.selectExpr(
        "_file", "lines[0]._block", "lines[0]._line", r"array_join(lines.value, '\n')"
    )
    records = (
        data_lines.filter(~is_fragment & has_text(F.col("value")))
        .select(*POSITION_COLUMNS, "value")
        .union(reassembled)
    )
    return records.select(
        *POSITION_COLUMNS, F.rtrim("value", F.lit("\r")).alias("record")
    )


def has_text(line: Column) -> Column:
    return F.btrim(line, F.lit(" \r")) != ""


def has_unclosed_quote(line: Column, sep: str) -> Column:
    """Check whether a record's first line ends inside quotes. Possessive quantifiers avoid a stack overflow."""
    quoted = '"(?:[^"]++|"")*+'
    rest_of_field = "[^{0}]*+{0}".format(re.escape(sep))
    return line.contains('"') & line.rlike(
        rf'\A(?:(?:{quoted}"|(?!")){rest_of_field})*+{quoted}\z'
    )


def _compute_block_start_states(scanned: DataFrame) -> DataFrame:
    """Return each block's initial quote state, record offset, file record count and header line (-1 if none)."""
    end_states = [F.col(name)["ends_inside"] for name in _QUOTE_STATE_COLUMNS]
    blocks = (
        scanned.groupBy(F.xxhash64("_file").alias("file_key"), "_block", "block_key")
        .agg(
            F.array(*[F.max_by(in_quotes, "_line") for in_quotes in end_states]).alias(
                "ends_inside"
            ),
            F.array(*[F.count_if(~in_quotes) for in_quotes in end_states]).alias(
                "records"
            ),
            F.min(F.when(has_text(F.col("value")), F.col("_line"))).alias("first_text"),
        )
        .take(MAX_BLOCKS + 1)
    )
    if len(blocks) > MAX_BLOCKS:
        raise ValueError(
            "The files have too many blocks; raise spark.sql.files.maxPartitionBytes"
        )

    start_states = []
    for _, file_blocks in groupby(sorted(blocks), key=lambda block: block.file_key):
        in_quotes, num_records, has_header, start_offset, file_states = (
            False,
            0,
            False,
            None,
            [],
        )
        for block in file_blocks:
            start_offset = block["_block"] if start_offset is None else start_offset
            if block.records[in_quotes]:
                _check_record_length(scanned, block, start_offset)
                start_offset = None
            is_header_block = not has_header and block.first_text is not None
            file_states.append(
                (
                    block.block_key,
                    in_quotes,
                    num_records,
                    block.first_text if is_header_block else -1,
                )
            )
            in_quotes, num_records = (
                block.ends_inside[in_quotes],
                num_records + block.records[in_quotes],
            )
            has_header |= is_header_block
        start_states += [(*state, num_records) for state in file_states]
    schema = "block_key bigint, block_inside boolean, records_before bigint, header_line bigint, records_in_file bigint"
    return create_local_df(scanned.sparkSession, start_states, schema)


def _check_record_length(scanned: DataFrame, block: Row, start_offset: int) -> None:
    """Raise if the record ending in ``block`` started more than ``MAX_RECORD_BYTES`` before that block."""
    if block["_block"] - start_offset > MAX_RECORD_BYTES:
        (file,) = (
            scanned.filter(F.col("block_key") == block.block_key)
            .select("_file")
            .first()
        )
        raise UnterminatedQuoteError(
            f"{file} has a quote that stays open from about byte {start_offset} to {block['_block']}"
        )


def _scan_quote_states(
    sep: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Number the lines of each block and track their quote state for both possible initial states."""
    current_block, num_lines, states = None, 0, []
    for batch in batches:
        file_ids = pc.dictionary_encode(batch["_file"]).indices.to_numpy()
        offsets = batch["_block"].to_numpy()
        boundaries = np.flatnonzero(
            np.diff(file_ids, prepend=-1, append=-1)
            | np.diff(offsets, prepend=-1, append=-1)
        )
        for start, end in pairwise(boundaries):
            lines = batch[start:end]
            if current_block != (key := (lines["_file"][0].as_py(), offsets[start])):
                current_block, num_lines, states = (
                    key,
                    0,
                    [_BlockScanState(inside=False), _BlockScanState(inside=True)],
                )
            end_states = _ends_inside_quotes(lines["value"], sep)
            new_columns = [
                num_lines + np.arange(len(lines)),
                *[state.follow(*end_states) for state in states],
            ]
            num_lines += len(lines)
            yield pa.record_batch(
                [*lines.columns, *new_columns],
                [*lines.schema.names, "_line", *_QUOTE_STATE_COLUMNS],
            )


def _ends_inside_quotes(lines: pa.Array, sep: str) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of lines that end inside quotes: one assuming each starts outside quotes, the other inside."""
    quoted = '(?:[^"]|"")*'
    rest_of_field = '(?:[^"{0}][^{0}]*)?{0}'.format(re.escape(sep))
    up_to_open_quote = f'(?:(?:"{quoted}")?{rest_of_field})*"'
    patterns = (
        f"^{up_to_open_quote}{quoted}$",
        f'^(?:{quoted}"{rest_of_field}{up_to_open_quote})?{quoted}$',
    )

    has_quote = pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)
    end_states = (np.zeros(len(lines), bool), np.ones(len(lines), bool))
    lines_with_quotes = lines.filter(has_quote)
    for mask, pattern in zip(end_states, patterns):
        mask[has_quote] = pc.match_substring_regex(lines_with_quotes, pattern).to_numpy(
            zero_copy_only=False
        )
    return end_states


class _BlockScanState:
    """The running quote state and record count of a block, for one assumed initial quote state."""

    def __init__(self, inside: bool) -> None:
        self.inside, self.records = inside, 0

    def follow(self, from_outside: np.ndarray, from_inside: np.ndarray) -> pa.Array:
        """Advance the quote state. Each line preserves, toggles or resets it; toggles count from the last reset."""
        transitions = np.append(self.inside, from_outside)
        is_reset = np.append(True, from_outside == from_inside)
        parity = np.logical_xor.accumulate(transitions)
        last_reset = np.maximum.accumulate(np.arange(len(is_reset)) * is_reset)
        in_quotes = parity ^ (parity ^ transitions)[last_reset]
        record_counts = np.cumsum(np.append(self.records, ~in_quotes[1:]))
        self.inside, self.records = in_quotes[-1], record_counts[-1]
        fields = {
            "record": record_counts[:-1],
            "starts_inside": in_quotes[:-1],
            "ends_inside": in_quotes[1:],
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

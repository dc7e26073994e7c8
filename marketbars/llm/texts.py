"""Helpers for annotating a text column in blocks and for editing texts."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    decode,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text a task processes at a time. Bounds memory, as intermediate arrays are many times larger than the text.
BLOCK_BYTES = 1 << 18

SPANS_TYPE = "array<struct<start:int,end:int>>"
REWRITTEN_COLUMN = "_marketbars_rewritten"
_ANNOTATIONS_COLUMN = "_marketbars_measured"

Annotator = Callable[..., Mapping[str, Sequence] | list[dict]]


def encode_utf8(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def blocks(texts: pa.Array) -> Iterator[slice]:
    """Split an Arrow array of texts into slices of about `BLOCK_BYTES`, keeping each text whole."""
    block_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // BLOCK_BYTES
    boundaries = np.flatnonzero(np.diff(block_ids)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def annotate(
    docs: DataFrame,
    annotator: Annotator,
    schema: str,
    *extra_cols: Column,
    text: str = "text"
) -> DataFrame:
    """Add the columns in `schema` by running `annotator` over the texts, without a shuffle.

    `annotator` receives a block of texts as a list of UTF-8 bytes, plus one list per column in `extra_cols`. It
    returns a dict of columns or a list of rows. Only those input columns are serialized to Python.
    """
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def annotate_block(*columns: pa.Array) -> pa.Array:
        annotations = annotator(*(column.to_pylist() for column in columns))
        build_batch = (
            pa.RecordBatch.from_pylist
            if isinstance(annotations, list)
            else pa.RecordBatch.from_pydict
        )
        return build_batch(annotations, schema=arrow_schema).to_struct_array()

    def annotate_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                annotate_block(*(column[rows] for column in columns))
                for rows in blocks(columns[0])
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and evaluate it twice.
    udf = arrow_udf(annotate_batch, struct).asNondeterministic()
    annotated = docs.withColumn(
        _ANNOTATIONS_COLUMN, udf(encode_utf8(text), *extra_cols)
    )
    return annotated.withColumns(
        {name: col(_ANNOTATIONS_COLUMN)[name] for name in struct.names}
    ).drop(_ANNOTATIONS_COLUMN)


def replace_texts(docs: DataFrame, rewritten: Column) -> DataFrame:
    """Replace the text wherever `rewritten` is not null, and update `n_chars` if that integer column exists."""
    updates = {"text": coalesce(REWRITTEN_COLUMN, "text")}
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        updates["n_chars"] = coalesce(length(REWRITTEN_COLUMN), "n_chars")
    return (
        docs.withColumn(REWRITTEN_COLUMN, rewritten)
        .withColumns(updates)
        .drop(REWRITTEN_COLUMN)
    )


def filter_spans(
    spans_col: str, predicate: Callable[[Column, Column, Column], Column]
) -> Column:
    """Return the byte ranges in `spans_col` that satisfy `predicate(text_bytes, start, end)`."""

    def apply_predicate(text_bytes: Column) -> Column:
        return F.filter(
            spans_col, lambda span: predicate(text_bytes, span["start"], span["end"])
        )

    return when(size(spans_col) > 0, _apply_to_bytes(apply_predicate)).otherwise(
        array().cast(SPANS_TYPE)
    )


def count_words(
    text_bytes: Column, start: Column, end: Column, word_pattern: str
) -> Column:
    """Count the matches of `word_pattern` in a byte range, which may be out of bounds or split a character."""
    start = greatest(start, lit(0))
    return regexp_count(
        decode(substring(text_bytes, start + 1, end - start), "ISO-8859-1"),
        lit(word_pattern),
    )


def remove_spans(docs: DataFrame, spans_col: str) -> DataFrame:
    """Remove the sorted, disjoint byte ranges in `spans_col` from each text."""
    spans = col(spans_col)

    def concat_remaining(data: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(data))
        parts = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(parts, "")

    return replace_texts(docs, when(size(spans) > 0, _apply_to_bytes(concat_remaining)))


def _apply_to_bytes(function: Callable[[Column], Column]) -> Column:
    """Apply `function` to the text's bytes. Binding them in a lambda encodes the text once, not once per span."""
    return transform(array(encode_utf8()), function)[0]


def apply_edits(text: str, edits: Iterable[tuple[int, int, str]]) -> str:
    """Apply sorted, disjoint `(start, end, replacement)` edits to a text."""
    parts, offset = [], 0
    for start, end, replacement in edits:
        parts += text[offset:start], replacement
        offset = end
    return "".join([*parts, text[offset:]])

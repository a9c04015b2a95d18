"""Helpers for applying numpy code to a text column in size-bounded batches and appending the results as columns."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rinkline.functions.sql import quote_identifier

MEGABYTE = 2**20

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]


def add_text_columns(
    df: DataFrame,
    text_col: str,
    schema: str,
    batch_fn: Callable[[pa.Array], Columns],
    batch_bytes: int = 2 * MEGABYTE,
) -> DataFrame:
    """Add the columns in `schema`, computed by applying `batch_fn` to batches of `text_col`.

    Only the text column is sent to Python, with nulls as empty strings, and there is no shuffle. Existing columns with
    the same names are replaced. The `inline` generator stops the optimizer from repeating the UDF in downstream filters.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    @arrow_udf(struct_type)
    def compute_columns(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(dict(batch_fn(batch)), arrow_schema)
            for batch in split_batches_by_bytes(texts, batch_bytes)
        ]
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(
            [batch.to_struct_array() for batch in batches], pa.struct(arrow_schema)
        ).combine_chunks()

    valid_text = make_valid_utf8(coalesce(quoted_col(text_col), lit("")))
    return df.select(
        *columns_except(df, struct_type.names),
        inline(array(compute_columns(valid_text)))
    )


def split_batches_by_bytes(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices that exceed `batch_bytes` by at most their last text. Texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // batch_bytes, prepend=-1)
    )
    for start, length in zip(starts, np.diff(starts, append=len(texts)), strict=True):
        yield texts.slice(start, length).cast(pa.string())


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or spaces."""
    return col(quote_identifier(name))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of `df` that are not in `names`, ignoring case."""
    excluded = {name.lower() for name in names}
    return [quoted_col(name) for name in df.columns if name.lower() not in excluded]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `df`."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name

"""Run NumPy code in Spark tasks on size-bounded Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from linemill.functions.columns import quoted
from linemill.llm.arrays import run_offsets, slice_by_budget
from linemill.sources.filesystem import write_bytes
from linemill.sources.scratch import new_scratch_path

MIB = 1 << 20

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_BYTES = 64

Columns = Mapping[str, Any]
Batches = Iterator[pa.RecordBatch]

_MOST_TASKS = 100_000
_SHIPPED_TO: set[str] = set()


def sanitized_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)


def with_batch_results(
    df: DataFrame,
    work: Callable[..., Columns],
    schema: str,
    *inputs: Column | str,
    slice_bytes: int = MIB,
) -> DataFrame:
    """Add the columns in `schema` by applying `work(texts, *inputs)` to slices of each batch.

    Existing columns with the same names are replaced. Only `text` and `inputs` are sent to Python,
    and only once, no matter how often the new columns are referenced.
    """
    ship_library(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(*columns):
        spans = slice_by_budget(text_sizes(columns[0]), slice_bytes)
        results = [
            _to_record_batch(work(*(column[span] for column in columns)), arrow_schema)
            for span in spans
        ]
        structs = [result.to_struct_array() for result in results]
        return pa.chunked_array(structs, pa.struct(arrow_schema)).combine_chunks()

    passthrough_cols = list(map(quoted, df.drop(*return_type.names).columns))
    result_col = f"result_{uuid.uuid4().hex}"
    result_df = df.select(
        *passthrough_cols,
        F.arrow_udf(process_batch, return_type)(sanitized_text(), *inputs).alias(
            result_col
        ),
    )
    # The generator stops predicate pushdown from copying the UDF into each filter on its result.
    return result_df.select(*passthrough_cols, F.inline(F.array(result_col)))


def map_batches(
    df: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a function that yields column mappings; omitted columns are null."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(result, arrow_schema) for result in work(batches)
        ),
        schema,
    )


def repartition_and_sort(
    df: DataFrame, key: str, n_parts: int, *sort_cols: Column | str
) -> DataFrame:
    """Repartition by the zero-based partition id in `key` and sort each id's rows by `sort_cols`.

    Spark would otherwise coalesce partitions by data size, regardless of their compute cost.
    """
    n_tasks = min(n_parts, _MOST_TASKS)
    partition_id = (F.col(key) % n_tasks).cast("int")
    return df.repartitionById(n_tasks, partition_id).sortWithinPartitions(
        key, *sort_cols
    )


def map_sorted_groups(
    df: DataFrame,
    key: str,
    work: Callable[[int, Batches], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call `work(key_value, batches)` for each group of consecutive rows sharing an integer key.

    Unlike `applyInArrow`, this streams each group and leaves partitioning and order to the caller.
    """

    def split_by_key(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            key_values = batch[key].to_numpy()
            for start, end in pairwise(run_offsets(key_values).tolist()):
                yield int(key_values[start]), batch[start:end]

    def process_groups(batches: Batches) -> Iterator[Columns]:
        for key_value, group in groupby(split_by_key(batches), itemgetter(0)):
            yield from work(key_value, map(itemgetter(1), group))

    return map_batches(df, process_groups, schema)


def one_row(**values: Any) -> Columns:
    """Build a single-row column mapping, as expected by the functions above."""
    return {name: [value] for name, value in values.items()}


def iter_rows(batches: Batches) -> Iterator[dict[str, pa.Scalar]]:
    """Yield rows as dicts of zero-copy Arrow scalars. Intended for rows with packed arrays."""
    for batch in batches:
        for values in zip(*batch.columns):
            yield dict(zip(batch.schema.names, values))


def rebatch_by_text_bytes(batches: Batches, max_bytes: int) -> Batches:
    """Regroup rows into batches of up to `max_bytes` of text, ignoring Spark's batch boundaries."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch]) if pending else batch
        *full_spans, last_span = slice_by_budget(
            text_sizes(combined["text"]), max_bytes
        )
        yield from (combined[span] for span in full_spans)
        pending = [combined[last_span]]
    yield from pending


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Return the byte size of each text plus the per-row overhead."""
    return pc.binary_length(texts).to_numpy() + ROW_BYTES


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in tasks, even on executors where it is not installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _SHIPPED_TO or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _SHIPPED_TO.add(sc.applicationId)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    values = [
        pa.array(columns.get(field.name, pa.nulls(n_rows)), field.type)
        for field in arrow_schema
    ]
    return pa.record_batch(values, schema=arrow_schema)

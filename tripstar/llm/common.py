"""Helpers shared by the text operators: Arrow batches of texts and written intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripstar.session import new_scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Later steps then start from files that outlive any executor, and Spark knows their size.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, make: Callable[[], Callable[..., Iterable[tuple]]], schema: str) -> DataFrame:
    """Apply a function that turns one row's values into any number of output rows.

    ``make`` runs once per task and returns the function, so that it can set up what the task
    shares. Batches travel as Arrow columns; output is sent on in portions of bounded size.
    """
    spark_schema = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(spark_schema)
        row_of, out = make(), []
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                for values in zip(*[c.to_pylist() for c in batch.slice(at, 500).columns], strict=True):
                    out.extend(row_of(*values))
                    if len(out) >= 20_000:
                        yield _record_batch(out, arrow)
                        out = []
        if out:
            yield _record_batch(out, arrow)

    return df.mapInArrow(run, spark_schema)


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
    )

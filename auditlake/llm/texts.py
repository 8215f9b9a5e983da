"""One value per text, computed in Python over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType


def map_texts(df: DataFrame, text: str, value_of: Callable[[bytes], object], kind: DataType, arrow: pa.DataType, keep: list[str] | None = None) -> DataFrame:
    """``row`` (a struct of the columns ``keep``, all by default) and ``value`` (of the text's UTF-8 bytes; null counts as empty).

    The columns travel inside one struct, so none of their names can clash. A text among them is sent once.
    """
    keep = df.columns if keep is None else keep
    row = F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row")
    inside = keep.index(text) if text in keep and df.schema[text].dataType == StringType() else None
    rows = df.select(row) if inside is not None else df.select(row, F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).cast("binary").alias("text"))

    def run(batches):
        for batch in batches:
            texts = batch.column("text") if inside is None else batch.column("row").field(inside).cast(pa.binary())
            values = pa.array([value_of(t.as_py() or b"") for t in texts], arrow)
            yield pa.RecordBatch.from_arrays([batch.column("row"), values], names=["row", "value"])

    return rows.mapInArrow(run, StructType([rows.schema["row"]]).add("value", kind))

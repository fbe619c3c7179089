from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from tuples, defaulting to the document schema."""

    def create_df(
        rows: Iterable[Sequence], columns: str = "doc_id long, text string"
    ) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(columns))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)

    return create_df

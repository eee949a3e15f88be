"""Column expressions shared by the text operators."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from walkmatch.llm.words import slice_texts

WORD = r"[^\x20\x09-\x0D]+"


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def make_temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(named(name).cast("string")), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, replacing any column of the same name.

    The struct is wrapped in a generator so that later filters and projections do not re-evaluate it.
    """
    temp_name = make_temp_column_name()
    with_struct = df.withColumn(temp_name, F.explode_outer(F.array(struct_col)))
    field_cols = {
        field: F.col(temp_name)[field]
        for field in with_struct.schema[temp_name].dataType.names
    }
    return with_struct.withColumns(field_cols).drop(temp_name)


def map_texts(text: Column, func: Callable, result_ddl: str) -> Column:
    """Apply ``func`` to Arrow arrays of texts in chunks of about 1 MB, never splitting a text.

    ``func`` must return a list or NumPy array with one value of SQL type ``result_ddl`` per text.
    """
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [pa.array(func(chunk), arrow_type) for chunk in slice_texts(texts)]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, result_type)(text)

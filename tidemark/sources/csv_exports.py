"""Load exports from CSV files, keeping every value and refusing rows that do not fit.

Every field is read as text first and then cast to the table's declared type.
A row fits if it has the declared number of fields and each cast keeps the
field's value. The first misfit row ends the job while the rows are written, so
a file is read once, and the unfinished version never becomes the current one.

Fields may hold line breaks, so a file cannot be split between tasks: large
exports should come as a folder of many files.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.raw import SchemaMismatch, schema_of
from tidemark.sources.warehouse import RAW, Warehouse

# Holds the text of a row that has too few or too many fields.
BROKEN_ROW = "_broken_row"
# Reads quotes doubled inside quoted fields; a backslash is an ordinary sign.
CSV_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "multiLine": True, "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def _kept(text: Column, kind: T.DataType) -> tuple[Column, Column]:
    """A field as its declared type, and whether that loses anything of it."""
    if isinstance(kind, T.StringType):
        return text, F.lit(False)
    value = text.try_cast(kind)
    if isinstance(kind, (T.LongType, T.DecimalType)):
        # Fractions or digits beyond the type's scale would be cut off silently.
        exact = text.try_cast("decimal(38,12)")
        return value, text.isNotNull() & ~F.coalesce(exact == value.cast("decimal(38,12)"), F.lit(False))
    return value, text.isNotNull() & value.isNull()


def parse_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of headered CSV files in the declared types.

    Empty fields are NULL, also quoted ones. A header that differs from the
    schema, or a row that does not fit it, fails as soon as it is read.
    """
    fields_as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields] + [T.StructField(BROKEN_ROW, T.StringType())])
    raw = (
        spark.read.options(**CSV_FORMAT, enforceSchema=False, columnPruning=False, mode="PERMISSIVE")
        .option("columnNameOfCorruptRecord", BROKEN_ROW)
        .schema(fields_as_text)
        .csv(path)
    )
    fields = {f.name: _kept(F.nullif(F.col(f.name), F.lit("")), f.dataType) for f in schema.fields}
    misfit = F.col(BROKEN_ROW).isNotNull()
    for _, lost in fields.values():
        misfit = misfit | lost
    texts = F.concat_ws(",", *[F.coalesce(F.col(f.name), F.lit("")) for f in schema.fields])
    refusal = F.raise_error(F.concat(F.lit("row does not fit the declared columns: "), F.left(texts, F.lit(200)))).cast("boolean")
    fitting = raw.where(F.when(misfit, refusal).otherwise(F.lit(True)))
    return fitting.select(*[value.alias(name) for name, (value, _) in fields.items()])


def load_csv_tables(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Load raw tables from CSV files, ``{table: file or folder}``, and return the stored tables.

    Either all tables are replaced or, if a header or row of any does not fit,
    none; the error names the table.
    """
    wh = Warehouse(spark)
    versions = {}
    for name, path in paths.items():
        versions[name] = wh.new_version(name, RAW)
        try:
            parse_csv(spark, path, schema_of(name)).write.parquet(versions[name])
        except (PySparkException, Py4JJavaError) as error:
            raise SchemaMismatch(f"table {name}: {path} cannot be read as declared: {error}") from error
    return {name: wh.make_current(version, name, RAW, f"Raw export {name}.") for name, version in versions.items()}

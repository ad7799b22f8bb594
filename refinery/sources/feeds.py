"""Declared schemas of the four raw inputs and readers for them.

Feeds arrive as Parquet (or as headed CSV, the format the source systems export). Feed A
and the rates carry a row index; feed B has none, so a stable row key is derived from
the file each row came from and its position in that file.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions import parse_date


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


FEED_A_SCHEMA = T.StructType(
    _text(
        "row_id",
        "DataSource",
        "ClientGroup",
        "ClientNumber",
        "ClientAmount",
        "Currency",
        "NumberOfEmployees",
        "Location",
        "ClientSince",
        "EligibleForDiscount",
        "SnapshotDate",
    )
)

FEED_B_SCHEMA = T.StructType(
    _text(
        "SourceSystem",
        "ClientGroup",
        "ClientNumber",
        "ClientAmount",
        "Currency",
        "NumberOfEmployees",
        "ClientSince",
        "HasLoan",
        "SnapshotDate",
    )
)

RATES_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.StringType(), True),
        T.StructField("Currency", T.StringType(), True),
        T.StructField("ExchangeRate", T.DoubleType(), True),
        T.StructField("SnapshotDate", T.DateType(), True),
    ]
)

FLAGS_SCHEMA = T.StructType(
    [
        T.StructField("ClientNumber", T.IntegerType(), True),
        T.StructField("ClientSecuredInd", T.StringType(), True),
    ]
)

FLAG_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("ClientNumber", T.LongType(), True),
        T.StructField("ClientSecuredInd", T.StringType(), True),
        T.StructField("ValidFrom", T.DateType(), True),
    ]
)


@dataclass(frozen=True)
class SourceSpec:
    """Where and how one raw input is read.

    ``schema`` None means the schema the files carry (Parquet only). CSV options such as
    ``sep`` go into ``options``; a CSV header line is used to skip the first line only,
    columns bind by position to the declared schema.
    """

    name: str
    path: str
    fmt: str = "parquet"
    schema: T.StructType | None = None
    options: dict[str, str] = field(default_factory=dict)


def read_source(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """Read one raw input as a batch DataFrame."""
    reader = spark.read.format(spec.fmt)
    if spec.fmt == "csv":
        opts = {"header": "true", "mode": "PERMISSIVE", "enforceSchema": "true"}
        opts.update(spec.options)
        reader = reader.options(**opts)
    else:
        reader = reader.options(**spec.options)
    if spec.schema is not None:
        reader = reader.schema(spec.schema)
    return reader.load(spec.path)


def with_row_key(df: DataFrame, source_tag: str, id_col: str | None = None) -> DataFrame:
    """Add ``_src`` (the feed tag) and ``_rk``, a key unique per raw row that is stable on rerun.

    With ``id_col`` the feed's own row index is used. Otherwise the key is built from the
    Parquet file the row came from and its row position in it, so recomputing a lost task
    yields the same key.
    """
    if id_col is not None:
        key = F.concat(F.lit(source_tag + ":"), F.col(id_col))
    else:
        key = F.concat(
            F.lit(source_tag + ":"),
            F.hex(F.xxhash64(F.col("_metadata.file_path"))),
            F.lit(":"),
            F.col("_metadata.row_index").cast("string"),
        )
    return df.withColumn("_src", F.lit(source_tag)).withColumn("_rk", key)


@dataclass(frozen=True)
class Inputs:
    """The four raw inputs of one extract delivery.

    With ``flag_history``, each row's flag is the one that held on its snapshot date, and ``flags`` aren't used.
    """

    feed_a: DataFrame
    feed_b: DataFrame
    rates: DataFrame
    flags: DataFrame
    flag_history: DataFrame | None = None


# The inputs inside a delivery folder. A feed may be one file, a folder of part files, or several of
# either, such as ``source2.parquet`` and ``source2_late.parquet``.
INPUT_FILES = {
    "feed_a": "source1*.parquet",
    "feed_b": "source2*.parquet",
    "rates": "exchange_rates.parquet",
    "flags": "client_secured_ind.parquet",
}


def input_specs(folder: str) -> dict[str, SourceSpec]:
    """Specs for a delivery folder holding the four inputs as Parquet."""
    base = folder.rstrip("/")
    return {
        "feed_a": SourceSpec("Source1", f"{base}/{INPUT_FILES['feed_a']}", schema=FEED_A_SCHEMA),
        "feed_b": SourceSpec("Source2", f"{base}/{INPUT_FILES['feed_b']}"),
        "rates": SourceSpec("Exchange_Rates", f"{base}/{INPUT_FILES['rates']}", schema=RATES_SCHEMA),
        "flags": SourceSpec("Client_Secured_Ind", f"{base}/{INPUT_FILES['flags']}", schema=FLAGS_SCHEMA),
    }


def csv_specs(folder: str) -> dict[str, SourceSpec]:
    """Specs for a delivery whose feed A, rates and flags are headed CSV files, the flags with semicolons."""
    base, quoted = folder.rstrip("/"), {"multiLine": "true", "escape": '"'}
    return input_specs(folder) | {
        "feed_a": SourceSpec("Source1", f"{base}/source1*.csv", "csv", FEED_A_SCHEMA, quoted),
        "rates": SourceSpec("Exchange_Rates", f"{base}/exchange_rates.csv", "csv", RATES_SCHEMA, quoted),
        "flags": SourceSpec("Client_Secured_Ind", f"{base}/client_secured_ind.csv", "csv", FLAGS_SCHEMA, quoted | {"sep": ";"}),
    }


def read_inputs(spark: SparkSession, folder: str, specs: dict[str, SourceSpec] | None = None) -> Inputs:
    """Read the four inputs of a delivery with their declared schemas, by default all Parquet in ``folder``."""
    specs = specs or input_specs(folder)
    return Inputs(
        feed_a=read_source(spark, specs["feed_a"]),
        feed_b=read_source(spark, specs["feed_b"]).select(*FEED_B_SCHEMA.fieldNames()),
        rates=read_source(spark, specs["rates"]),
        flags=read_source(spark, specs["flags"]),
    )


def read_flag_history(spark: SparkSession, folder: str) -> DataFrame:
    """The numbered, dated entries of clients' secured flags that a delivery folder may hold."""
    return read_source(spark, SourceSpec("Client_Secured_History", f"{folder.rstrip('/')}/client_secured_history.parquet", schema=FLAG_HISTORY_SCHEMA))


def split_broken_records(spark: SparkSession, spec: SourceSpec, dates: tuple[str, ...] = ("SnapshotDate",)) -> tuple[DataFrame, DataFrame]:
    """The rows of an unquoted CSV delivery as text, and the records that can't be trusted.

    A record is broken if its number of fields isn't that of the schema (reason ``fields``), or if one of the
    ``dates`` isn't empty and doesn't read as a date (its name). The second table has the whole text as
    ``record``, its number of ``fields`` and the ``reason``. Every record is in exactly one of the two.
    """
    names, sep = spec.schema.fieldNames(), spec.options.get("sep", ",")
    unquoted = {"quote": "", "lineSep": "\n", "columnNameOfCorruptRecord": "_record", "sep": sep}
    rows = read_source(spark, SourceSpec(spec.name, spec.path, "csv", T.StructType([*spec.schema.fields, T.StructField("_record", T.StringType())]), spec.options | unquoted))
    # Without quotes, the fields joined again are the text.
    text = F.coalesce("_record", F.concat_ws(sep, *[F.coalesce(c, F.lit("")) for c in names]))
    unreadable = F.coalesce(*[F.when((F.col(c) != "") & parse_date(c).isNull(), F.lit(c)) for c in dates])
    fields = F.size(F.split(text, re.escape(sep)))
    checked = rows.select(*names, text.alias("record"), fields.alias("fields"), F.when(fields != len(names), "fields").otherwise(unreadable).alias("reason"))
    return checked.where("reason is null").select(*names), checked.where("reason is not null").select("record", "fields", "reason")

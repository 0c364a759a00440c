"""CSV sources and sinks, and landing CSV exports as bronze Parquet tables.

CSV is read with a declared schema (never inferred), a header, UTF-8, quoted fields and
either line ending; an empty field reads back as NULL. Bronze tables are Parquet folders
registered in the catalog as ``bronze.<name>``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightmart.sources.tables import ensure_database, forget_table

# Declared bronze schemas of the CSV exports.
BRONZE_SCHEMAS = {
    "airline": "airline_id bigint, airline_code string, airline_name string, country string",
    "airport": ("airport_id bigint, airport_code string, airport_name string, city string, "
                "country string"),
    "passenger": ("passenger_id bigint, first_name string, last_name string, gender string, "
                  "dob date"),
    "flight": ("flight_id bigint, airline_id bigint, origin_airport_id bigint, "
               "destination_airport_id bigint, flight_number string, "
               "departure_date timestamp, arrival_date timestamp"),
    "booking": ("booking_id bigint, flight_id bigint, passenger_id bigint, booking_date string, "
                "ticket_price double, booking_status string"),
}

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def csv_scan(spark: SparkSession, path: str, schema: str | T.StructType,
             multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header and a declared schema.

    Quoted fields may hold commas; surrounding spaces are kept; an empty field, quoted or
    not, reads as NULL. Files are split across tasks; ``multi_line`` allows line breaks
    inside quoted fields, at the price of reading each file in one task.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("encoding", "UTF-8")
            .option("multiLine", multi_line)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampFormat", TIMESTAMP_TEXT)
            .option("mode", "FAILFAST")
            .csv(path))


def csv_sink(df: DataFrame, path: str, line_sep: str = "\n") -> None:
    """Write CSV files with a header and no index column to a new folder ``path``; NULL is
    an empty field, an empty string is quoted, dates are yyyy-MM-dd and timestamps keep
    microseconds. An existing folder is an error, never replaced."""
    (df.write.mode("errorifexists")
     .option("header", True)
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd")
     .option("timestampFormat", TIMESTAMP_TEXT)
     .option("lineSep", line_sep)
     .csv(path))


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files back with every column as text, columns in header order."""
    header = spark.read.option("header", True).csv(path).columns
    schema = ", ".join(f"`{c}` string" for c in header)
    return (spark.read.schema(schema).option("header", True)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def bronze_register(spark: SparkSession, path: str, table: str,
                    schema: T.StructType | None = None) -> DataFrame:
    """Register landed Parquet at ``path`` as the catalog table ``table`` (replacing the
    name, not the files) and return it. With a ``schema``, the folder may have no files."""
    ensure_database(spark, table.split(".")[0])
    forget_table(spark, table)
    spark.catalog.createTable(table, path=path, source="parquet", schema=schema)
    return spark.table(table)


def land_bronze(spark: SparkSession, df: DataFrame, name: str, root: str) -> DataFrame:
    """Write one table as Parquet into a new version folder under ``root/bronze/name``,
    move the catalog name ``bronze.name`` to it (replacing what the name showed, without
    deleting earlier landings) and return the registered table."""
    path = f"{root.rstrip('/')}/bronze/{name}/{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return bronze_register(spark, path, f"bronze.{name}")


def bronze_ingest(spark: SparkSession, files: dict[str, str], root: str) -> DataFrame:
    """Land each named CSV export unchanged as a bronze table; one row per table with the
    rows readable back from it."""
    out = []
    for name, path in files.items():
        landed = land_bronze(spark, csv_scan(spark, path, BRONZE_SCHEMAS[name]), name, root)
        out.append((name, landed.count()))
    return spark.createDataFrame(out, "table_name string, rows_landed bigint")


def export_csv_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header and read it back as text."""
    text_cols = [F.col(c).cast("string").alias(c) if t != "date"
                 else F.date_format(c, "yyyy-MM-dd").alias(c) for c, t in df.dtypes]
    csv_sink(df.select(*text_cols), path)
    return read_csv_as_text(spark, path)

"""File sinks: ordered CSV per run and channel, and rolling plain-text line files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilewatch.sources.results import Q1, Q2, Q3, RANKS

HEADERS = {
    Q1: ["seq_id", "print_id", "tile_id", "saturated"],
    Q2: ["seq_id", "print_id", "tile_id"] + [f"{k}_{i}" for i in range(1, RANKS + 1) for k in ("p", "dp")],
    Q3: ["seq_id", "print_id", "tile_id", "saturated", "centroids"],
}
# proper CSV: fields holding commas are quoted, quotes inside are doubled
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def line_fields(channel: str):
    """The published line split into its CSV fields (Q3 keeps its JSON whole)."""
    if channel == Q3:
        return F.split(F.col("line"), ",", 5)
    return F.split(F.col("line"), ",")


def write_ordered_csv(released: DataFrame, out_dir: str) -> None:
    """Write released rows as CSV with a header, one folder per channel and run, in ``row_no`` order.

    Rows are range-partitioned on ``(bench_id, row_no)`` and sorted inside each
    task, so the part files of a run, taken in name order, hold its rows in
    sequence order; a large run is written by many tasks at once.
    """
    for channel, header in HEADERS.items():
        rows = released.filter(F.col("channel") == channel)
        fields = line_fields(channel)
        cols = [F.get(fields, i).alias(name) for i, name in enumerate(header)]
        (rows.repartitionByRange("bench_id", "row_no").sortWithinPartitions("bench_id", "row_no")
         .select("bench_id", *cols)
         .write.mode("overwrite").partitionBy("bench_id").options(**CSV_OPTIONS)
         .csv(f"{out_dir}/{channel}"))


def read_ordered_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read written CSVs back: ``bench_id, channel, seq_id, fields`` per data row."""
    parts = []
    for channel, header in HEADERS.items():
        schema = T.StructType([T.StructField(n, T.StringType()) for n in header]
                              + [T.StructField("bench_id", T.StringType())])
        df = spark.read.options(**CSV_OPTIONS).schema(schema).csv(f"{out_dir}/{channel}")
        parts.append(df.select("bench_id", F.lit(channel).alias("channel"),
                               F.col("seq_id").cast("long").alias("seq_id"),
                               F.array(*[F.coalesce(n, F.lit("")) for n in header]).alias("fields")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_lines(lines: DataFrame, out_dir: str, max_records_per_file: int = 100_000) -> None:
    """Write ``q, line`` rows as plain text, one folder per query, files rolling by record count."""
    (lines.select("q", "line").write.mode("overwrite").partitionBy("q")
     .option("maxRecordsPerFile", max_records_per_file).text(out_dir))


def read_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("q", T.IntegerType())])
    return spark.read.schema(schema).text(out_dir).select("q", F.col("value").alias("line"))

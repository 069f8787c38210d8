"""Formats, readers and line-level validation for uploaded CSV files.

Spark's CSV reader silently repairs unclosed and stray quotes, so a line is accepted only if it
matches a pattern derived from RFC 4180 and the declared columns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurelink.functions.binding import bind_once
from exposurelink.functions.text import is_blank
from exposurelink.operators.joins import DimensionTable

SKIPPED = "skipped"
LOADED = "loaded"
REJECTED = "rejected"

# Patterns for valid field values, quoted or unquoted.
_OPTIONAL_TEXT_PATTERN = r'"(?:[^"\r\n]++|"")*+"|[^",\r\n]*+'
_REQUIRED_TEXT_PATTERN = r'"(?:[^"\r\n]++|"")++"|[^",\r\n]++'
_NUMBER_PATTERN = r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?"
_AMOUNT_PATTERN = f'"{_NUMBER_PATTERN}"|{_NUMBER_PATTERN}'
_OPTIONAL_LABEL_PATTERN = '"[01]?"|[01]?'


@dataclass(frozen=True)
class Field:
    """A CSV column definition: its header name, Spark type and validation pattern."""

    heading: str
    data_type: str
    pattern: str


@dataclass(frozen=True)
class UploadFormat:
    """The declared schema of one kind of uploaded file."""

    dataset: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """The column names of the loaded table."""
        return [field.heading.lower() for field in self.fields]

    def outcome(self, line: Column) -> Column:
        """Classify the line as skipped (blank or a header), loaded or rejected."""
        header = ",".join(field.heading for field in self.fields)
        record_pattern = ",".join(f"(?:{field.pattern})" for field in self.fields)
        return (
            F.when(is_blank(line) | (line == header), SKIPPED)
            .when(line.rlike(rf"\A{record_pattern}\z"), LOADED)
            .otherwise(REJECTED)
        )

    def record(self, line: Column) -> Column:
        """Parse a valid line into a struct of the declared types. Empty fields become null."""
        return bind_once(
            F.regexp_extract_all(
                F.concat(line, F.lit(",")), F.lit(f"({_OPTIONAL_TEXT_PATTERN}),"), 1
            ),
            lambda raw_values: F.struct(
                *(
                    _unquote(raw_values[index]).cast(field.data_type).alias(name)
                    for index, (name, field) in enumerate(
                        zip(self.columns, self.fields)
                    )
                )
            ),
        )


EXPOSURES = UploadFormat(
    "exposures",
    (
        Field("Member_Name", "string", _REQUIRED_TEXT_PATTERN),
        Field("LEI", "string", _REQUIRED_TEXT_PATTERN),
        Field("Exposure_Asset", "string", _REQUIRED_TEXT_PATTERN),
        Field("Exposure_Type", "string", _REQUIRED_TEXT_PATTERN),
        Field("Exposure_Value", "decimal(18,2)", _AMOUNT_PATTERN),
    ),
)
HEADLINES = UploadFormat(
    "headlines",
    (
        Field("Headline", "string", _OPTIONAL_TEXT_PATTERN),
        Field("Relevant", "int", _OPTIONAL_LABEL_PATTERN),
    ),
)
FORMATS = {
    upload_format.dataset: upload_format for upload_format in (EXPOSURES, HEADLINES)
}


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every line of the files in ``input_dir`` as ``file_name`` and ``line_text``."""
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return spark.read.text(input_dir).select(
        file_name.alias("file_name"), F.col("value").alias("line_text")
    )


def restore_files(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Write archived lines as CSV files in a new directory, and read them back as ``read_lines`` does.

    Each upload gets its own partition directory, so a large one is written and read in parts. The partition key is
    a hash, because the file name may be too long for a directory name. A line with an embedded line break would be
    split in two when written, so it is passed through unchanged to be rejected as a single line.
    """
    text = F.col("line_text")
    has_line_break = text.contains("\n") | text.contains("\r")
    if lines_df.filter(~has_line_break).isEmpty():
        return lines_df
    # Readers strip a byte order mark at the start of a file; prepend an empty line to preserve it.
    bom_safe_text = F.when(
        text.startswith("\N{BOM}"), F.concat(F.lit("\n"), text)
    ).otherwise(text)
    file_name_hash = F.sha2("file_name", 256).alias("upload")
    lines_df.filter(~has_line_break).select(
        file_name_hash, bom_safe_text
    ).write.partitionBy("upload").text(output_dir)
    restored_df = lines_df.sparkSession.read.schema(
        "line_text string, upload string"
    ).text(output_dir)
    file_name_lookup = DimensionTable(
        lines_df.select("file_name").distinct().select(file_name_hash, "file_name")
    )
    joined_df = file_name_lookup.join(
        restored_df, "upload", ["line_text"], "left"
    ).drop("upload")
    return joined_df.unionByName(lines_df.filter(has_line_break))


def parse_lines(lines_df: DataFrame, upload_format: UploadFormat) -> DataFrame:
    """Drop skipped lines, flag valid lines with ``is_good`` and parse those into the declared columns."""
    text = F.col("line_text")
    classified_df = lines_df.withColumn(
        "outcome", F.explode(F.array(upload_format.outcome(text)))
    )
    return (
        classified_df.filter(F.col("outcome") != SKIPPED)
        .withColumn("is_good", F.col("outcome") == LOADED)
        .withColumn("record", F.when(F.col("is_good"), upload_format.record(text)))
        .select("file_name", "line_text", "is_good", "record.*")
    )


def audit_lines(lines_df: DataFrame) -> DataFrame:
    """Count skipped, loaded and rejected lines per file and dataset. All lines of unknown datasets are rejected."""
    outcomes = (
        F.when(F.col("dataset") == dataset, upload_format.outcome(F.col("line_text")))
        for dataset, upload_format in FORMATS.items()
    )
    outcome = F.col("outcome")
    return (
        lines_df.withColumn("outcome", F.coalesce(*outcomes, F.lit(REJECTED)))
        .groupBy("file_name", "dataset")
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.count_if(outcome == name).alias(f"{name}_count")
                for name in (SKIPPED, LOADED, REJECTED)
            ),
            F.min(F.when(outcome == REJECTED, F.col("line_no"))).alias(
                "first_rejected_line"
            ),
        )
    )


def _unquote(text: Column) -> Column:
    unquoted = F.replace(
        text.substr(F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(text.isin("", '""'), None)
        .when(text.startswith('"'), unquoted)
        .otherwise(text)
    )

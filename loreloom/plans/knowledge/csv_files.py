"""Convert each CSV file to a single searchable chunk or to JSON Lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import let
from loreloom.functions.csv_text import cells, records, format_csv_record
from loreloom.functions.ids import fingerprint
from loreloom.functions.paths import has_suffix
from loreloom.functions.text import decode_dropping, render
from loreloom.jobs import job
from loreloom.operators.evaluation import with_computed
from loreloom.operators.validation import validate
from loreloom.plans.knowledge.files import FILE_KEY, read_latest_files
from loreloom.session import materialize
from loreloom.sources.datasets import TEXT
from loreloom.sources.folders import Folder, is_hidden_from_spark
from loreloom.sources.workspace import Workspace

PREVIEW_RECORDS = 2000


def preview_text(file_records: Column, max_records: int = PREVIEW_RECORDS) -> Column:
    """Format the header and the first ``max_records`` records (all if 0) as CSV text.

    Records are padded or truncated to the header's column count. Returns null for an empty file.
    """

    def format_rows(rows: Column) -> Column:
        widths = F.array_repeat(F.size(cells(rows[0])), F.size(rows))
        lines = F.zip_with(
            rows, widths, lambda record, width: format_csv_record(cells(record), width)
        )
        return F.when(F.size(rows) > 0, F.array_join(lines, ""))

    return let(
        F.slice(file_records, 1, max_records + 1) if max_records else file_records,
        format_rows,
    )


def _parse_csv_files(files: DataFrame) -> DataFrame:
    parsed = with_computed(
        files.where(has_suffix("path", ".csv")),
        file_records=records(decode_dropping("content")),
    )
    return parsed.where(F.size("file_records") > 0)


@job
def csv_preview_chunk(
    spark: SparkSession, data_dir: str, *, max_records: int = PREVIEW_RECORDS
) -> DataFrame:
    """Build one chunk per CSV file from its header and first records, so the table is retrieved as a unit."""
    record_count = F.size("file_records") - 1
    return _parse_csv_files(read_latest_files(spark, data_dir)).select(
        *FILE_KEY,
        record_count.cast("long").alias("records"),
        F.least(record_count, F.lit(max_records or None)).alias("kept"),
        preview_text(F.col("file_records"), max_records).alias("text"),
    )


def explode_csv_records(files: DataFrame) -> DataFrame:
    """Return one row per CSV record, with its ``row_no`` and a ``record`` map of its non-empty cells.

    Each file has its own header. Extra cells are dropped, and if column names are duplicated, the first is used.
    """
    deduplicated_header = let(
        cells(F.col("file_records")[0]),
        lambda names: F.transform(
            names, lambda name, i: F.when(F.array_position(names, name) == i + 1, name)
        ),
    )
    rows = with_computed(_parse_csv_files(files), header=deduplicated_header).select(
        *FILE_KEY, "header", F.posexplode("file_records").alias("row_no", "line")
    )
    entries = F.zip_with(
        "header",
        cells("line"),
        lambda name, cell: F.struct(name.alias("k"), cell.alias("v")),
    )
    record = F.map_from_entries(
        F.filter(entries, lambda entry: entry["k"].isNotNull() & (entry["v"] != ""))
    )
    return rows.where(F.col("row_no") > 0).select(
        *FILE_KEY, F.col("row_no").cast("long"), record.alias("record")
    )


def convert_to_jsonl(files: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Publish each CSV file as a JSON Lines file of flat objects, then read the lines back into ``value``.

    Line n contains record n. The ``NAME_sources`` dataset maps each output ``file`` to its source folder and path.
    """
    file_name = render("{digest}.json", digest=fingerprint(*FILE_KEY)).alias("file")
    lines = materialize(
        explode_csv_records(files).withColumn("record", F.to_json("record"))
    )
    version = workspace.publish_files(
        name, lines, file_name, render("{record}\n"), order="row_no"
    )
    sources = workspace.publish(
        f"{name}_sources",
        lines.where(F.col("row_no") == 1).select(*FILE_KEY, file_name),
    )
    published = workspace.spark.read.text(version.path, wholetext=True).withColumn(
        "file", F.col("_metadata.file_name")
    )
    exploded_lines = F.posexplode(F.split("value", "\n")).alias("at", "value")
    numbered_lines = (
        published.join(sources, "file")
        .select(*FILE_KEY, exploded_lines)
        .where(F.col("value") != "")
    )
    return numbered_lines.select(
        *FILE_KEY, (F.col("at") + 1).cast("long").alias("row_no"), "value"
    )


@job
def csv_to_json_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    job_name: str = "csv_to_json",
) -> DataFrame:
    """Convert the CSV files in the knowledge folders to JSON Lines and return one row per field written."""
    json_lines = convert_to_jsonl(
        read_latest_files(spark, data_dir), Workspace(spark, output_dir), job_name
    )
    fields = F.explode(F.from_json("value", "map<string, string>")).alias(
        "field", "value"
    )
    return json_lines.select(*FILE_KEY, "row_no", fields)


def _read_csv_as_json(spark: SparkSession, input_path: str) -> DataFrame:
    """Read the files visible to Spark's native CSV reader, returning each record as a JSON object in ``value``."""
    df = spark.read.csv(
        str(input_path),
        header=True,
        escape='"',
        enforceSchema=False,
        recursiveFileLookup=True,
    )
    return df.select(F.to_json(F.struct("*")).alias("value"))


@job
def convert_csv(
    spark: SparkSession,
    job_name: str,
    input_path: str,
    output_path: str,
    *,
    shared_header: bool = False,
) -> DataFrame:
    """Convert the CSV files at a path to JSON Lines with string values, overwriting the job's previous output.

    By default, each file has its own header and is read whole by one task; files that cannot be read this way are
    quarantined. If all files have the same header and no cell contains a line break, ``shared_header`` lets Spark's
    native reader split files of any size. CSV files it treats as hidden, such as ``_old.csv``, are still read whole.
    """
    workspace = Workspace(spark, output_path)
    folder = Folder(spark, input_path)

    def read_whole_files(files: DataFrame) -> DataFrame:
        validated = validate(
            folder.read(files, reader=None), {"unreadable": F.col("content").isNull()}
        )
        return workspace.quarantine(job_name, validated, *FILE_KEY)

    if not shared_header:
        return convert_to_jsonl(
            read_whole_files(folder.list(".csv")), workspace, job_name
        )
    all_files = folder.list()
    is_hidden = is_hidden_from_spark("path")
    hidden_files = read_whole_files(
        all_files.where(is_hidden & has_suffix("path", ".csv"))
    )
    json_lines = explode_csv_records(hidden_files).select(
        F.to_json("record").alias("value")
    )
    if not all_files.where(~is_hidden & (F.col("size_bytes") > 0)).isEmpty():
        json_lines = json_lines.union(_read_csv_as_json(spark, input_path))
    return workspace.publish(job_name, json_lines, TEXT)

"""Write fetched pages to WARC archives with payload deduplication, and read archives back."""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loreloom.functions.core import alias_columns
from loreloom.llm.warc_records import (
    REVISIT_PROFILE,
    Record,
    compressed_record,
    http_head,
    payload_digest,
    read_records,
)
from loreloom.operators.evaluation import hide_size_estimate
from loreloom.operators.joins import broadcast_if_small, lookup
from loreloom.sources.task_files import open_file_system, task_uri

_RECORD_SCHEMA = (
    "archive string, offset long, length long, record_type string, record_id string, refers_to_record string, "
    "page_id long, url string, captured_at string, payload_digest string, payload_bytes long, payload binary"
)
_BATCH_ROWS, _BATCH_BYTES = 4096, 8 << 20
_MAX_BROADCAST_ORIGINALS = 50_000
_ESCAPES = {byte: f"%{byte:02X}" for byte in (*range(0x21), 0x7F)}


def _record_id(capture: dict, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, [*capture.values(), digest])))}>"


def _page_record(page: dict, level: int) -> bytes:
    capture = page["capture"]
    original = page["original"]
    payload = page["payload"]
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": capture["url"].translate(_ESCAPES),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original in (None, capture):
        return compressed_record(fields, http_head(payload) + payload, level)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": original["url"].translate(_ESCAPES),
        "WARC-Refers-To-Date": original["date"],
    }
    return compressed_record(fields, http_head(payload), level)


def _warcinfo_record(archive_id: uuid.UUID, date: str, level: int) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<urn:uuid:{archive_id}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return compressed_record(
        fields, b"software: loreloom\r\nformat: WARC File Format 1.1\r\n", level
    )


def _write_partition(
    folder_uri: str, max_bytes: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to archives and yield a manifest row for each.

    Every task attempt uses new file names, so a retry cannot corrupt an archive that is already in the manifest.
    """
    file_system, folder = open_file_system(folder_uri)
    file_system.create_dir(folder)
    pages = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for first_page in pages:
        archive_id, n_pages = uuid.uuid4(), 0
        path = f"{folder}/{archive_id}.warc.gz"
        with file_system.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as stream:
            n_bytes = stream.write(
                _warcinfo_record(archive_id, first_page["capture"]["date"], level)
            )
            for page in chain([first_page], pages):
                n_bytes, n_pages = (
                    n_bytes + stream.write(_page_record(page, level)),
                    n_pages + 1,
                )
                if n_bytes >= max_bytes:
                    break
        yield pa.record_batch(
            {
                "archive": [f"{folder_uri}/{archive_id}.warc.gz"],
                "n_pages": [n_pages],
                "n_bytes": [n_bytes],
            }
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    max_archive_bytes: int = 256 << 20,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder`` on shared storage.

    Returns the manifest (``archive``, ``n_pages``, ``n_bytes``), which is also written to ``folder/manifest``. Only
    files listed in the manifest are valid output. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page
    with the lowest id becomes a response record and the others become revisit records that refer to it.
    ``captured_at`` is a timezone-naive UTC timestamp; a missing value is written as the epoch.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Spaces and control characters in URLs are
    percent-encoded. Null ids sort last. Duplicate rows produce identical records. Other columns are ignored.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    date = F.concat(
        F.translate(F.lit(captured_at).cast("string"), " ", "T"), F.lit("Z")
    )
    capture_cols = alias_columns(
        lacks_id=F.col("page_id").isNull(),
        page_id=F.col("page_id"),
        url=F.coalesce("url", F.lit("about:blank")),
        date=F.coalesce(date, F.lit("1970-01-01T00:00:00Z")),
    )
    captures = pages.select(
        *alias_columns(
            capture=F.struct(*capture_cols), payload=payload, digest=F.sha1(payload)
        )
    )
    by_digest = captures.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = (
        by_digest.agg(*alias_columns(original=F.min("capture"), copies=F.count("*")))
        .where("copies > 1")
        .drop("copies")
    )
    records = lookup(
        captures,
        broadcast_if_small(originals, _MAX_BROADCAST_ORIGINALS),
        ["digest"],
        "left",
    ).drop("digest")
    write = partial(
        _write_partition,
        task_uri(spark, f"{folder}/archives"),
        max_archive_bytes,
        compression_level,
    )
    records.mapInArrow(
        write, "archive string, n_pages long, n_bytes long"
    ).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _record_to_row(archive: str, record: Record, with_payloads: bool) -> dict:
    fields = record.fields
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    payload = record.payload if fields["warc-type"] == "response" else None
    if payload is not None:
        expected_digest = digest
        digest = payload_digest(payload)
        if algorithm == "sha1" and expected_digest.upper() != digest:
            raise ValueError(
                f"the payload at offset {record.offset} of {archive} does not match its digest"
            )
    return {
        "archive": archive,
        "offset": record.offset,
        "length": record.length,
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "payload_digest": digest,
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload if with_payloads else None,
    }


def read_archives(manifest: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read response and revisit records from the ``archive`` URIs in ``manifest``, with roughly one file per task.

    Each row has the record's location, its header fields and, for a response, its payload. Payloads are verified
    against their digests, and a corrupt archive fails the read. Null and duplicate URIs are ignored.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            file_system, path = open_file_system(archive)
            with file_system.open_input_stream(
                path, compression=None, buffer_size=1 << 20
            ) as stream:
                for record in read_records(stream):
                    if record.fields.get("warc-type") in ("response", "revisit"):
                        rows.append(_record_to_row(archive, record, with_payloads))
                        batch_bytes += len(record.block)
                    if len(rows) >= _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    archives = manifest.select("archive").dropna().distinct()
    records = hide_size_estimate(
        archives.repartition(max(archives.count(), 1)).mapInArrow(
            read_partition, _RECORD_SCHEMA
        )
    )
    records = records.withColumn(
        "captured_at", F.col("captured_at").try_cast("timestamp_ntz")
    )
    return records if with_payloads else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response to add the response's page id (as ``refers_to``) and ``payload_bytes``."""
    responses = records.where(F.col("record_type") == "response").groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    targets = responses.agg(
        *alias_columns(refers_to=F.min("page_id"), payload_bytes=F.min("payload_bytes"))
    )
    has_reference = F.col("refers_to_record").isNotNull()
    revisits = lookup(
        records.where(has_reference).drop("payload_bytes"),
        targets,
        ["refers_to_record"],
        "left",
    )
    return records.where(~has_reference).unionByName(revisits, allowMissingColumns=True)

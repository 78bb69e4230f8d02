"""WARC archives of web pages and an ordered index of their captures.

Spark writes the archives as text files whose line separator is the end of a WARC
record, so they can lie in any store that Spark writes to.  A payload is kept once,
in the response record with the smallest page id; later copies are revisit records.

The index is merged from runs.  Each task that reads archives gives a run of
captures; every range of URL keys gets the sorted piece of each run that falls into
it and merges the pieces through a loser tree.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.llm.tables import materialize, read_table
from edrates.llm.url_rules import host_of
from edrates.session import new_output_dir

CAPTURED = "2024-01-01T00:00:00Z"
#: Bytes from which a repeated payload is replaced by a revisit record.
MIN_REVISIT_BYTES = 0
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of a string or binary column in upper-case base 32."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """Host with its labels reversed, then the rest of the URL, so that a site's captures sort together."""
    host = F.array_join(F.reverse(F.split(host_of(url), r"\.")), ",")
    return F.coalesce(F.concat(host, F.lit(")"), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)), F.lit(""))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html, captured) to a new folder.

    A null page is an empty payload.  A row without an id is a revisit if another
    row with an id has its payload.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "captured", payload.alias("payload"), base32_sha1(payload).alias("digest"),
                        F.octet_length(payload).alias("bytes"))
    copies = materialize(rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
                         .agg(F.count(F.lit(1)).alias("n"), F.min("page_id").alias("response_id"))
                         .where("n > 1 and response_id is not null").drop("n"), "repeated-payloads")
    rows = rows.join(copies, "digest", "left")
    again = F.col("response_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response_id"))

    def field(name: str, value: Column | str) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n")), F.lit(""))

    def record_id(page: Column) -> Column:
        return F.concat(F.lit("<urn:x-page:"), page.cast("string"), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(_END))
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", record_id(F.col("page_id"))),
        field("WARC-Date", F.col("captured")), field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " ")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(again, field("WARC-Refers-To", record_id(F.col("response_id")))).otherwise(""),
        F.when(again, F.lit(f"WARC-Profile: {_PROFILE}\r\n")).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(_END), block)
    rows.select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip").text(path)


def _records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in a stream of archive bytes."""
    data = bytearray()
    need = 0
    for piece in pieces:
        data += piece
        while len(data) >= max(need, 1):
            begin = len(data) - len(data.lstrip(b"\r\n"))
            head = data.find(b"\r\n\r\n", begin)
            if head < 0:
                need = len(data) + 1
                break
            fields = dict(line.split(": ", 1) for line in data[begin:head].decode().split("\r\n")[1:])
            end = head + 4 + int(fields["Content-Length"])
            if len(data) < end:
                need = end
                break
            yield fields, bytes(data[head + 4:end])
            del data[:end]
            need = 0


_CAPTURE = "page_id long, url string, captured string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The captures in a folder of archives.  A payload that does not match its digest is an error."""

    def page(fields: dict[str, str], name: str) -> int | None:
        return int(re.search(r"-?\d+", fields[name])[0]) if name in fields else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = _END.encode()
        rows = []
        schema = pa.schema([(n, pa.int64() if k == "long" else pa.string())
                            for n, k in (c.split() for c in _CAPTURE.split(", "))])

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

        for fields, block in _records(v.as_py() + end for batch in batches for v in batch.column(0)):
            http, _, payload = block.partition(end)
            size = int(http.rsplit(b" ", 1)[1])
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"damaged payload in record {fields.get('WARC-Record-ID')}")
            rows.append((page(fields, "WARC-Record-ID"), fields.get("WARC-Target-URI"), fields.get("WARC-Date"), size,
                         digest, fields["WARC-Type"], page(fields, "WARC-Refers-To")))
            if len(rows) >= 5000:
                yield packed()
                rows.clear()
        yield packed()

    parts = spark.read.option("lineSep", _END).text(path)
    return parts.select(F.col("value").cast("binary")).mapInArrow(parse, _CAPTURE)


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs through a loser tree: one comparison per level for each item."""
    done = (1,)
    size = len(runs)

    def following(run: int) -> tuple:
        item = next(runs[run], None)
        return done if item is None else (0, item)

    heads = [following(k) for k in range(size)]
    losers = [-1] * size  # inner nodes 1..size-1; leaf k hangs at size + k
    winner = [0] * (2 * size)
    for node in range(2 * size - 1, 0, -1):
        if node >= size:
            winner[node] = node - size
        else:
            a, b = winner[2 * node], winner[2 * node + 1]
            winner[node], losers[node] = (b, a) if heads[b] < heads[a] else (a, b)
    best = winner[1] if size else 0
    while size and heads[best] != done:
        yield heads[best][1]
        heads[best] = following(best)
        node = (size + best) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                best, losers[node] = losers[node], best
            node //= 2


def capture_histories(captures: DataFrame) -> DataFrame:
    """``captures`` with ``url_key``, in one order over all partitions: URL key, time, page id."""
    order = ["url_key", "captured", "page_id"]
    runs = materialize(captures.withColumns({"url_key": url_key(F.col("url")), "run": F.spark_partition_id()}), "capture-runs")
    ranged = runs.repartitionByRange(*order).sortWithinPartitions("run", *order)
    columns = [c for c in ranged.columns if c != "run"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        keys = [table.column(c).to_pylist() for c in order]
        run = table.column("run").to_pylist()
        cuts = [0, *(i for i in range(1, len(run)) if run[i] != run[i - 1]), len(run)]

        def items(start: int, stop: int) -> Iterator[tuple]:
            for i in range(start, stop):
                yield (*((k[i] is not None, k[i] if k[i] is not None else 0) for k in keys), i)

        merged = [item[-1] for item in merge_runs([items(a, b) for a, b in zip(cuts, cuts[1:])])]
        yield from table.select(columns).take(pa.array(merged)).to_batches()

    return ranged.mapInArrow(merge, ranged.drop("run").schema)


def page_archives_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back and list the captures in index order."""
    path = new_output_dir(spark, "archives")
    write_archives(read_table(spark, root, "pages").withColumn("captured", F.lit(CAPTURED)), path)
    found = capture_histories(read_archives(spark, path))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")

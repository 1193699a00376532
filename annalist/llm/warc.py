"""Web archives: writing, normalising and reading WARC files.

Archives often arrive as one gzip stream per file, in which no record can be reached without
inflating all before it.  The normaliser inflates such a file once, writes every record as a
gzip member of its own and lists the members in an index file beside the archive.  While
it rewrites, it turns repeated payloads into revisit records.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalist.llm.common import stored
from annalist.session import run_folder, workspace

GZIP = 31
CHUNK = 1 << 20
IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def arrow_uri(uri: str) -> str:
    """The URI under which Arrow knows a store that Hadoop's clients have their own names for."""
    return re.sub("^s3[an]://", "s3://", uri)


def open_file(uri: str, mode: str):
    """A binary file of any store Arrow knows, by its URI or local path."""
    from pyarrow import fs

    uri = arrow_uri(uri)
    if uri.startswith("file:") or ":" not in uri:
        store, path = fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    else:
        store, path = fs.FileSystem.from_uri(uri)
    if mode == "w":
        store.create_dir(path.rpartition("/")[0], recursive=True)
        return store.open_output_stream(path, compression=None)
    return store.open_input_file(path)


def format_record(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record; line breaks in header values become spaces."""
    lines = [f"{k}: {re.sub(r'[\r\n]+', ' ', v)}\r\n" for k, v in headers.items()]
    return (f"WARC/1.0\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode("utf-8", "replace")
            + block + b"\r\n\r\n")


def parse_headers(data: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    fields = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields if name}


def read_stream(read: Callable[[int], bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an inflated archive, one at a time."""
    data = bytearray()

    def more() -> bool:
        part = read(CHUNK)
        data.extend(part)
        return bool(part)

    while True:
        while (end := data.find(b"\r\n\r\n")) < 0:
            if not more():
                if data.strip():
                    raise ValueError("the archive ends inside a record's header")
                return
        headers = parse_headers(bytes(data[:end]))
        start, size = end + 4, int(headers["content-length"])
        while len(data) < start + size + 4:
            if not more():
                raise ValueError("the archive ends inside a record")
        yield headers, bytes(data[start:start + size])
        del data[:start + size + 4]


def inflated(file) -> Callable[[int], bytes]:
    """A reader that inflates a file of one or more gzip members as it goes."""
    state = {"gzip": zlib.decompressobj(GZIP), "rest": b""}

    def read(size: int) -> bytes:
        while True:
            data = state["rest"] or file.read(size)
            if not data:
                return b""
            if state["gzip"].eof:
                state["gzip"] = zlib.decompressobj(GZIP)
            out = state["gzip"].decompress(data, size)
            state["rest"] = state["gzip"].unconsumed_tail or state["gzip"].unused_data
            if out:
                return out

    return read


def normalise(source, target, index, change: Callable[[int, dict, bytes], tuple[dict, bytes]], level: int = 6) -> None:
    """Rewrite an archive with one gzip member per record, and its index.

    ``change(n, headers, block)`` gives the headers and block to write for record ``n``.
    An index line holds offset, length, type and id of a record, separated by spaces.
    """
    offset = 0
    for n, (headers, block) in enumerate(read_stream(inflated(source))):
        headers, block = change(n, headers, block)
        packer = zlib.compressobj(level, zlib.DEFLATED, GZIP)
        member = packer.compress(format_record(headers, block)) + packer.flush()
        target.write(member)
        index.write(f"{offset} {len(member)} {headers['WARC-Type']} {headers['WARC-Record-ID']}\n".encode())
        offset += len(member)


def write_archives(records: DataFrame, folder: str, *, archive_bytes: int = 256 << 20, level: int = 6) -> DataFrame:
    """Write ``records`` (``key, url, payload``) as monolithic gzip WARC files below ``folder``.

    Returns ``archive, n, record_id, key, digest, size`` per record.  A NULL payload is an
    empty one.  Each attempt of a task writes files of its own name, and only those of
    the attempt that succeeds are listed.
    """
    def write(batches):
        file = packer = None
        written = n = 0
        for batch in batches:
            out = []
            for key, url, payload in zip(batch["key"].astype("Int64"), batch["url"], batch["payload"]):
                if file is None:
                    name = uuid.uuid4().hex
                    archive = f"{folder}/{name}.warc.gz"
                    file, packer, written, n = open_file(archive, "w"), zlib.compressobj(level, zlib.DEFLATED, GZIP), 0, 0
                body = payload.encode("utf-8", "replace")
                digest = hashlib.sha1(body).hexdigest()
                record_id = f"<urn:record:{'' if pd.isna(key) else key}:{name}-{n}>"
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n"
                data = format_record({
                    "WARC-Type": "response", "WARC-Record-ID": record_id, "WARC-Target-URI": url,
                    "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response",
                }, http.encode() + body)
                file.write(packer.compress(data))
                out.append((archive, n, record_id, key, digest, len(body)))
                written, n = written + len(data), n + 1
                if written >= archive_bytes:
                    file.write(packer.flush())
                    file.close()
                    file = None
            yield pd.DataFrame(out, columns=["archive", "n", "record_id", "key", "digest", "size"]).astype({"key": "Int64"})
        if file is not None:
            file.write(packer.flush())
            file.close()

    rows = records.select(F.col("key").cast("long").alias("key"), F.coalesce("url", F.lit("")).alias("url"),
                          F.coalesce("payload", F.lit("")).alias("payload"))
    return stored(rows.mapInPandas(
        write, "archive string, n long, record_id string, key long, digest string, size long"), "archive-records")


def find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """``archive, n, refers_to`` per record: the id of the record with the same payload that stays.

    Of equal payloads of at least ``min_bytes`` the record with the largest key stays, of
    equal keys the last one; it and all smaller payloads refer to nothing.
    """
    large = records.filter(F.col("size") >= min_bytes)
    stays = (large.groupBy("digest", "size")
             .agg(F.count(F.lit(1)).alias("copies"), F.max(F.struct("key", "record_id"))["record_id"].alias("stays"))
             .filter("copies > 1"))
    revisits = (large.join(stays, ["digest", "size"]).filter("record_id != stays")
                .select("archive", "n", F.col("stays").alias("refers_to")))
    archives = records.select("archive").distinct().select(
        "archive", F.lit(-1).cast("long").alias("n"), F.lit(None).cast("string").alias("refers_to"))
    return revisits.unionByName(archives)


def normalise_archives(revisits: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Normalise every archive named in ``revisits`` (see :func:`find_revisits`) into ``folder``.

    Returns ``archive`` per file written; its index is the file of that name with ``.idx``.
    """
    names = {"warc-record-id": "WARC-Record-ID", "warc-target-uri": "WARC-Target-URI",
             "warc-payload-digest": "WARC-Payload-Digest", "content-type": "Content-Type"}

    def rewrite(part: pd.DataFrame) -> pd.DataFrame:
        refers = dict(zip(part["n"], part["refers_to"]))

        def change(n: int, headers: dict, block: bytes) -> tuple[dict, bytes]:
            kept = {"WARC-Type": headers["warc-type"]} | {names[k]: v for k, v in headers.items() if k in names}
            if n not in refers:
                return kept, block
            # A revisit keeps the HTTP header, which states the payload's length, without the payload.
            return (kept | {"WARC-Type": "revisit", "WARC-Refers-To": refers[n], "WARC-Profile": IDENTICAL},
                    block[:block.index(b"\r\n\r\n") + 4])

        archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        with (open_file(part["archive"].iloc[0], "r") as source, open_file(archive, "w") as target,
              open_file(archive + ".idx", "w") as index):
            normalise(source, target, index, change, level)
        return pd.DataFrame({"archive": [archive]})

    return stored(_spread(revisits).groupBy("archive").applyInPandas(rewrite, "archive string"), "archives")


def _spread(rows: DataFrame) -> DataFrame:
    """``rows`` in as many partitions as they name archives.

    The rows are tiny beside the files they stand for, so their size mustn't decide
    how many tasks share the work.
    """
    return rows.repartition(max(rows.select("archive").distinct().count(), 1), "archive")


def _key(record_id: str | None) -> int | None:
    key = record_id.split(":")[2] if record_id else ""
    return int(key) if key else None


def read_archives(archives: DataFrame, *, payloads: bool = False) -> DataFrame:
    """Every record of normalised ``archives``, reached through their index files.

    ``key, url, record_type, payload_digest, payload_bytes, refers_to, archive, offset``, and
    the bytes as ``payload`` if asked for.  A response's digest is computed from its payload
    and must agree with its header.
    """
    def read(batches):
        for archive in (a for batch in batches for a in batch["archive"]):
            with open_file(archive + ".idx", "r") as file:
                entries = [line.split(" ", 3) for line in file.read().decode().splitlines()]
            out = []
            with open_file(archive, "r") as file:
                for offset, length, kind, record_id in entries:
                    file.seek(int(offset))
                    data = zlib.decompress(file.read(int(length)), GZIP)
                    (headers, block), = read_stream(_once(data))
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{record_id} in {archive} doesn't match its digest")
                    out.append((_key(record_id), headers.get("warc-target-uri"), kind, digest,
                                int(parse_headers(http)["content-length"]), _key(headers.get("warc-refers-to")),
                                archive, int(offset), payload if payloads else None))
                    if len(out) == 1000:
                        yield _frame(out, payloads)
                        out = []
            yield _frame(out, payloads)

    schema = ("key long, url string, record_type string, payload_digest string, payload_bytes long, "
              "refers_to long, archive string, offset long" + ", payload binary" * payloads)
    return _spread(archives.select("archive")).mapInPandas(read, schema)


def _once(data: bytes) -> Callable[[int], bytes]:
    parts = iter([data])
    return lambda size: next(parts, b"")


def _frame(rows: list[tuple], payloads: bool) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["key", "url", "record_type", "payload_digest", "payload_bytes",
                                        "refers_to", "archive", "offset", "payload"])
    return (frame if payloads else frame.drop(columns="payload")).astype({"key": "Int64", "refers_to": "Int64"})


def archive_pages(records: DataFrame, *, min_bytes: int = 1000) -> DataFrame:
    """Archive ``records`` (``key, url, payload``), normalise the archives and read them back.

    One row per record, as :func:`read_archives` gives them.  Payloads of at least
    ``min_bytes`` are stored once, under the largest key.  NULL payloads are empty; records
    without a key come first when keys are compared; an empty table makes no archive.
    """
    folder = run_folder(workspace(records.sparkSession, "corpus", "warc"))
    written = write_archives(records, f"{folder}/monolithic")
    archives = normalise_archives(find_revisits(written, min_bytes), f"{folder}/normalised")
    return read_archives(archives)

"""Judge urls by host and path rules kept as a sorted array of 64-bit digests.

An index file holds the sorted XXH64 keys of its rules, then the rules
themselves; very many rules take several files. Tasks map them into memory, so all workers of a machine share their
pages and none holds the rules as objects. Each url yields the few keys that
could fit it (its host and the domains above it, with each length of path that
some rule has); one vectorised binary search finds them, and the stored string
confirms each find, so digests that collide do no harm.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pasarlytics.llm.common import read
from pasarlytics.session import run_dir

ALLOW, BLOCK = "allow", "block"
#: Verdict, then host and path; a rule also covers the host's subdomains.
DOMAIN_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
PART_BYTES = 1 << 30
JUDGED = "page_id long, url string, host string, path string, rule string, verdict string"


def digests(keys: Sequence[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, keys), np.uint64, len(keys))


def index_bytes(rules: Sequence[tuple[str, str, str]]) -> bytes:
    """The index file of ``(verdict, host, path)`` rules; of equal rules the first counts.

    Layout: an 8-byte header length, a JSON header, then digests (uint64, sorted),
    string ends (int64), verdicts (uint8, 1 for block) and the strings.
    """
    first = {}
    for verdict, host, path in rules:
        first.setdefault((host + path).encode(), (verdict, len(path.encode())))
    keys = list(first)
    found = digests(keys)
    order = np.argsort(found, kind="stable")
    keys = [keys[i] for i in order]
    lengths = sorted({first[key][1] for key in keys})
    header = json.dumps({"rules": len(keys), "path_lengths": lengths}).encode()
    header += b" " * (-len(header) % 8)
    return b"".join([
        len(header).to_bytes(8, "little"), header, found[order].astype("<u8").tobytes(),
        np.cumsum([len(key) for key in keys]).astype("<i8").tobytes(),
        bytes(first[key][0] == BLOCK for key in keys), *keys])


class RuleIndex:
    """Looks up urls in a mapped index file."""

    def __init__(self, path: str):
        size = int(np.fromfile(path, "<u8", 1)[0])
        with open(path, "rb") as file:
            file.seek(8)
            header = json.loads(file.read(size))
        n, at = header["rules"], 8 + size
        self.path_lengths = header["path_lengths"]
        self.empty = n == 0
        if not self.empty:
            self.keys = np.memmap(path, "<u8", "r", at, n)
            self.ends = np.memmap(path, "<i8", "r", at + 8 * n, n)
            self.blocks = np.memmap(path, np.uint8, "r", at + 16 * n, n)
            self.strings = np.memmap(path, np.uint8, "r", at + 17 * n)

    def judge(self, places: list[tuple[str, str]]) -> list[tuple[str | None, str]]:
        """For each host and path: the longest rule that fits (or none) and the verdict."""
        wanted: dict[bytes, int] = {}
        fitting = [[wanted.setdefault(key, len(wanted)) for key in self._candidates(host, path)]
                   for host, path in places]
        keys = list(wanted)
        verdicts = self._find(keys)
        out = []
        for candidates in fitting:
            hits = [keys[i] for i in candidates if verdicts[i] is not None]
            best = max(hits, key=len, default=None)
            out.append((None, ALLOW) if best is None else (best.decode(), verdicts[wanted[best]]))
        return out

    def _candidates(self, host: str, path: str) -> Iterator[bytes]:
        """Rules that would fit, as strings: every parent domain with every known path length."""
        whole = path.encode("utf-8", "surrogatepass")
        starts = [whole[:n] for n in self.path_lengths if n <= len(whole)]
        domain = host.encode("utf-8", "surrogatepass")
        while domain:
            yield from (domain + start for start in starts)
            domain = domain.partition(b".")[2]

    def _find(self, keys: list[bytes]) -> list[str | None]:
        out: list[str | None] = [None] * len(keys)
        if self.empty or not keys:
            return out
        wanted = digests(keys)
        first, last = (np.searchsorted(self.keys, wanted, side) for side in ("left", "right"))
        for i in np.flatnonzero(first < last):
            for at in range(first[i], last[i]):
                begin = int(self.ends[at - 1]) if at else 0
                if self.strings[begin:int(self.ends[at])].tobytes() == keys[i]:
                    out[i] = BLOCK if self.blocks[at] else ALLOW
        return out


def rule_parts(rules: Sequence[tuple[str, str, str]], part_bytes: int) -> Iterator[list[tuple[str, str, str]]]:
    """The rules in order, in parts whose index files have about ``part_bytes`` at most; one part at least."""
    part, size = [], 0
    for rule in rules:
        weight = 17 + len((rule[1] + rule[2]).encode())
        if part and size + weight > part_bytes:
            yield part
            part, size = [], 0
        part.append(rule)
        size += weight
    yield part


def longest_rule(found: Iterable[tuple[str | None, str]]) -> tuple[str | None, str]:
    """The longest of the rules that several indexes found; ties to the longer host, then to the first."""
    return max(found, key=lambda one: (len((one[0] or "").encode()), len((one[0] or "").partition("/")[0].encode())))


def ship_index(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> str:
    """Put the index of ``rules`` in the shared work folder and hand it to every executor."""
    content = index_bytes(rules)
    folder, name = run_dir(spark, "url-rules"), f"url-rules-{uuid.uuid4().hex[:12]}.idx"
    files, local = fs.FileSystem.from_uri(folder)
    files.create_dir(local, recursive=True)
    with files.open_output_stream(f"{local}/{name}") as out:
        out.write(content)
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = DOMAIN_RULES,
               part_bytes: int = PART_BYTES) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` of each row.

    The host lies behind the first ``://``, up to the next ``/``, ``?`` or ``#``,
    with A-Z lower-cased; the path follows, up to ``?`` or ``#``. Both are empty
    for a null url or one without ``://``. The longest rule that fits decides;
    without one, ``rule`` is null and the url is allowed. Repeated rows are each
    judged; an empty table gives no rows.
    """
    names = [ship_index(pages.sparkSession, part) for part in rule_parts(rules, part_bytes)]
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)\z", 1)
    places = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url"),
        F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                    "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path")).na.fill("", ["host", "path"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [RuleIndex(os.path.join(SparkFiles.getRootDirectory(), name)) for name in names]
        for batch in batches:
            places = list(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()))
            found = [longest_rule(each) for each in zip(*(index.judge(places) for index in indexes))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([rule for rule, _ in found], pa.string()),
                 pa.array([verdict for _, verdict in found], pa.string())], names=[*batch.schema.names, "rule", "verdict"])

    return places.mapInArrow(judge, JUDGED)


def run_judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's url."""
    return judge_urls(read(spark, tables_dir, "pages")).drop("url")

"""Secret scan that weighs every candidate by how many owners publish it.

Patterns find candidates in each text. The corpus then tells examples from live credentials: a
value that several owners hold, or that stands in very many repositories, was copied from a manual or a template,
while a value that one owner has in few places looks live. Loose candidates, which no pattern vouches for, are reported only if they
look live.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.rows import map_rows, text_of
from seriesmart.session import materialize

#: In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "loose")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Long runs that mix upper case, lower case and digits, as generated keys do.
LOOSE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
MIXED = re.compile(r"(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9].*[0-9])", re.DOTALL)
MIN_ASSIGNED = 6


def candidates(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of every candidate, by start and then kind."""
    found = [("assign", *m.span(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    # Both lists are read once: spans that start before a loose one ends overlap it if any of them ends behind its start.
    taken, at, reach = sorted((start, end) for _, start, end, _ in found), 0, 0
    for m in LOOSE.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            reach, at = max(reach, taken[at][1]), at + 1
        if reach <= m.start() and MIXED.match(m[0]):
            found.append(("loose", *m.span(), m[0]))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
    repository_col: str | None = None, example_owners: int = 3, example_repositories: int = 100,
) -> DataFrame:
    """Find the secrets in every text, marked as live-looking or as widely copied examples.

    Returns one row per input row: the id column and ``findings``, an array of structs (kind,
    start, end, owners, repositories, live) by start and then kind, with offsets in characters. A
    value is an example once ``example_owners`` distinct owners hold it, or once it stands in
    ``example_repositories`` distinct repositories, as in a template that one owner copies everywhere; loose
    candidates are then left out, all others stay with ``live`` false. ``repository_col`` defaults to the id column.
    Null owners count as one owner. Null and empty texts have no findings; repeated rows are kept
    and do not add owners.
    """

    def run(columns):
        found = [candidates(text) for text in columns[-1]]
        return [*columns[:-1], [
            [{"kind": k, "start": s, "end": e, "value": hashlib.blake2b(v.encode(), digest_size=16).hexdigest()}
             for k, s, e, v in spans] for spans in found
        ]]

    kind = docs.schema[id_col].dataType.simpleString()
    scanned = map_rows(
        docs.select(
            F.col(id_col).alias("id"), F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
            F.col(repository_col or id_col).cast("string").alias("repository"), text_of(text_col).alias("text"),
        ), run,
        f"id {kind}, owner string, repository string, "
        "spans array<struct<kind:string,start:bigint,end:bigint,value:string>>",
    )
    # Row numbers are fixed once written, so they can rejoin each row with its findings.
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()))
    spans = scanned.select("row", "owner", "repository", F.explode("spans").alias("span")).select("*", "span.value")
    owners = spans.select("value", "owner").distinct().groupBy("value").agg(F.count("*").alias("owners"))
    places = spans.select("value", "repository").distinct().groupBy("value").agg(F.count("*").alias("repositories"))
    # Stored first, so that the join can split a value that a large share of the rows holds.
    spread = materialize(owners.join(places, "value"))
    live = (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)
    judged = (
        spans.join(spread, "value")
        .filter(live | (F.col("span.kind") != "loose"))
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
            F.col("span.start").alias("start"),
            F.array_position(F.array(*map(F.lit, KINDS)), F.col("span.kind")).alias("place"),
            F.col("span.kind").alias("kind"), F.col("span.end").alias("end"), "owners", "repositories", live.alias("live"),
        ))).alias("findings"))
    )
    kinds = "array<struct<kind:string,start:bigint,end:bigint,owners:bigint,repositories:bigint,live:boolean>>"
    tidy = F.transform("findings", lambda x: F.struct(
        *(x[name].alias(name) for name in ("kind", "start", "end", "owners", "repositories", "live"))
    ))
    return scanned.select("row", "id").join(judged, "row", "left").select(
        F.col("id").alias(id_col),
        F.coalesce(tidy, F.array().cast(kinds)).alias("findings"),
    )

"""Finding leaked credentials, with weak parts counted only where complementary parts lie nearby.

Some strings are credentials by themselves: values assigned to a password-like name, cloud
access identifiers, long hexadecimal keys.  Others are too common to report alone: a user
name, a 40-character key, an endpoint.  Those become findings only if the parts that
complete them stand within the same scope of text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.paths import materialize

IDENTIFIER, SECRET, ENDPOINT = "identifier", "secret", "endpoint"

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")
# Findings by themselves, in the order in which spans with the same start are listed.
STRONG = (("assign", SECRET, ASSIGNED), ("access", IDENTIFIER, ACCESS_ID), ("hex", SECRET, HEX_KEY))
MIN_ASSIGNED = 6

# Findings only together with the roles named last, all of which must be in scope.
WEAK = (
    ("user", IDENTIFIER, re.compile(
        r"""\b(?:user(?:_?name)?|login|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", re.I | re.A),
     (SECRET,)),
    ("key", SECRET, re.compile(
        r"(?<![A-Za-z0-9+/])(?=[^\s]{0,39}[0-9])(?=[^\s]{0,39}[A-Z])(?=[^\s]{0,39}[a-z])"
        r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"), (IDENTIFIER,)),
    ("endpoint", ENDPOINT, re.compile(r"\b[a-z][a-z0-9+]{1,15}://[A-Za-z0-9.-]{3,253}(?::[0-9]{1,5})?"),
     (IDENTIFIER, SECRET)),
)
KINDS = [kind for kind, *_ in STRONG] + [kind for kind, *_ in WEAK]
NEEDED = {kind: roles for kind, _, _, roles in WEAK}

PART = "struct<start: int, kind: int, end: int, role: string>"


def text_parts(text: str) -> tuple[list[tuple[int, int, int, str]], list[tuple[int, int, int, str]]]:
    """The strong and the weak parts of a text, each (start, kind number, end, role), in order."""
    strong = [(m.start(), n, m.end(), role) for n, (_, role, pattern) in enumerate(STRONG)
              for m in pattern.finditer(text)
              if pattern is not ASSIGNED or len(m[2]) >= MIN_ASSIGNED]
    weak = [(m.start(), n, m.end(), role) for n, (_, role, pattern, _) in enumerate(WEAK, len(STRONG))
            for m in pattern.finditer(text)]
    return sorted(strong), sorted(weak)


def listed(parts: list[tuple[int, int, int, str]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in parts)


def find_parts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row per document with its strong findings and the parts that may complete each other."""
    names = ["id", "row", "text_hash", "n_assign", "n_access", "n_hex", "base_sha256", "strong", "weak"]
    part = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()),
                               ("role", pa.string())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = ("start", "kind", "end", "role")
        for batch in batches:
            found = [text_parts(text.as_py()) for text in batch.column(3)]
            counts = [[sum(p[1] == kind for p in strong) for strong, _ in found] for kind in range(len(STRONG))]
            digests = [hashlib.sha256(listed(strong).encode()).hexdigest() for strong, _ in found]
            strong, weak = ([[dict(zip(fields, p)) for p in f[side]] for f in found] for side in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *[pa.array(c, pa.int64()) for c in counts], pa.array(digests, pa.string()),
                 pa.array(strong, part), pa.array(weak, part)], names=names)

    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"),
                        F.xxhash64(text).alias("text_hash"), text.alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(find, f"id {id_type}, row bigint, text_hash bigint, n_assign bigint, n_access bigint, "
                                  f"n_hex bigint, base_sha256 string, strong array<{PART}>, weak array<{PART}>")


def link_parts(found: DataFrame, scope: int) -> DataFrame:
    """Per document the weak parts whose complementary parts start at most `scope` characters away.

    An interval join: text is divided into blocks of `scope` characters, and per block and
    role only the first and last start are kept, which decide for any position in a
    neighbouring block whether a part is in reach.  A weak part thus meets at most three
    blocks, however many parts a document holds.
    """
    parts = found.where(F.size("weak") > 0).select("row", F.explode(F.concat("strong", "weak")).alias("part"))
    parts = parts.select("row", "part.*", F.floor(F.col("part.start") / scope).alias("block"))
    reach = parts.groupBy("row", "block", "role").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    near = parts.where(F.col("kind") >= len(STRONG)).select(
        "row", "start", "kind", "end", F.explode(F.array(*[F.col("block") + d for d in (-1, 0, 1)])).alias("block"))
    in_reach = (F.abs(F.col("first") - F.col("start")) <= scope) | (F.abs(F.col("last") - F.col("start")) <= scope)
    roles = (near.join(reach, ["row", "block"]).where(in_reach)
             .groupBy("row", "start", "kind", "end").agg(F.collect_set("role").alias("roles")))
    complete = F.lit(False)
    for kind, needed in NEEDED.items():
        complete |= (F.col("kind") == KINDS.index(kind)) & (
            F.size(F.array_except(F.array(*map(F.lit, needed)), "roles")) == 0)
    return roles.where(complete).groupBy("row").agg(
        F.collect_list(F.struct("start", "kind", "end")).alias("linked"))


def find_credentials(docs: DataFrame, scope: int = 300, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Credentials in every whole text, as spans of characters (end exclusive).

    Returns one row per document: the id column; `n_assign`, `n_access`, `n_hex`, the findings
    that stand by themselves; `base_sha256`, the SHA-256 of their listing; `spans`, all findings
    as `kind:start:end`, by start, joined with commas; `findings`, the same as an array; and
    `text_hash`, telling which version of a text the spans belong to.

    Null and empty texts have no findings; repeated rows are searched each; findings of several
    kinds may overlap; an empty table gives an empty result; other columns are ignored.
    """
    found = materialize(find_parts(docs, id_column, text_column))
    own = F.transform("strong", lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"),
                                                   p["end"].alias("end")))
    findings = F.transform(
        F.sort_array(F.concat(own, F.coalesce("linked", F.slice(own, 1, 0)))),
        lambda p: F.struct(F.get(F.array(*map(F.lit, KINDS)), p["kind"]).alias("kind"), p["start"].alias("start"),
                           p["end"].alias("end")))
    return (found.join(link_parts(found, scope), "row", "left").withColumn("findings", findings)
            .select(F.col("id").alias(id_column), "n_assign", "n_access", "n_hex", "base_sha256",
                    F.array_join(F.transform("findings", lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"])),
                                 ",").alias("spans"), "findings", "text_hash"))


def cover(text: str, findings: list[dict], mark: str) -> str:
    """The text with a mark in place of its findings, which are in order; overlapping ones share a mark."""
    pieces, end = [], 0
    for span in findings:
        if span["start"] >= end:
            pieces += [text[end:span["start"]], mark]
        end = max(end, span["end"])
    return "".join(pieces) + text[end:]


def redact(docs: DataFrame, credentials: DataFrame, mark: str = "[credential]", id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """Replace every found credential in the texts by `mark`; all rows and columns stay.

    `credentials` comes from `find_credentials` over the same documents.  Overlapping findings
    get one mark.  Rows without findings, and null texts, are unchanged.
    """
    @F.arrow_udf("string")
    def covered(texts: pa.Array, findings: pa.Array) -> pa.Array:
        return pa.array([cover(text.as_py(), found.as_py(), mark) if found.is_valid else None
                         for text, found in zip(texts, findings)], pa.string())

    spans = credentials.where(F.size("findings") > 0).groupBy(
        F.col(id_column).alias("_id"), F.col("text_hash").alias("_hash")).agg(F.first("findings").alias("_findings"))
    same = F.col(id_column).eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce(text_column, F.lit(""))) == F.col("_hash"))
    # Only texts with findings travel to the Python workers.
    redacted = covered(F.when(F.col("_findings").isNotNull(), F.col(text_column)), F.col("_findings"))
    return docs.join(spans, same, "left").select(*[
        F.coalesce(redacted, F.col(c)).alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns])

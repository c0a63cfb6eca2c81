"""Secrets in texts, with weak candidates confirmed by the parts that go with them.

Assigned secrets, access identifiers and long hexadecimal strings are findings by themselves. A
string that merely has the shape of a secret key, or a service address, is not; it is reported only
when an interval join places a complementary part of a credential within reach in the same text: an
access identifier for a key, an identifier or an assigned secret for an address.

All work is done by DataFrame expressions and joins. Positions are code points, ends exclusive.

Defined results: a null text counts as empty and has no findings; repeated rows each get their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.reuse import reuse
from quarry.session import run_folder

# Kinds in the order in which findings at one position are listed; the first three stand alone.
KINDS = ["assign", "access", "hex", "key", "endpoint"]
ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
LONG_HEX = r"[0-9a-f]{24}"
KEY = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"""(?i)\b(?:https?|s3|ftp|jdbc:[a-z]+)://[^\x00-\x20"'<>]+"""
REACH = 400  # code points between the parts of one credential

_NONE = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: str, holds, present: Column | None = None) -> Column:
    """Leftmost non-overlapping matches that ``holds`` accepts, as an array of (start, kind, end).

    The texts between matches and the matches themselves add up to the positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)), matches,
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    start = lambda seen, step: seen["at"] + step["gap"]
    walked = F.aggregate(
        steps, F.struct(F.lit(0).alias("at"), F.array().cast(_NONE).alias("spans")),
        lambda seen, step: F.struct(
            (start(seen, step) + F.length(step["match"])).alias("at"),
            F.when(holds(step["match"]), F.concat(seen["spans"], F.array(F.struct(
                start(seen, step).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                (start(seen, step) + F.length(step["match"])).alias("end"))))).otherwise(seen["spans"]).alias("spans")),
        lambda seen: seen["spans"])
    return F.when(text.rlike(pattern) if present is None else present, walked).otherwise(F.array().cast(_NONE))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _linked(found: DataFrame) -> DataFrame:
    """(row, linked): weak candidates with a complementary part at most ``REACH`` away."""
    base = found.select("row", F.explode("base").alias("s")).select("row", "s.*")
    cell = lambda position: F.floor(position / REACH)
    weak = found.select("row", F.explode("weak").alias("s")).select("row", "s.*").withColumn("cell", cell(F.col("start")))
    parts = base.where(F.col("kind") != KINDS.index("hex")).select(
        "row", F.col("kind").alias("part"), F.col("start").alias("from"), F.col("end").alias("to"),
        F.explode(F.sequence(cell(F.col("start") - REACH) - 1, cell(F.col("end") + REACH))).alias("cell"))
    near = ((weak["row"] == parts["row"]) & (weak["cell"] == parts["cell"])
            & (weak["start"] <= parts["to"] + REACH) & (parts["from"] <= weak["end"] + REACH)
            & ((parts["part"] == KINDS.index("access")) | (weak["kind"] == KINDS.index("endpoint"))))
    return weak.join(parts, near, "left_semi").groupBy("row").agg(
        F.collect_list(F.struct("start", "kind", "end")).alias("linked"))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, ``text_hash``, and ``base`` and ``linked`` findings.

    The findings are arrays of (start, kind, end) with the kind's place in ``KINDS``. The scan's
    result, small next to the texts, is written once and read for both sides of the join.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    every = lambda match: F.lit(True)
    rows = docs.select(F.col(key).alias("key"), body.alias("text"))
    scanned = rows.select(
        "key", F.xxhash64("key", "text").alias("text_hash"), "text",
        _spans(F.col("text"), ASSIGN, "assign", lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= 6).alias("assign"),
        _spans(F.col("text"), ACCESS, "access", lambda m: F.length(m) >= 20).alias("access"),
        _spans(F.col("text"), HEX, "hex", lambda m: F.length(m) >= 24, F.col("text").rlike(LONG_HEX)).alias("hex"))
    parts = F.size("assign") + F.size("access") > 0
    base = F.concat("assign", "access", "hex")
    weak = F.concat(_spans(F.col("text"), KEY, "key", every, parts & F.col("text").rlike(KEY)),
                    _spans(F.col("text"), ENDPOINT, "endpoint", every, parts & F.col("text").rlike(ENDPOINT)))
    found = scanned.select("key", "text_hash", base.alias("base"), weak.alias("weak")).select(
        "key", "text_hash", F.monotonically_increasing_id().alias("row"), "base",
        F.filter("weak", lambda w: ~F.exists("base", lambda b: (w["start"] < b["end"]) & (b["start"] < w["end"]))).alias("weak"))
    found = reuse(found, "checkpoint", run_folder(docs.sparkSession, "secrets"))
    return found.join(_linked(found), "row", "left").select(
        F.col("key").alias(key), "text_hash", "base",
        F.coalesce("linked", F.array().cast(_NONE)).alias("linked"))


def report(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts per kind, a digest of the stand-alone findings and the list of all findings."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        key, count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.concat("base", "linked")).alias("spans"))


def redact(docs: DataFrame, found: DataFrame, key: str = "doc_id", text: str = "text",
           mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every finding replaced by ``mask``; overlapping findings become one mask."""
    hits = found.where(F.size(F.concat("base", "linked")) > 0).select(
        F.col("text_hash").alias("hash"), F.sort_array(F.concat("base", "linked")).alias("spans")).dropDuplicates(["hash"])
    fields = {name: F.col("doc")[name] for name in docs.columns}  # whatever their names, they stay apart from these
    body = fields[text]
    cut = F.aggregate(
        "spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda seen, s: F.struct(
            F.greatest(seen["at"], s["end"]).alias("at"),
            F.when(s["start"] < seen["at"], seen["out"]).otherwise(F.concat(
                seen["out"], F.substring(body, seen["at"] + 1, s["start"] - seen["at"]), F.lit(mask))).alias("out")),
        lambda seen: F.concat(seen["out"], F.substring(body, seen["at"] + 1, F.length(body))))
    hashed = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col(key), F.coalesce(F.col(text), F.lit(""))).alias("hash"))
    return hashed.join(hits, "hash", "left").select(*[
        (F.when(F.col("spans").isNull(), body).otherwise(cut) if name == text else field).alias(name) for name, field in fields.items()])

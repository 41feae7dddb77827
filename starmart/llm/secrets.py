"""Credential scans that link the parts of a multipart secret, in Spark SQL only.

Strong findings (assigned secrets, access ids, long hex strings) always count.
Weak ones (a short assigned secret, a bare 40-character key, an account name, an
endpoint) are common in clean text, so they count only when at most ``scope``
characters lie between them and a complementary part.  That interval join runs as
two running windows per document, so its cost follows the number of parts, not of
pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {  # kind: pattern, group whose length decides, strong from this length, weak from this length, role
    "assign": (ASSIGNED, 2, 12, 6, "secret"),
    "access": (r"AKIA[A-Z0-9]+", 0, 18, 12, "account"),
    "hex": (r"[0-9a-f]{16,}", 0, 16, 16, "secret"),
    "key": (r"(?<![A-Za-z0-9+/=])(?=[a-z0-9+/]*+[A-Z])(?=[A-Za-z+/]*+[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, None, 40, "secret"),
    "account": (r"""(?i:\b(client_id|user_?name|login|account|access_key_id))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", 2, None, 3, "account"),
    "endpoint": (r"""https?://[^\x00-\x20"'<>]+""", 0, None, 10, "endpoint"),
}
BASE = ("assign", "access", "hex")


def _parts(text: Column, number: int, kind: str) -> Column:
    """(kind, index, gap before the match, match length, deciding length) of each match."""
    pattern, group, _, _, _ = KINDS[kind]
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if group:
        found = F.zip_with(found, F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
                           lambda a, b: F.struct(F.length(a).alias("n"), F.length(b).alias("value")))
    else:
        found = F.transform(found, lambda a: F.struct(F.length(a).alias("n"), F.length(a).alias("value")))
    zipped = F.zip_with(gaps, found, lambda gap, m: F.struct(
        F.lit(number).alias("kind"), F.length(gap).alias("gap"), m["n"].alias("n"), m["value"].alias("value")))
    numbered = F.transform(zipped, lambda p, i: F.struct(p["kind"].alias("kind"), i.alias("i"), p["gap"].alias("gap"),
                                                         p["n"].alias("n"), p["value"].alias("value")))
    return F.filter(numbered, lambda p: p["n"].isNotNull())


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", scope: int = 200) -> DataFrame:
    """One row per document: its id and ``found``, an array of (start, kind, end,
    strong) by start and then kind; positions count code points, ends exclude.

    A null or empty text has no findings.  Rows that repeat an id and its text
    are one document.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    parts = docs.select(
        F.col(doc_id).alias("id"), F.xxhash64(body).alias("h"),
        F.explode_outer(F.concat(*(_parts(body, i, kind) for i, kind in enumerate(KINDS)))).alias("p")) \
        .select("id", "h", "p.*").distinct()
    before = Window.partitionBy("id", "h", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    placed = parts.withColumn("end", F.sum(F.col("gap") + F.col("n")).over(before)) \
        .withColumn("start", F.col("end") - F.col("n"))

    def per_kind(value) -> Column:
        return F.get(F.array(*(F.lit(value(k)) for k in KINDS.values())), F.col("kind"))

    placed = placed.withColumn("role", per_kind(lambda k: k[4])) \
        .withColumn("strong", F.coalesce(F.col("value") >= per_kind(lambda k: k[2] or 1 << 30), F.lit(False))) \
        .withColumn("candidate", F.coalesce(F.col("value") >= per_kind(lambda k: k[3]), F.lit(False)))
    so_far = Window.partitionBy("id", "h").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    # Backwards, since Spark would add up a window that ends last anew for each row.
    from_here = Window.partitionBy("id", "h").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)

    def near(role: Column) -> Column:
        part = F.col("candidate") & role
        gap_before = F.col("start") - F.max(F.when(part, F.col("end"))).over(so_far)
        gap_after = F.min(F.when(part, F.col("start"))).over(from_here) - F.col("end")
        return F.least(gap_before, gap_after) <= scope

    secret, other = near(F.col("role") == "secret"), near(F.col("role") != "secret")
    linked = placed.withColumn("linked", F.col("candidate") & F.when(F.col("role") == "secret", other).otherwise(secret))
    finding = F.when(F.col("strong") | F.col("linked"), F.struct("start", "kind", "end", "strong"))
    return linked.groupBy("id", "h").agg(F.sort_array(F.collect_list(finding)).alias("found")) \
        .select(F.col("id").alias(doc_id), "found")


def span_text(found: Column) -> Column:
    """``kind:start:end`` of each finding, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", F.get(names, f["kind"]), f["start"], f["end"])), ",")

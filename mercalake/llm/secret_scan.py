"""Secret scanning over all versions of all texts, each distinct text scanned once per rule.

Every version is addressed by the SHA-256 of its text (its blob). A ledger keeps, per blob,
which rules have scanned it and what they found. A run scans only blob and rule pairs that
the ledger lacks, and joins the ledger back to every row that carries the blob, so copies
and old versions cost nothing and still get their findings. Changing a rule's pattern
changes its address, so that rule alone runs again.

Only Spark SQL functions are used. A pattern's matches and the text between them give the
positions: a match ends where the lengths of everything up to it add up to.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercalake.llm.documents import read_documents, write_once

SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"
LEDGER_SCHEMA = f"blob string, rules array<string>, spans {SPAN}"
PLACEHOLDER = "[secret]"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int

    @property
    def address(self) -> str:
        """Names the rule and its version; any change to the rule gives a new one."""
        return f"{self.kind}@{zlib.crc32(repr(self).encode()):08x}"


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)


def _pieces(text: Column, rule: Rule) -> Column:
    """Per match: characters since the last match, characters of the match, and of its measured group."""
    pattern = F.lit(rule.pattern)
    gaps, found = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    measured = found if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    return F.zip_with(
        F.slice(gaps, 1, F.size(found)), F.zip_with(found, measured, lambda f, m: F.struct(f.alias("f"), m.alias("m"))),
        lambda gap, hit: F.struct(
            F.length(gap).alias("gap"), F.length(hit["f"]).alias("length"), F.length(hit["m"]).alias("measured")
        ),
    )


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Spans of secrets per blob, for rows ``(blob, text, seen)``; ``seen`` lists rules to leave out.

    Returns one row per blob with any finding. Spans count code points, end exclusive.
    """
    due = [
        F.when(
            ~F.array_contains("seen", rule.address) & F.col("text").rlike(rule.pattern),
            F.struct(F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), F.lit(rule.least).alias("least"),
                     _pieces(F.col("text"), rule).alias("pieces")),
        )
        for rank, rule in enumerate(rules)
    ]
    found = blobs.select("blob", F.explode(F.array_compact(F.array(*due))).alias("hit"))
    each = found.select("blob", "hit.rank", "hit.kind", "hit.least", F.posexplode("hit.pieces").alias("nth", "piece"))
    so_far = Window.partitionBy("blob", "rank").orderBy("nth")
    placed = each.withColumn("end", F.sum(F.col("piece.gap") + F.col("piece.length")).over(so_far).cast("int"))
    kept = placed.where("piece.measured >= least")
    span = F.struct((F.col("end") - F.col("piece.length")).alias("start"), "rank", "end", "kind")
    return kept.groupBy("blob").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def address_texts(versions: DataFrame) -> DataFrame:
    """Add each row's ``blob``, the SHA-256 of its ``text``; a null text counts as an empty one."""
    return versions.withColumn("blob", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))


def scan_unseen(addressed: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger entries: every blob with rules the ledger has not applied to it yet, and their findings."""
    wanted = F.array(*[F.lit(r.address) for r in rules])
    none = F.array().cast("array<string>")
    due = addressed.select("blob", F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["blob"])
    if ledger is None:
        due = due.withColumn("seen", none)
    else:
        applied = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
        due = due.join(applied, "blob", "left").withColumn("seen", F.coalesce("seen", none))
    due = due.where(F.size(F.array_except(wanted, F.col("seen"))) > 0)
    findings = scan_blobs(due, rules)
    return due.select("blob", F.array_except(wanted, F.col("seen")).alias("rules")).join(findings, "blob", "left").select(
        "blob", "rules", F.coalesce("spans", F.array().cast(SPAN)).alias("spans")
    )


def join_findings(addressed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``spans`` to every row from the ledger entries of its blob, in order of start and rule."""
    known = ledger.where(F.size("spans") > 0).groupBy("blob").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans")
    )
    return addressed.drop("spans").join(known, "blob", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPAN))
    )


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by a placeholder, overlapping spans by one."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(so_far: Column, span: Column) -> Column:
        cut = F.concat(text.substr(so_far["at"] + 1, span["start"] - so_far["at"]), F.lit(PLACEHOLDER))
        done = F.concat(so_far["done"], F.when(span["start"] >= so_far["at"], cut).otherwise(F.lit("")))
        return F.struct(done.alias("done"), F.greatest(so_far["at"], span["end"]).alias("at"))

    rest = lambda end: F.concat(end["done"], text.substr(end["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """All documents, the secrets in their texts replaced; rows and other columns stay as they are.

    ``n_chars``, where there is one, follows the new text. Null and empty texts stay so.
    """
    addressed = address_texts(docs.withColumnsRenamed({"blob": "_blob", "spans": "_spans"}))
    ledger = write_once(scan_unseen(addressed), "secret-ledger")
    clean = join_findings(addressed, ledger).withColumn("text", redact(F.col("text"), F.col("spans")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return clean.drop("blob", "spans").withColumnsRenamed({"_blob": "blob", "_spans": "spans"}).select(*docs.columns)


def _count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    addressed = address_texts(read_documents(spark, data_dir).select("doc_id", "text"))
    ledger = write_once(scan_unseen(addressed), "secret-ledger")
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [_count_of(rule.kind).alias(f"n_{rule.kind}") for rule in RULES]
    return join_findings(addressed.select("doc_id", "blob"), ledger).select(
        "doc_id", *counts, F.sha2(listed.cast("binary"), 256).alias("base_sha256"), listed.alias("spans")
    )

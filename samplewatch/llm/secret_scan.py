"""Incrementally scan all file versions for secrets, deduplicating by content.

Each version's text is identified by its content digest (``blob``). A ledger records the rule versions
each blob has been scanned with, along with their findings. A scan processes only the (blob, rule version)
pairs missing from the ledger, then joins the findings back to all paths. A new commit therefore scans
only its new blobs, and adding or changing a rule runs only that rule.

The ledger stores offsets, never the secrets themselves. Only built-in Spark expressions are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructType

from samplewatch.llm.columns import (
    content_digest,
    span_gaps,
    bind_once,
    merge_spans,
    or_empty,
    pack_row,
)
from samplewatch.operators.skew import broadcast_if_small, join_lookup
from samplewatch.sources.batches import BatchStore
from samplewatch.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_tables,
)

MASK = "[REDACTED]"

_SCANNED_PART = "scanned"
_FINDINGS_PART = "findings"
_SCANNED_SCHEMA = (
    StructType().add("blob", BinaryType()).add("rules", ArrayType(StringType()))
)
_FINDINGS_SCHEMA = (
    StructType()
    .add("blob", BinaryType())
    .add("rule", StringType())
    .add("start", IntegerType())
    .add("end", IntegerType())
)


@dataclass(frozen=True)
class Rule:
    """A secret detection rule, defined by a Java regex that must not match the empty string.

    Matches are leftmost and non-overlapping. Capture group ``group`` holds the secret and must extend to
    the end of the match; anything before it is context. Secrets shorter than ``min_length`` are dropped.
    A finding spans the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """Hash of the rule definition, so any change to the rule triggers a rescan."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Credential assignments, cloud access key IDs and long hexadecimal strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Secrets with a recognizable format: PEM private keys, JSON Web Tokens and passwords in URLs.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{1,32}-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]++:([^\s/@\[]++)(?=@)", group=1),
)
RULES = GENERIC_RULES + FORMAT_RULES


class ScanLedger:
    """Tracks scanned blobs and their findings. All state is persisted, and updates commit atomically."""

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES):
        if not rules:
            raise ValueError("A scan needs at least one rule.")
        self._folder = BatchStore(spark, path)
        self._rules = list(dict.fromkeys(rules))

    def update(self, versions: DataFrame, key_cols: Sequence[str] = ("doc_id",)) -> int:
        """Scan the pending (blob, rule version) pairs for the ``text`` column and return their count.

        ``key_cols``, such as path and commit, are used to pick one version to read each blob from.
        """
        batch = self._folder.stage()
        text = or_empty("text")
        texts = versions.select(
            content_digest(text).alias("blob"),
            F.xxhash64(*key_cols).alias("holder"),
            text.alias("text"),
        )
        with temporary_tables(versions.sparkSession):
            pending, metrics = materialize_with_metrics(
                self._pending(texts), pairs=F.sum(F.size("rules"))
            )
            if metrics["pairs"]:
                batch.write(
                    _FINDINGS_PART,
                    self._scan(
                        texts.join(broadcast_if_small(pending), ["blob", "holder"])
                    ),
                )
                batch.write(_SCANNED_PART, pending.select(*_SCANNED_SCHEMA.names))
                batch.commit()
        return metrics["pairs"] or 0

    def findings(self) -> DataFrame:
        """Return ``blob`` and ``findings`` for each blob that has findings under the current rules.

        Each finding has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point offsets.
        Findings are sorted by start, then by rule order.
        """
        rule_position = F.array_position(self._versions(), F.col("rule")).cast("int")
        current = (
            self._folder.read(_FINDINGS_PART, _FINDINGS_SCHEMA)
            .withColumn("number", rule_position)
            .where("number > 0")
        )
        kind = F.element_at(
            F.lit([rule.kind for rule in self._rules]), F.col("number")
        ).alias("kind")
        entry = F.struct(
            "start", "number", F.struct(kind, "start", "end").alias("finding")
        )
        return current.groupBy("blob").agg(
            F.sort_array(F.collect_list(entry))["finding"].alias("findings")
        )

    def _versions(self) -> Column:
        return F.lit([rule.version for rule in self._rules])

    def _pending(self, texts: DataFrame) -> DataFrame:
        """Return the blobs that still need scanning, with their pending rule versions in ``rules``."""
        scanned = self._folder.read(_SCANNED_PART, _SCANNED_SCHEMA).groupBy("blob")
        scanned = scanned.agg(F.flatten(F.collect_list("rules")).alias("seen"))
        blobs = (
            texts.groupBy("blob")
            .agg(F.min("holder").alias("holder"))
            .join(scanned, "blob", "left")
        )
        pending_rules = F.array_except(self._versions(), F.coalesce("seen", F.array()))
        return blobs.select("blob", "holder", pending_rules.alias("rules")).where(
            F.size("rules") > 0
        )

    def _scan(self, blobs: DataFrame) -> DataFrame:
        # Use an outer explode so Spark doesn't infer a filter that evaluates every rule a second time.
        matches = F.flatten(
            F.array_compact(F.array(*map(_find_rule_matches, self._rules)))
        )
        match_rows = blobs.select("blob", F.inline_outer(matches)).where(
            F.isnotnull("rule")
        )
        # Exact duplicate rows are each scanned, so deduplicate their matches.
        match_rows = match_rows.repartition("blob", "rule").distinct()
        end = F.sum(F.col("gap") + F.col("length")).over(
            Window.partitionBy("blob", "rule").orderBy("index")
        )
        with_offsets = match_rows.withColumn("end", end.cast("int")).withColumn(
            "start", F.col("end") - F.col("reported")
        )
        return with_offsets.where("counts").select(*_FINDINGS_SCHEMA.names)


def scan(
    versions: DataFrame, ledger: ScanLedger, key_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Update the ledger and return each version's ``key_cols`` with its ``findings``.

    Returns one row per input row, even for null or duplicate keys. Null text is treated as empty
    and has no findings. Other columns are ignored.
    """
    ledger.update(versions, key_cols)
    rows = versions.select(
        F.struct(*key_cols).alias("row"), content_digest(or_empty("text")).alias("blob")
    )
    joined = join_lookup(rows, materialize(ledger.findings()), ["blob"], "left")
    return joined.select("row.*", F.coalesce("findings", F.array()).alias("findings"))


def redact(
    versions: DataFrame,
    ledger: ScanLedger,
    key_cols: Sequence[str] = ("doc_id",),
    mask: str = MASK,
) -> DataFrame:
    """Update the ledger and replace each merged span of findings in ``text`` with ``mask``.

    All rows and columns are preserved. Text without findings, including null, is unchanged.
    """
    ledger.update(versions, key_cols)
    text = F.col("row.text")
    # The key hash distinguishes copies of a blob, so the join can spread a skewed blob across tasks.
    key_hash = F.xxhash64(*(F.col("row")[name] for name in key_cols))
    rows = pack_row(versions).withColumns(
        {"blob": content_digest(or_empty(text)), "holder": key_hash}
    )
    secret_spans = materialize(
        ledger.findings().select("blob", merge_spans(F.col("findings")).alias("spans"))
    )

    def mask_secrets(characters: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            return F.array_join(
                F.slice(characters, gap["start"] + 1, gap["end"] - gap["start"]), ""
            )

        return F.array_join(
            F.transform(
                span_gaps(F.col("spans"), F.size(characters)), extract_gap_text
            ),
            mask,
        )

    # Slice a character array: substring is linear in its start offset, which is slow with many findings.
    masked = F.when(F.isnull("spans"), text).otherwise(
        bind_once(F.split(text, ""), mask_secrets)
    )
    joined = join_lookup(rows, secret_spans, ["blob"], "left")
    return joined.select(F.col("row").withField("text", masked).alias("row")).select(
        "row.*"
    )


def _find_rule_matches(rule: Rule) -> Column:
    """Return the preceding gap, match and finding lengths per match, in order; null if not pending or no match.

    Spark has no function that returns all match offsets, so they are derived from a running sum of lengths.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def to_match_struct(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            index.alias("index"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["match"]).alias("length"),
            F.length(part["match" if rule.whole_match else "secret"]).alias("reported"),
            (F.length(part["secret"]) >= rule.min_length).alias("counts"),
        )

    matches = F.transform(
        F.filter(parts, lambda part: F.isnotnull(part["match"])), to_match_struct
    )
    return F.when(
        F.array_contains("rules", rule.version) & F.regexp_like(text, pattern), matches
    )

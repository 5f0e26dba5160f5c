"""Incremental secret detection and redaction, with a store that tracks which content each rule has already scanned.

Each file version is identified by the SHA-256 of its text, and each rule by a hash of its definition. A scan processes
only the (content, rule) pairs missing from the store, so duplicates and unchanged pairs are never rescanned.
Findings are then joined back to every row with that content. All processing runs in the JVM.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    floor,
    get,
    inline,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from starwright.errors import UsageError
from starwright.functions.columns import ColumnLike, as_column, make_unique_column_name
from starwright.llm.workers import encode_utf8
from starwright.operators.joins import lookup_join
from starwright.sources.literals import literal_table
from starwright.sources.scratch import materialize
from starwright.sources.store import Store, Version

SCANS, FINDINGS = "scans", "findings"
_SCHEMAS = {
    SCANS: "blob_id binary, rule_versions array<string>",
    FINDINGS: "blob_id binary, rule_version string, start int, end int",
}
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_CHUNK_CHARS = 1024


@dataclass(frozen=True)
class SecretRule:
    """A Java regex with no zero-length matches. Its capture ``group`` is a secret if it has at least ``min_chars``.

    Matches are leftmost and non-overlapping; short matches are dropped, not retried. The group must end the match.
    A span covers the group or, with ``whole_match``, the entire match, including a prefix such as a password's key.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever any field changes."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Password and key assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Credentials identifiable by their documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s\\]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1, 4),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class SecretScanStore:
    """Scan history and findings, persisted in a directory on shared storage. Only offsets are stored, never secrets.

    Both tables are published atomically, so an interrupted scan is safe to rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        if not rules:
            raise UsageError("a secret scan needs at least one rule")
        self.store = Store(spark, root)
        self.rules = tuple(dict.fromkeys(rules))

    def scan(
        self,
        docs: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        text: ColumnLike = "text",
    ) -> DataFrame:
        """Scan for secrets and return each row's ``keys`` (e.g. path and revision), ``blob_id`` and ``spans``.

        A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are ordered by start, then by
        rule, and spans from different rules may overlap.

        Null text is treated as empty and has no spans. Long texts are not truncated. Duplicate rows and rows with null
        keys are preserved. Other columns are ignored, and empty input produces an empty result.
        """
        blob_col = make_unique_column_name(docs, "blob")
        spans_col = make_unique_column_name(docs, "found")
        hashed = materialize(docs.select(*keys, _content_hash(text).alias(blob_col)))
        snapshot = self._brought_up_to_date(
            docs, hashed.select(col(blob_col), xxhash64(*keys)), keys, text
        )
        joined = lookup_join(
            hashed, self._spans_by_blob(snapshot).toDF(blob_col, spans_col), [blob_col]
        )
        output_cols = {
            "blob_id": lower(F.hex(blob_col)),
            "spans": coalesce(spans_col, array().cast(_SPANS_TYPE)),
        }
        return joined.withColumns(output_cols).drop(blob_col, spans_col)

    def redact(
        self,
        docs: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        text: str = "text",
        mask: str = "[SECRET]",
    ) -> DataFrame:
        """Replace the spans reported by ``scan`` with ``mask``, merging overlapping or adjacent spans.

        All rows are preserved. Null texts, texts without secrets and all other columns are unchanged.
        """
        blob_col = make_unique_column_name(docs, "blob")
        spans_col = make_unique_column_name(docs, "found")
        blob_refs = materialize(
            docs.select(
                _content_hash(text).alias("blob_id"), xxhash64(*keys).alias("copy")
            )
        )
        snapshot = self._brought_up_to_date(docs, blob_refs, keys, text)
        blob_spans = self._spans_by_blob(snapshot).toDF(blob_col, spans_col)
        joined = lookup_join(
            docs.withColumn(blob_col, _content_hash(text)),
            blob_spans,
            [blob_col],
            row_key=keys,
        )
        masked = when(col(spans_col).isNull(), col(text)).otherwise(
            _mask_spans(col(text), col(spans_col), mask)
        )
        return joined.withColumn(text, masked).drop(blob_col, spans_col)

    def _brought_up_to_date(
        self,
        docs: DataFrame,
        blob_refs: DataFrame,
        keys: Sequence[str],
        text: ColumnLike,
    ) -> Version:
        """Run pending scans and return the store version. ``blob_refs`` has each document's blob id and key hash."""
        draft = self.store.draft()
        scanned = (
            _table(draft, SCANS)
            .groupBy("blob_id")
            .agg(flatten(collect_list("rule_versions")).alias("done"))
        )
        blobs = (
            blob_refs.toDF("blob_id", "copy")
            .groupBy("blob_id")
            .agg(F.min("copy").alias("copy"))
        )
        pending_rules = array_except(
            self._rule_versions(), coalesce("done", array())
        ).alias("rule_versions")
        pending = blobs.join(scanned, "blob_id", "left").select(
            "blob_id", "copy", pending_rules
        )
        pending = materialize(pending.filter("size(rule_versions) > 0"))
        if pending.isEmpty():
            return draft
        # Join on the key hash too: it selects one copy per blob and avoids skew by spreading duplicates across tasks.
        copies = docs.select(
            _content_hash(text), xxhash64(*keys), as_column(text)
        ).toDF("blob_id", "copy", "text")
        draft.append(
            FINDINGS, self._findings(copies.join(pending, ["blob_id", "copy"]))
        )
        draft.append(SCANS, pending.drop("copy"))
        return draft.publish()

    def _findings(self, blobs: DataFrame) -> DataFrame:
        """Locate secrets with a cumulative sum of match and gap lengths, since Spark does not report match offsets."""
        matches_by_rule = array(
            *(struct(lit(rule.version), _matches(rule)) for rule in self.rules)
        )
        exploded = blobs.select(
            "blob_id", inline(matches_by_rule).alias("rule_version", "matches")
        )
        lengths = exploded.selectExpr(
            "blob_id", "rule_version", "posexplode(matches) AS (place, match)"
        ).selectExpr(
            "blob_id",
            "rule_version",
            "place",
            "length(match.gap) + length(match.whole) AS advance",
            "length(match.secret) AS chars",
            "length(match.whole) AS match_chars",
        )
        end = (
            F.sum("advance")
            .over(Window.partitionBy("blob_id", "rule_version").orderBy("place"))
            .cast("int")
        )
        min_chars = map_from_arrays(
            self._rule_versions(), lit([rule.min_chars for rule in self.rules])
        )
        with_offsets = lengths.dropna().distinct().withColumn("end", end)
        secrets = with_offsets.filter(col("chars") >= min_chars[col("rule_version")])
        is_whole_match = col("rule_version").isin(
            [rule.version for rule in self.rules if rule.whole_match]
        )
        start = col("end") - when(is_whole_match, col("match_chars")).otherwise(
            col("chars")
        )
        return secrets.select("blob_id", "rule_version", start.alias("start"), "end")

    def _spans_by_blob(self, snapshot: Version) -> DataFrame:
        """Aggregate the findings of the current rules into sorted ``spans`` per ``blob_id``."""
        rule_index = array_position(self._rule_versions(), col("rule_version")).cast(
            "int"
        )
        kind = element_at(lit([rule.kind for rule in self.rules]), col("rule")).alias(
            "kind"
        )
        current_findings = (
            _table(snapshot, FINDINGS).withColumn("rule", rule_index).filter("rule > 0")
        )
        ordered = sort_array(
            collect_list(
                struct("start", "rule", struct(kind, "start", "end").alias("span"))
            )
        )
        return materialize(
            current_findings.groupBy("blob_id").agg(ordered["span"].alias("spans"))
        )

    def _rule_versions(self) -> Column:
        return lit([rule.version for rule in self.rules])


def _table(snapshot: Version, name: str) -> DataFrame:
    return (
        snapshot[name]
        if name in snapshot
        else literal_table(snapshot.store.spark, [], _SCHEMAS[name])
    )


def _content_hash(text: ColumnLike) -> Column:
    return unhex(sha2(encode_utf8(text), 256))


def _matches(rule: SecretRule) -> Column:
    """Extract each ``whole`` match, its ``secret`` and the preceding ``gap`` if the rule is pending for ``text``."""
    text, pattern = col("text"), lit(rule.pattern)
    matches = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )
    return when(
        array_contains("rule_versions", rule.version) & text.rlike(rule.pattern),
        matches,
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Mask the spans. With starts and ends sorted separately, keep only text between each end and the next start."""
    gaps = arrays_zip(
        concat(array(lit(0)), sort_array(spans["end"])).alias("start"),
        array_append(spans["start"], length(text)).alias("end"),
    )
    unmasked = F.filter(
        gaps, lambda gap, i: (gap["start"] < gap["end"]) | i.isin(0, size(spans))
    )
    # Wrap in a single-element array so the text is chunked once per row instead of once per span.
    chunked = array(regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0))
    segments = transform(
        chunked,
        lambda chunks: transform(
            unmasked, lambda gap: _substring_from_chunks(chunks, gap.start, gap.end)
        ),
    )
    return array_join(segments[0], mask)


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from chunks, since ``substring`` on the full text would scan from the start on every call."""
    first_chunk, last_chunk = (
        floor(offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
    )
    covering_text = array_join(
        transform(sequence(first_chunk, last_chunk), lambda i: get(chunks, i)), ""
    )
    return substring(covering_text, start % _CHUNK_CHARS + 1, end - start)

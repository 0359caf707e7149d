"""Incrementally scan every version of every file for secrets, without rescanning identical content.

Texts are content-addressed by their SHA-256, the *blob*. The ledger is a Parquet directory that records which rule
versions each blob has been scanned with and where they matched; it never stores the secrets themselves. A run scans
only the (blob, rule version) pairs missing from the ledger, appends them, and joins the findings back to all paths.

Each ledger row stores a scan together with its findings, and findings are deduplicated on read. A failed run or
concurrent runs may therefore repeat work, but never lose or duplicate a finding.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    inline,
    lower,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from doorstep.llm.columns import text_or_empty
from doorstep.llm.secret_rules import RULES, SecretRule
from doorstep.llm.tasks import Columns, map_texts, iter_rows
from doorstep.operators.joins import lookup_join
from doorstep.storage.scratch import ScratchDir, materialize

_FINDING_SCHEMA = "struct<start: int, end: int, kind: string, rule_version: string>"
_LEDGER_SCHEMA = (
    f"blob binary, rule_versions array<string>, findings array<{_FINDING_SCHEMA}>"
)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per ``blob`` scan, with the ``rule_versions`` applied and ``findings``. Empty for a new folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    return spark.read.schema(_LEDGER_SCHEMA).parquet(folder)


def _find_pending_blobs(
    blob_refs: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each ``blob`` that needs scanning, its pending ``rules`` (indices), and one ``place`` (path hash)."""
    is_scanned = [
        bool_or(array_contains("rule_versions", rule.version)) for rule in rules
    ]
    pending_rules = array_compact(
        array(*[when(flag, None).otherwise(i) for i, flag in enumerate(is_scanned)])
    )
    combined = blob_refs.select("blob", "place").unionByName(
        ledger.drop("findings"), allowMissingColumns=True
    )
    blobs = combined.groupBy("blob").agg(
        F.min("place").alias("place"), pending_rules.cast("array<int>").alias("rules")
    )
    return blobs.filter("place IS NOT NULL AND size(rules) > 0")


def _scan_batch(rules: Sequence[SecretRule], batch: pa.RecordBatch) -> Columns:
    versions = [rule.version for rule in rules]
    applied_versions, findings = [], []
    for text, rule_indices in iter_rows(batch, "text", "rules"):
        applied_versions.append([versions[i] for i in rule_indices])
        findings.append(
            [
                (*span, rules[i].kind, versions[i])
                for i in rule_indices
                for span in rules[i].spans(text)
            ]
        )
    return batch["blob"], applied_versions, findings


def _current_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    findings = ledger.select("blob", inline("findings")).filter(
        col("rule_version").isin([r.version for r in rules])
    )
    return findings.groupBy("blob").agg(
        sort_array(collect_set(struct("start", "end", "kind"))).alias("findings")
    )


def scan_secrets(
    versions: DataFrame,
    ledger_folder: str,
    path: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Scan any unscanned ``text`` in ``versions``, update the ledger, and return the findings for each row.

    ``path`` lists the columns that locate a text, such as repository, file and commit. Returns one row per input row
    with those columns as the struct ``path``, the ``blob`` in hex, and ``findings`` sorted by their fields ``start``,
    ``end`` (code points, end exclusive) and ``kind``. Only findings from the given ``rules`` are included.

    Null text is treated as empty. Paths are passed through, so they may be null or duplicated. Texts may be any
    length, other columns are ignored, and empty input gives empty output.
    """
    spark = versions.sparkSession
    texts = versions.select(
        struct(*path).alias("path"),
        xxhash64(*path).alias("place"),
        unhex(sha2(text_or_empty(), 256)).alias("blob"),
        text_or_empty().alias("text"),
    )
    blob_refs = materialize(texts.drop("text"))
    with ScratchDir(spark) as scratch:
        pending = scratch.store(
            _find_pending_blobs(blob_refs, read_ledger(spark, ledger_folder), rules)
        )
        if not pending.isEmpty():
            # Including place in the join key avoids skew on common blobs, and only one copy of each is scanned.
            unscanned = (
                texts.drop("path")
                .join(pending, ["blob", "place"])
                .dropDuplicates(["blob", "place"])
            )
            map_texts(
                unscanned, partial(_scan_batch, rules), _LEDGER_SCHEMA
            ).write.mode("append").parquet(ledger_folder)
    with_findings = lookup_join(
        blob_refs, _current_findings(read_ledger(spark, ledger_folder), rules), ["blob"]
    )
    return with_findings.select(
        "path",
        lower(F.hex("blob")).alias("blob"),
        coalesce("findings", array()).alias("findings"),
    )

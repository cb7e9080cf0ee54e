"""Keyword audit reports and the audit job, as functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import text_audit
from shoplens.sources import tables
from shoplens.sources.storage import fresh_folder


def _audit(spark: SparkSession, folder: str) -> DataFrame:
    return text_audit.audited(tables.read_table(spark, folder, "audit_requests"), tables.read_table(spark, folder, "stop_words"))


def text_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return text_audit.text_tokens(tables.read_table(spark, folder, "audit_requests"), tables.read_table(spark, folder, "stop_words"))


def phrase_matches(spark: SparkSession, folder: str) -> DataFrame:
    return text_audit.phrase_matches(_audit(spark, folder))


def keyword_density(spark: SparkSession, folder: str) -> DataFrame:
    return text_audit.keyword_density(_audit(spark, folder))


def keyword_errors(spark: SparkSession, folder: str) -> DataFrame:
    return text_audit.keyword_errors(_audit(spark, folder))


def text_audit_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Answer every audit request: write keyword results and page reports, return the reports."""
    out = out_dir or fresh_folder(spark, "text_audit_run")
    audit = _audit(spark, folder)
    # Texts are tokenised and searched once; the compact per-keyword rows are
    # written and every output is derived from them.
    text_audit.keyword_results(audit).write.mode("overwrite").parquet(f"{out}/keyword_results")
    results = spark.read.parquet(f"{out}/keyword_results")
    text_audit.keyword_density(audit, results).write.mode("overwrite").parquet(f"{out}/keyword_density")
    text_audit.keyword_errors(audit, results).write.mode("overwrite").parquet(f"{out}/keyword_errors")
    text_audit.page_report(audit, results).write.mode("overwrite").parquet(f"{out}/page_report")
    return spark.read.parquet(f"{out}/page_report")

"""The daily quality audit: every check over the layers, and the rolled-up report."""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelflow.operators.quality import (
    check_completeness, check_consistency, check_duplicate_keys, check_rule_suite, quality_report,
)
from reelflow.sources.sinks import write_table


def result_or_none(build: Callable[[], DataFrame]) -> DataFrame | None:
    """A check's result, or None when a table it needs cannot be read."""
    try:
        df = build()
        df.schema  # resolves the plan, so a missing table shows here
        return df
    except AnalysisException:
        return None


def quality_audit(spark: SparkSession, staging: Callable[[], DataFrame], core: Callable[[], DataFrame],
                  history: Callable[[], DataFrame], out_dir: str) -> DataFrame:
    """Run completeness, duplicate, consistency and suite checks; write each and the report.

    Tables are passed as loaders so that a missing table turns its group into
    ERROR instead of failing the audit.  The suite is always evaluated.
    """
    results = {
        "completeness": result_or_none(lambda: check_completeness(core())),
        "duplicate_keys": result_or_none(lambda: check_duplicate_keys(core(), history())),
        "consistency": result_or_none(lambda: check_consistency(core())),
        "rule_suite": result_or_none(lambda: check_rule_suite(staging(), core(), history())),
    }
    written = {}
    for name, df in results.items():
        written[name] = write_table(df, f"{out_dir}/{name}") if df is not None else None
    report = quality_report(spark, written["completeness"], written["consistency"], written["rule_suite"])
    return write_table(report.coalesce(1), f"{out_dir}/report")

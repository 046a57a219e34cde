"""The inputs of every analysis, read from one table root.

``DocketData(spark, root)`` reads each table lazily on first use and builds
shared intermediate results (court dimension, global index, assigned judges)
once per instance, so a job that needs several of them plans them together.
Given the path of a stored index, it reads cases from there instead of reducing the
documents again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from docketlens.operators import cases as case_ops
from docketlens.operators import courts as court_ops
from docketlens.operators import judges as judge_ops
from docketlens.operators import scope as scope_ops
from docketlens.plans.index_store import read_global_index
from docketlens.sources import tables


class DocketData:
    """Lazy access to the docket tables under ``root`` and shared results."""

    def __init__(self, spark: SparkSession, root: str, index_path: str | None = None):
        self.spark = spark
        self.root = root
        self.index_path = index_path

    # Input tables.
    @cached_property
    def docs(self) -> DataFrame:
        """Case documents with their declared fields."""
        return tables.case_docs(self.spark, self.root)

    @cached_property
    def docs_all(self) -> DataFrame:
        """Case documents with every stored field, undeclared ones included."""
        return tables.case_docs(self.spark, self.root, extra_fields=True)

    @cached_property
    def mentions(self) -> DataFrame:
        return tables.judge_mentions(self.spark, self.root)

    @cached_property
    def crosswalk(self) -> DataFrame:
        return tables.judge_crosswalk(self.spark, self.root)

    @cached_property
    def bios(self) -> DataFrame:
        return tables.judge_bios(self.spark, self.root)

    @cached_property
    def directory(self) -> DataFrame:
        return tables.court_directory(self.spark, self.root)

    @cached_property
    def pending(self) -> DataFrame:
        return tables.pending_caseload(self.spark, self.root)

    @cached_property
    def scope_table(self) -> DataFrame:
        return tables.study_scopes(self.spark, self.root)

    # Shared results.
    @cached_property
    def court_dim(self) -> DataFrame:
        return court_ops.court_dimension(self.directory, self.pending)

    @cached_property
    def index(self) -> DataFrame:
        if self.index_path:
            return read_global_index(self.spark, self.index_path, self.court_dim)
        return case_ops.global_index(self.docs, self.court_dim)

    @cached_property
    def plain_index(self) -> DataFrame:
        """The index without court, docket and party data, which its scan then skips."""
        if self.index_path:
            return self.index.select(*case_ops.PLAIN_COLUMNS)
        return case_ops.latest_versions(case_ops.case_features(self.docs), case_ops.PLAIN_COLUMNS)

    @cached_property
    def pathways(self) -> DataFrame:
        return scope_ops.PATHWAYS.apply(self.index)

    @cached_property
    def settlement(self) -> DataFrame:
        return scope_ops.SETTLEMENT.apply(self.index)

    @cached_property
    def mentions_with_id(self) -> DataFrame:
        return judge_ops.mentions_with_fjc_id(self.mentions, self.crosswalk)

    @cached_property
    def assigned(self) -> DataFrame:
        """Each case's first header-assigned mention, over all mentions."""
        return judge_ops.first_assigned_judge(self.mentions)

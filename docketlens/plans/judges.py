"""Judge analyses: mentions, assigned judges, role counts and as-of commissions.

Corpus-wide results use all mentions; the study results (``study_mentions``,
``judge_profile``, ``settlement_commission_share``) use the settlement cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens import schemas
from docketlens.operators import commissions as commission_ops
from docketlens.operators import flatten
from docketlens.operators import judges as judge_ops
from docketlens.operators import quality
from docketlens.operators import reports
from docketlens.operators.cases import latest_documents
from docketlens.plans.catalog import DocketData
from docketlens.session import scratch_folder
from docketlens.sources import store


def assigned_judge_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Mentions recording a case's assigned judge from the docket header."""
    return judge_ops.assigned_judge_mentions(DocketData(spark, root).mentions)


def countable_judge_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Mentions without the Ambiguous and Inconclusive labels."""
    return judge_ops.countable_judge_mentions(DocketData(spark, root).mentions)


def recode_judge_label(spark: SparkSession, root: str) -> DataFrame:
    """Each mention's label with Article III Judge folded into District Judge."""
    return judge_ops.recode_judge_label(DocketData(spark, root).mentions)


def first_assigned_judge(spark: SparkSession, root: str) -> DataFrame:
    """Each case's first header-assigned judge mention in file order."""
    return DocketData(spark, root).assigned


def distinct_case_judges(spark: SparkSession, root: str) -> DataFrame:
    """One countable mention per case and judge, the first in file order."""
    return judge_ops.distinct_case_judges(DocketData(spark, root).mentions)


def judge_counts_long(spark: SparkSession, root: str) -> DataFrame:
    """Distinct judges per case and role label."""
    return judge_ops.judge_counts_long(DocketData(spark, root).mentions)


def judge_counts_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per case with its distinct-judge count for each role."""
    return judge_ops.judge_counts_pivot(DocketData(spark, root).mentions)


def mentions_with_fjc_id(spark: SparkSession, root: str) -> DataFrame:
    """Each mention with its judge's biography id."""
    return DocketData(spark, root).mentions_with_id


def commission_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Each mention marked eligible or not for a district commission lookup."""
    return judge_ops.commission_eligibility(DocketData(spark, root).mentions_with_id)


def mentions_in_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Mentions of the pathways cohort's cases."""
    data = DocketData(spark, root)
    return judge_ops.mentions_in_cases(data.mentions, data.pathways).select("line_no", "ucid")


def mention_orphans(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Mentions naming an unknown case, no judge or an unknown judge.

    They are kept in a quarantine table at ``out_path`` (default: a new folder in
    the shared scratch space); the mention table stays as it is.
    """
    data = DocketData(spark, root)
    path = out_path or scratch_folder(spark, "mention-quarantine")
    store.write_table(quality.mention_orphans(data.mentions, data.docs, data.crosswalk), path)
    return store.read_table(spark, path)


def judge_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Judges with different role labels in one case, with the label that counts."""
    return judge_ops.judge_label_conflicts(DocketData(spark, root).mentions)


def judge_docket_activity(spark: SparkSession, root: str) -> DataFrame:
    """When each judge acted on a case's docket, and whether the assigned judge did so last."""
    data = DocketData(spark, root)
    entries = flatten.docket_entries(latest_documents(data.docs))
    return judge_ops.judge_docket_activity(data.mentions, entries, data.assigned)


def unlinked_mention_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Biographies that carry the name in a mention whose judge cannot be looked up."""
    data = DocketData(spark, root)
    return judge_ops.unlinked_mention_candidates(data.mentions, data.crosswalk, data.bios)


def assigned_with_last_entry(spark: SparkSession, root: str) -> DataFrame:
    """Each case's assigned judge with the case's last docket entry date."""
    data = DocketData(spark, root)
    return (data.assigned
            .join(data.index.select("ucid", "last_entry_date"), on="ucid", how="left")
            .select("ucid", "line_no", "sjid", "judge_label", "last_entry_date"))


def _assigned_with_id(assigned: DataFrame, data: DocketData) -> DataFrame:
    xwalk = data.crosswalk.where(F.col("sjid").isNotNull()).select(
        "sjid", F.col("nid").alias("fjc_nid"))
    return assigned.join(xwalk, on="sjid", how="left")


def assigned_with_biography(spark: SparkSession, root: str) -> DataFrame:
    """Each case's assigned judge with that judge's biography."""
    data = DocketData(spark, root)
    bios = data.bios.select(F.col("nid").alias("fjc_nid"),
                            *[F.col(f).alias(f"fjc_{f}") for f in
                              ("first_name", "last_name", "birth_year", "gender")])
    return (_assigned_with_id(data.assigned, data)
            .join(bios, on="fjc_nid", how="left")
            .select("ucid", "fjc_nid", "fjc_first_name", "fjc_last_name", "fjc_birth_year",
                    "fjc_gender"))


def assigned_commissions(assigned: DataFrame, cases: DataFrame, data: DocketData) -> DataFrame:
    """Assigned judges with ids, the case's last entry date and the as-of commission."""
    with_dates = (_assigned_with_id(assigned, data)
                  .join(cases.select("ucid", "last_entry_date"), on="ucid", how="left"))
    return commission_ops.commission_as_of(with_dates, data.bios).select(
        "ucid", "judge_label", "sjid", "fjc_nid", *commission_ops.COMMISSION_COLUMN_NAMES)


def commission_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The district-court slot each assigned judge held at the case's last entry."""
    data = DocketData(spark, root)
    return assigned_commissions(data.assigned, data.index, data).select(
        "ucid", "fjc_position_used", "fjc_commission_date")


def commission_attributes(spark: SparkSession, root: str) -> DataFrame:
    """The chosen commission's fields and the judge's biography per assigned judge."""
    data = DocketData(spark, root)
    return assigned_commissions(data.assigned, data.index, data).select(
        "ucid", *commission_ops.COMMISSION_COLUMN_NAMES)


def assigned_with_commission(spark: SparkSession, root: str) -> DataFrame:
    """Each case's assigned judge and that judge's as-of commission on one row."""
    data = DocketData(spark, root)
    return assigned_commissions(data.assigned, data.index, data)


def profile(counts: DataFrame, commissions: DataFrame) -> DataFrame:
    """Role counts per case with the assigned judge and commission (counts drive)."""
    return counts.join(commissions, on="ucid", how="left").select(*schemas.JUDGE_PROFILE_COLUMNS)


def counts_with_assigned(spark: SparkSession, root: str) -> DataFrame:
    """Corpus-wide judge profile over all mentions."""
    data = DocketData(spark, root)
    counts = judge_ops.judge_counts_pivot(data.mentions)
    return profile(counts, assigned_commissions(data.assigned, data.index, data))


def study_mentions_of(data: DocketData, cohort: DataFrame) -> DataFrame:
    """Mentions of ``cohort``'s cases with their judges' biography ids."""
    return judge_ops.mentions_with_fjc_id(
        judge_ops.mentions_in_cases(data.mentions, cohort), data.crosswalk)


def judge_profile_of(data: DocketData, cohort: DataFrame, study_mentions: DataFrame) -> DataFrame:
    """The judge profile of a study from its cohort and its mentions."""
    counts = judge_ops.judge_counts_pivot(study_mentions)
    assigned = judge_ops.first_assigned_judge(study_mentions)
    commissions = assigned_commissions(assigned, cohort, data)
    return profile(counts, commissions)


def study_mentions(spark: SparkSession, root: str) -> DataFrame:
    """The settlement study's mentions with each judge's biography id."""
    data = DocketData(spark, root)
    return study_mentions_of(data, data.settlement)


def judge_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per settlement case: judges by role, assigned judge and as-of commission."""
    data = DocketData(spark, root)
    return judge_profile_of(data, data.settlement, study_mentions_of(data, data.settlement))


def settlement_commission_share(spark: SparkSession, root: str) -> DataFrame:
    """Per court, the share of settlement cases whose assigned judge was commissioned."""
    data = DocketData(spark, root)
    mentions = study_mentions_of(data, data.settlement)
    assigned = judge_ops.first_assigned_judge(mentions)
    commissions = assigned_commissions(assigned, data.settlement, data)
    return reports.commission_share(data.settlement, commissions)


def nos_by_appointing_party(spark: SparkSession, root: str) -> DataFrame:
    """Indexed cases by nature of suit and the assigned judge's appointing party."""
    data = DocketData(spark, root)
    return reports.nos_by_appointing_party(
        data.index, assigned_commissions(data.assigned, data.index, data))


def assigned_judge_caseload(spark: SparkSession, root: str) -> DataFrame:
    """Cases, courts and filing span of each assigned judge."""
    data = DocketData(spark, root)
    return reports.assigned_judge_caseload(data.assigned, data.plain_index)


def top_assigned_judges_by_court(spark: SparkSession, root: str) -> DataFrame:
    """The three assigned judges with most cases in each court."""
    data = DocketData(spark, root)
    return reports.top_assigned_judges_by_court(data.assigned, data.plain_index)


def approx_distinct_judges_by_court(spark: SparkSession, root: str) -> DataFrame:
    """Indexed cases with mentions and approximate distinct judges per court."""
    data = DocketData(spark, root)
    return reports.approx_distinct_judges_by_court(data.plain_index, data.mentions)

"""Judge-mention operators: who is assigned to a case, and how many judges by role.

"First" always means lowest ``line_no`` (the mention export's file order), so
every keep-first step is an aggregation (``min_by`` on ``line_no``) that does
not depend on partitioning or arrival order.  Aggregations run a map-side
partial step, so one case or judge holding a large share of all mentions is
reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketlens import schemas

# Extraction method and docket source of a header assignment.
ASSIGNED_METHOD = "assigned_judge"
HEADER_SOURCE = "header_metadata"
# Docket source of a mention in the text of a docket entry.
ENTRY_SOURCE = "line_entry"
# Labels that do not identify a judge's role; such mentions are not counted.
UNCOUNTABLE_LABELS = ("Ambiguous", "Inconclusive")
# The label folded into District Judge for counting.
ARTICLE_III_LABEL = "Article III Judge"
DISTRICT_LABEL = "District Judge"
# Labels whose judges can hold a district-court commission.
COMMISSION_ELIGIBLE_LABELS = ("Nondescript Judge", "Article III Judge", "District Judge")


def assigned_judge_mentions(mentions: DataFrame) -> DataFrame:
    """Mentions recording the assigned judge from the docket header."""
    return (mentions
            .where((F.col("_entity_extraction_method") == ASSIGNED_METHOD)
                   & (F.col("docket_source") == HEADER_SOURCE))
            .select("line_no", "ucid", "sjid", "judge_label"))


def countable_judge_mentions(mentions: DataFrame) -> DataFrame:
    """Drop Ambiguous and Inconclusive labels; null labels stay."""
    label = F.col("judge_label")
    return (mentions.where(label.isNull() | ~label.isin(*UNCOUNTABLE_LABELS))
            .select("line_no", "ucid", "sjid", "judge_label"))


def recoded_label(label=None):
    label = F.col("judge_label") if label is None else label
    return F.when(label == ARTICLE_III_LABEL, F.lit(DISTRICT_LABEL)).otherwise(label)


def recode_judge_label(mentions: DataFrame) -> DataFrame:
    return mentions.select("line_no", recoded_label().alias("judge_label"))


def first_assigned_judge(mentions: DataFrame) -> DataFrame:
    """Per case, the header-assigned mention with the lowest ``line_no``."""
    first = (assigned_judge_mentions(mentions)
             .groupBy("ucid")
             .agg(F.min_by(F.struct("line_no", "sjid", "judge_label"), F.col("line_no"))
                  .alias("m")))
    return first.select("ucid", "m.line_no", "m.sjid", "m.judge_label")


def distinct_case_judges(mentions: DataFrame) -> DataFrame:
    """Per (case, judge) the first countable mention, label recoded.

    All null-``sjid`` mentions of a case form one group.
    """
    first = (countable_judge_mentions(mentions)
             .select("ucid", "sjid", "line_no", recoded_label().alias("judge_label"))
             .groupBy("ucid", "sjid")
             .agg(F.min_by(F.struct("judge_label", "line_no"), F.col("line_no")).alias("m")))
    return first.select("ucid", "sjid", "m.judge_label", "m.line_no")


def judge_counts_long(mentions: DataFrame) -> DataFrame:
    """Distinct judges per case and role label (null labels drop out)."""
    return (distinct_case_judges(mentions)
            .where(F.col("judge_label").isNotNull())
            .groupBy("ucid", "judge_label")
            .agg(F.count(F.lit(1)).alias("counts")))


def judge_counts_pivot(mentions: DataFrame,
                       labels: tuple[str, ...] = schemas.COUNTED_JUDGE_LABELS) -> DataFrame:
    """One row per case with a ``judge_count_<label>`` column per role.

    The label list is fixed up front, so the schema does not depend on the
    data and no job runs to discover labels.  Counting straight from the
    per-judge rows with conditional sums saves the intermediate long table's
    shuffle; cases whose judges all have null labels are absent.
    """
    label = F.col("judge_label")
    per_judge = distinct_case_judges(mentions).where(label.isNotNull())
    counts = [F.count_if(label == F.lit(lbl)).cast("bigint").alias(schemas.judge_count_column(lbl))
              for lbl in labels]
    return per_judge.groupBy("ucid").agg(*counts)


def mentions_with_fjc_id(mentions: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Each mention with its biography id; null sjids never match.

    ``crosswalk`` must be the de-duplicated map (one row per sjid).
    """
    xwalk = crosswalk.where(F.col("sjid").isNotNull()).select(
        "sjid", F.col("nid").alias("fjc_nid"))
    return (mentions.join(xwalk, on="sjid", how="left")
            .select("line_no", "ucid", "judge_label", "_entity_extraction_method",
                    "docket_source", "sjid", "fjc_nid"))


def commission_eligibility(mentions_with_id: DataFrame) -> DataFrame:
    """Mark mentions whose judge may get a district commission lookup."""
    eligible = F.coalesce(F.col("judge_label").isin(*COMMISSION_ELIGIBLE_LABELS)
                          & F.col("fjc_nid").isNotNull(), F.lit(False))
    return mentions_with_id.select("line_no", "judge_label", "fjc_nid",
                                   eligible.alias("eligible"))


def mentions_in_cases(mentions: DataFrame, cases: DataFrame) -> DataFrame:
    """Mentions whose ``ucid`` is one of ``cases``' (a semi-join: never duplicates)."""
    return mentions.join(cases.select("ucid"), on="ucid", how="left_semi")


def judge_label_conflicts(mentions: DataFrame) -> DataFrame:
    """Judges with different role labels in one case: the label that counts, and the others."""
    per_judge = (countable_judge_mentions(mentions)
                 .where(F.col("sjid").isNotNull())
                 .select("ucid", "sjid", "line_no", recoded_label().alias("judge_label"))
                 .groupBy("ucid", "sjid")
                 .agg(F.min_by(F.struct("judge_label"), F.col("line_no")).alias("first"),
                      F.collect_set("judge_label").alias("labels")))
    kept = F.col("first.judge_label")
    return (per_judge.where(F.size("labels") > 1)
            .select("ucid", "sjid", kept.alias("kept_label"),
                    F.array_sort(F.array_except("labels", F.array(kept))).alias("dropped_labels")))


def judge_docket_activity(mentions: DataFrame, entries: DataFrame, assigned: DataFrame) -> DataFrame:
    """Per case and judge: the docket entries that mention the judge, and whether they acted last.

    Mentions are reduced to one per entry and judge before they meet the entries, of
    which only positions and dates are read.
    """
    acts = (mentions.where((F.col("docket_source") == ENTRY_SOURCE) & F.col("sjid").isNotNull())
            .select("ucid", "sjid", F.col("docket_index").alias("entry_pos")).distinct())
    per_judge = (acts.join(entries.select("ucid", "entry_pos", "date_filed"), on=["ucid", "entry_pos"])
                 .groupBy("ucid", "sjid")
                 .agg(F.count(F.lit(1)).alias("entries"),
                      F.min("entry_pos").alias("first_pos"), F.max("entry_pos").alias("last_pos"),
                      F.min("date_filed").alias("first_date"), F.max("date_filed").alias("last_date")))
    is_assigned = F.coalesce(F.col("sjid") == F.col("assigned_sjid"), F.lit(False))
    acted_last = F.col("last_pos") == F.max("last_pos").over(Window.partitionBy("ucid"))
    return (per_judge.join(assigned.select("ucid", F.col("sjid").alias("assigned_sjid")), on="ucid", how="left")
            .select(*per_judge.columns, is_assigned.alias("is_assigned"), acted_last.alias("acted_last")))


def _plain_name(text: Column) -> Column:
    """Lower case, with single spaces between words and none at the ends."""
    return F.btrim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))


def unlinked_mention_candidates(mentions: DataFrame, crosswalk: DataFrame,
                                bios: DataFrame) -> DataFrame:
    """Biographies whose first and last name end the text of a mention without a known judge.

    Text and name are joined on their last word, then compared in full.
    """
    last_word = F.substring_index("text", " ", -1)
    unlinked = (mentions.join(crosswalk.select("sjid"), on="sjid", how="left_anti")
                .select("line_no", "ucid", _plain_name(F.col("entity_text")).alias("text"))
                .withColumn("word", last_word))
    names = (bios.select("nid", _plain_name(F.concat("first_name", F.lit(" "), "last_name")).alias("name"))
             .where("name != ''").withColumn("word", F.substring_index("name", " ", -1)))
    fitting = unlinked.join(names, on="word").where(
        F.concat(F.lit(" "), "text").endswith(F.concat(F.lit(" "), "name")))
    return fitting.select("line_no", "ucid", "nid",
                          F.count(F.lit(1)).over(Window.partitionBy("line_no")).alias("candidates"))

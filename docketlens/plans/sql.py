"""Reference SQL (DuckDB dialect) stating what the analyses return.

Each ``*_SQL`` constant computes, over the raw tables registered as views
under their own names, the same result as the analysis of that name, but from
flat rows and in another engine, so the two formulations stay independent.
The tests run both and compare.  The lenient date rule is spelled out once as
an SQL expression builder below and inlined wherever a date text is parsed.
"""

from __future__ import annotations

from docketlens.functions.dates import (MAX_YEAR, MIN_YEAR, MONTH_ABBREVIATIONS,
                                        MONTH_NAMES, TWO_DIGIT_CENTURY_PIVOT)

# Groups: 1-3 yyyy-M-d, 4-6 a/b/yyyy, 7-9 yyyy/M/d, 10-12 month d, yyyy, 13-15 yyyyMMdd,
# 16-18 M/d/yy, 19-22 time.
DATE_PATTERN = (
    r"(?:(\d{4})-(\d{1,2})-(\d{1,2})|(\d{1,2})/(\d{1,2})/(\d{4})|(\d{4})/(\d{1,2})/(\d{1,2})"
    r"|([A-Za-z]+) (\d{1,2}), (\d{4})|(\d{4})(\d{2})(\d{2})|(\d{1,2})/(\d{1,2})/(\d{2}))"
    r"(?:[ T](\d{1,2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?)?")


def _sql_list(values) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


def lenient_ts_sql(expr: str) -> str:
    """DuckDB expression: the lenient timestamp of text ``expr`` (NULL if none)."""
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"

    names = "[" + ", ".join(f"'g{i}'" for i in range(1, 23)) + "]"

    def g(i: int) -> str:
        return f"regexp_extract({t}, '^{DATE_PATTERN}$', {names}).g{i}"

    def n(i: int) -> str:
        return f"TRY_CAST(NULLIF({g(i)}, '') AS BIGINT)"

    month_name = (f"COALESCE(NULLIF(list_position({_sql_list(MONTH_NAMES)}, lower({g(10)})), 0), "
                  f"NULLIF(list_position({_sql_list(MONTH_ABBREVIATIONS)}, lower({g(10)})), 0))")
    yy = n(18)

    def pick(iso, slash, year_first, named, compact, short):
        return (f"(CASE WHEN {g(1)} <> '' THEN {iso} WHEN {g(4)} <> '' THEN {slash} "
                f"WHEN {g(7)} <> '' THEN {year_first} WHEN {g(10)} <> '' THEN {named} "
                f"WHEN {g(13)} <> '' THEN {compact} WHEN {g(16)} <> '' THEN {short} END)")

    year = pick(n(1), n(6), n(7), n(12), n(13),
                f"(CASE WHEN {yy} >= {TWO_DIGIT_CENTURY_PIVOT} THEN {yy} + 1900 ELSE {yy} + 2000 END)")
    month = pick(n(2), n(4), n(8), month_name, n(14), n(16))
    day = pick(n(3), n(5), n(9), n(11), n(15), n(17))
    hh, mi, ss = (f"COALESCE({n(19)}, 0)", f"COALESCE({n(20)}, 0)", f"COALESCE({n(21)}, 0)")
    micros = f"COALESCE(TRY_CAST(NULLIF(rpad({g(22)}, 6, '0'), '000000') AS BIGINT), 0)"

    def make(y, m, d):
        return (f"TRY(make_timestamp({y}, {m}, {d}, {hh}, {mi}, {ss}::DOUBLE) "
                f"+ to_microseconds({micros}))")

    return (f"(CASE WHEN regexp_full_match({t}, '{DATE_PATTERN}') "
            f"AND {year} BETWEEN {MIN_YEAR} AND {MAX_YEAR} "
            f"THEN COALESCE({make(year, month, day)}, "
            f"CASE WHEN {g(4)} <> '' THEN {make(n(6), n(5), n(4))} END) END)")


def lenient_date_sql(expr: str) -> str:
    return f"CAST({lenient_ts_sql(expr)} AS DATE)"


# Per-document features, one row per case_docs row.
_DOC_FEATURES = f"""
doc_features AS (
  SELECT ucid, court, case_type,
    {lenient_date_sql('filing_date')} AS filing_date,
    {lenient_date_sql('terminating_date')} AS terminating_date,
    {lenient_ts_sql('download_timestamp')} AS download_timestamp,
    nature_suit, case_flags, case_name, judge,
    {lenient_date_sql('docket[1].date_filed')} AS first_entry_date,
    {lenient_date_sql('docket[-1].date_filed')} AS last_entry_date,
    CAST(COALESCE(len(docket), 0) AS BIGINT) AS num_entries,
    COALESCE(len(list_filter(parties, lambda p: p.name IS NOT NULL AND
      len(list_filter(p.counsel, lambda c: lower(c.name) = lower(p.name))) > 0)) > 0, FALSE)
      AS has_pro_se_party,
    CAST(COALESCE(len(list_filter(parties, lambda p: p.party_type = 'defendant')), 0) AS BIGINT)
      AS num_defendants,
    CAST(COALESCE(len(list_filter(parties, lambda p: p.party_type = 'plaintiff')), 0) AS BIGINT)
      AS num_plaintiffs,
    CAST(COALESCE(len(parties), 0) AS BIGINT) AS num_parties,
    CASE WHEN regexp_extract(nature_suit, '^\\s*(\\S+)', 1) SIMILAR TO '[0-9]+'
      THEN TRY_CAST(regexp_extract(nature_suit, '^\\s*(\\S+)', 1) AS INTEGER) END
      AS nature_suit_code,
    ({lenient_date_sql('terminating_date')} IS NOT NULL
     OR COALESCE(list_contains(case_flags, 'CLOSED'), FALSE)) AS is_closed,
    download_timestamp AS raw_download_timestamp, docket AS raw_docket, parties AS raw_parties
  FROM case_docs
)"""

_COURT_DIM = """
pending AS (
  SELECT regexp_replace(abbreviation, '^\\s+|\\s+$', '', 'g') AS court,
    CASE WHEN trim(civil) SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(trim(civil) AS BIGINT) END
      AS pending_cases_civil,
    CASE WHEN trim(criminal) SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(trim(criminal) AS BIGINT) END
      AS pending_cases_criminal
  FROM pending_caseload
),
court_dim AS (
  SELECT d.abbreviation AS court, d.name AS court_name, d.circuit, d.cardinal AS district,
    p.pending_cases_civil, p.pending_cases_criminal
  FROM court_directory d
  LEFT JOIN (SELECT * FROM pending QUALIFY row_number() OVER (PARTITION BY court) = 1) p
    ON p.court = d.abbreviation
)"""

_GLOBAL_INDEX = f"""{_DOC_FEATURES},
{_COURT_DIM},
latest AS (
  SELECT * FROM doc_features
  QUALIFY row_number() OVER (PARTITION BY ucid ORDER BY download_timestamp DESC NULLS LAST,
    court DESC NULLS LAST, case_type DESC NULLS LAST, filing_date DESC NULLS LAST,
    terminating_date DESC NULLS LAST, nature_suit DESC NULLS LAST, case_flags DESC NULLS LAST,
    case_name DESC NULLS LAST, judge DESC NULLS LAST, first_entry_date DESC NULLS LAST,
    last_entry_date DESC NULLS LAST, num_entries DESC, has_pro_se_party DESC,
    num_defendants DESC, num_plaintiffs DESC, num_parties DESC,
    nature_suit_code DESC NULLS LAST, is_closed DESC) = 1
),
global_index AS (
  SELECT l.ucid, l.court, l.case_type, l.filing_date, l.terminating_date, l.download_timestamp,
    l.nature_suit, l.case_flags, l.case_name, l.judge, l.first_entry_date, l.last_entry_date,
    l.num_entries, l.has_pro_se_party, l.num_defendants, l.num_plaintiffs, l.num_parties,
    l.nature_suit_code, l.is_closed,
    c.court_name, c.circuit, c.district, c.pending_cases_civil, c.pending_cases_criminal
  FROM latest l LEFT JOIN court_dim c ON c.court = l.court
)"""

_NOS_PATHWAYS = "(422, 423, 462, 463, 465, 510, 530, 535, 540, 560, 861, 862, 863, 864, 865)"
_NOS_SETTLEMENT = "(220, 422, 423, 462, 463, 465, 510, 530, 535, 540, 560, 861, 862, 863, 864, 865)"

_COHORTS = f"""{_GLOBAL_INDEX},
pathways AS (
  SELECT * FROM global_index WHERE case_type = 'cv'
    AND filing_date BETWEEN DATE '2016-01-01' AND DATE '2017-12-31'
    AND (nature_suit_code IS NULL OR nature_suit_code NOT IN {_NOS_PATHWAYS})
),
settlement AS (
  SELECT * FROM global_index WHERE case_type = 'cv'
    AND filing_date BETWEEN DATE '2016-01-01' AND DATE '2017-12-31' AND is_closed
    AND (nature_suit_code IS NULL OR nature_suit_code NOT IN {_NOS_SETTLEMENT})
)"""

_MENTIONS = """
xwalk AS (SELECT DISTINCT sjid, nid FROM judge_crosswalk WHERE sjid IS NOT NULL),
first_assigned AS (
  SELECT ucid, line_no, sjid, judge_label FROM judge_mentions
  WHERE _entity_extraction_method = 'assigned_judge' AND docket_source = 'header_metadata'
  QUALIFY row_number() OVER (PARTITION BY ucid ORDER BY line_no) = 1
),
case_judges AS (
  SELECT ucid, sjid,
    CASE WHEN judge_label = 'Article III Judge' THEN 'District Judge' ELSE judge_label END
      AS judge_label, line_no
  FROM judge_mentions
  WHERE judge_label IS NULL OR judge_label NOT IN ('Ambiguous', 'Inconclusive')
  QUALIFY row_number() OVER (PARTITION BY ucid, sjid ORDER BY line_no) = 1
),
counts_pivot AS (
  SELECT ucid,
    CAST(count(*) FILTER (WHERE judge_label = 'Bankruptcy Judge') AS BIGINT)
      AS judge_count_bankruptcy_judge,
    CAST(count(*) FILTER (WHERE judge_label = 'District Judge') AS BIGINT)
      AS judge_count_district_judge,
    CAST(count(*) FILTER (WHERE judge_label = 'Magistrate Judge') AS BIGINT)
      AS judge_count_magistrate_judge,
    CAST(count(*) FILTER (WHERE judge_label = 'Nondescript Judge') AS BIGINT)
      AS judge_count_nondescript_judge
  FROM case_judges WHERE judge_label IS NOT NULL GROUP BY ucid
)"""


def _slots_sql() -> str:
    parts = []
    for i in range(1, 6):
        parts.append(
            f"SELECT nid, {i} AS slot, court_type_{i} AS court_type, court_name_{i} AS court_name,"
            f" party_of_appointing_president_{i} AS party,"
            f" {lenient_date_sql(f'commission_date_{i}')} AS commission_date FROM judge_bios")
    return "\nUNION ALL\n".join(parts)


_COMMISSION = f"""
slots AS ({_slots_sql()}),
assigned AS (
  SELECT a.ucid, a.judge_label, a.sjid, x.nid AS fjc_nid, i.last_entry_date
  FROM first_assigned a LEFT JOIN xwalk x ON x.sjid = a.sjid
  LEFT JOIN global_index i ON i.ucid = a.ucid
),
chosen AS (
  SELECT a.ucid, max(s.slot) AS slot
  FROM assigned a JOIN slots s ON s.nid = a.fjc_nid
  WHERE a.judge_label IN ('Nondescript Judge', 'Article III Judge', 'District Judge')
    AND s.court_type = 'U.S. District Court' AND s.commission_date <= a.last_entry_date
  GROUP BY a.ucid
),
commission AS (
  SELECT a.ucid, a.judge_label, a.sjid, a.fjc_nid,
    s.court_type AS fjc_court_type, s.court_name AS fjc_court_name,
    s.party AS fjc_party_of_appointing_pres, s.commission_date AS fjc_commission_date,
    CAST(c.slot AS INTEGER) AS fjc_position_used,
    CASE WHEN c.slot IS NOT NULL THEN b.first_name END AS fjc_first_name,
    CASE WHEN c.slot IS NOT NULL THEN b.middle_name END AS fjc_middle_name,
    CASE WHEN c.slot IS NOT NULL THEN b.last_name END AS fjc_last_name,
    CASE WHEN c.slot IS NOT NULL THEN b.suffix END AS fjc_suffix,
    CASE WHEN c.slot IS NOT NULL THEN b.birth_year END AS fjc_birth_year,
    CASE WHEN c.slot IS NOT NULL THEN b.gender END AS fjc_gender,
    CASE WHEN c.slot IS NOT NULL THEN b.race_or_ethnicity END AS fjc_race_or_ethnicity
  FROM assigned a LEFT JOIN chosen c ON c.ucid = a.ucid
  LEFT JOIN slots s ON s.nid = a.fjc_nid AND s.slot = c.slot
  LEFT JOIN judge_bios b ON b.nid = a.fjc_nid
)"""

_PROFILE_COLUMNS = """p.ucid, p.judge_count_bankruptcy_judge, p.judge_count_district_judge,
  p.judge_count_magistrate_judge, p.judge_count_nondescript_judge, c.judge_label, c.sjid,
  c.fjc_nid, c.fjc_court_type, c.fjc_court_name, c.fjc_party_of_appointing_pres,
  c.fjc_commission_date, c.fjc_position_used, c.fjc_first_name, c.fjc_middle_name,
  c.fjc_last_name, c.fjc_suffix, c.fjc_birth_year, c.fjc_gender, c.fjc_race_or_ethnicity"""


GLOBAL_INDEX_SQL = f"WITH {_GLOBAL_INDEX} SELECT * FROM global_index"

PARSE_DATES_LENIENT_SQL = f"""
SELECT ucid, download_timestamp, {lenient_date_sql('filing_date')} AS filing_date,
  {lenient_date_sql('terminating_date')} AS terminating_date,
  {lenient_ts_sql('download_timestamp')} AS download_ts
FROM case_docs"""

DOCKET_DATE_BOUNDS_SQL = f"""WITH {_DOC_FEATURES}
SELECT ucid, raw_download_timestamp AS download_timestamp, first_entry_date, last_entry_date
FROM doc_features"""

DOCKET_ENTRY_COUNT_SQL = f"""WITH {_DOC_FEATURES}
SELECT ucid, raw_download_timestamp AS download_timestamp, num_entries FROM doc_features"""

PRO_SE_FLAG_SQL = f"""WITH {_DOC_FEATURES}
SELECT ucid, raw_download_timestamp AS download_timestamp, has_pro_se_party FROM doc_features"""

PARTY_COUNTS_SQL = f"""WITH {_DOC_FEATURES}
SELECT ucid, raw_download_timestamp AS download_timestamp, num_defendants, num_plaintiffs,
  num_parties FROM doc_features"""

NATURE_SUIT_CODE_SQL = f"""WITH {_DOC_FEATURES}
SELECT ucid, raw_download_timestamp AS download_timestamp, nature_suit, nature_suit_code
FROM doc_features"""

CLOSED_FLAG_SQL = f"""
SELECT ucid, download_timestamp,
  ({lenient_date_sql('terminating_date')} IS NOT NULL
   OR COALESCE(list_contains(case_flags, 'CLOSED'), FALSE)) AS is_closed
FROM case_docs"""

DROP_CASE_PAYLOAD_SQL = """
SELECT ucid, court, case_type, filing_date, terminating_date, download_timestamp, nature_suit,
  case_flags, case_name, judge FROM case_docs"""

DISTINCT_CASE_IDS_SQL = "SELECT DISTINCT ucid FROM case_docs"

COURT_DIMENSION_SQL = f"WITH {_COURT_DIM} SELECT * FROM court_dim"

CASES_WITH_COURTS_SQL = f"""WITH {_GLOBAL_INDEX}
SELECT ucid, court, court_name, circuit, district, pending_cases_civil, pending_cases_criminal
FROM global_index"""

UNKNOWN_COURTS_SQL = f"""WITH {_GLOBAL_INDEX}
SELECT court, count(*) AS cases FROM global_index
WHERE court NOT IN (SELECT abbreviation FROM court_directory) GROUP BY court"""

READ_COURT_DIRECTORY_SQL = """
SELECT abbreviation AS court, name AS court_name, circuit, cardinal AS district
FROM court_directory"""

READ_PENDING_CASELOAD_SQL = f"WITH {_COURT_DIM} SELECT * FROM pending"

READ_JUDGE_MENTIONS_SQL = """
SELECT line_no, ucid, sjid, judge_label, _entity_extraction_method, docket_source,
  docket_index, entity_text FROM judge_mentions"""

READ_JUDGE_CROSSWALK_SQL = "SELECT DISTINCT sjid, nid FROM judge_crosswalk"

READ_JUDGE_BIOGRAPHIES_SQL = "SELECT * FROM judge_bios"

NORMALIZE_COLUMN_NAMES_SQL = "SELECT COLUMNS(*) AS 'fjc_\\0' FROM judge_bios"

COMMISSION_SLOTS_SQL = f"""
SELECT * FROM ({_slots_sql().replace('party,', 'party_of_appointing_president,')}
UNION ALL
SELECT nid, 6 AS slot, court_type_6, court_name_6, party_of_appointing_president_6,
  {lenient_date_sql('commission_date_6')} FROM judge_bios)
WHERE court_type IS NOT NULL"""

DOCKET_ENTRIES_SQL = f"""WITH {_GLOBAL_INDEX}
SELECT ucid, CAST(i - 1 AS INTEGER) AS entry_pos,
  {lenient_date_sql('raw_docket[i].date_filed')} AS date_filed, raw_docket[i].ind AS ind,
  raw_docket[i].docket_text AS docket_text
FROM latest, range(1, COALESCE(len(raw_docket), 0) + 1) AS r(i)"""

PARTY_ROWS_SQL = f"""WITH {_GLOBAL_INDEX}
SELECT ucid, CAST(i - 1 AS INTEGER) AS party_pos, raw_parties[i].name AS name,
  raw_parties[i].party_type AS party_type,
  CAST(COALESCE(len(raw_parties[i].counsel), 0) AS INTEGER) AS num_counsel,
  COALESCE(raw_parties[i].name IS NOT NULL AND len(list_filter(raw_parties[i].counsel,
    lambda c: lower(c.name) = lower(raw_parties[i].name))) > 0, FALSE) AS own_counsel
FROM latest, range(1, COALESCE(len(raw_parties), 0) + 1) AS r(i)"""

CASE_COUNTS_BY_COURT_YEAR_SQL = f"""WITH {_GLOBAL_INDEX}
SELECT court, CAST(year(filing_date) AS INTEGER) AS filing_year, case_type,
  count(*) AS cases, count(*) FILTER (WHERE is_closed) AS closed_cases,
  count(*) FILTER (WHERE has_pro_se_party) AS pro_se_cases
FROM global_index GROUP BY ALL"""

PRO_SE_RATE_BY_COURT_SQL = f"""WITH {_GLOBAL_INDEX}
SELECT court, count(*) AS cases, count(*) FILTER (WHERE has_pro_se_party) AS pro_se_cases,
  (count(*) FILTER (WHERE has_pro_se_party))::DOUBLE / count(*) AS pro_se_share
FROM global_index GROUP BY court"""

MONTHLY_FILINGS_ROLLING_SQL = f"""WITH {_GLOBAL_INDEX},
monthly AS (
  SELECT court, CAST(date_trunc('month', filing_date) AS DATE) AS month, count(*) AS filings
  FROM global_index WHERE filing_date IS NOT NULL GROUP BY ALL
)
SELECT m.court, m.month, m.filings, sum(p.filings)::BIGINT AS filings_3m
FROM monthly m JOIN monthly p ON p.court = m.court
  AND p.month BETWEEN m.month - INTERVAL 2 MONTH AND m.month
GROUP BY m.court, m.month, m.filings"""

CASE_DURATION_BY_NOS_SQL = f"""WITH {_GLOBAL_INDEX}
SELECT nature_suit_code, count(*) AS cases,
  avg(terminating_date - filing_date)::DOUBLE AS mean_days,
  median(terminating_date - filing_date)::DOUBLE AS median_days
FROM global_index
WHERE filing_date IS NOT NULL AND terminating_date IS NOT NULL AND nature_suit_code IS NOT NULL
GROUP BY nature_suit_code"""

PATHWAYS_COHORT_SQL = f"WITH {_COHORTS} SELECT * FROM pathways"

SETTLEMENT_COHORT_SQL = f"WITH {_COHORTS} SELECT * FROM settlement"

NOS_HISTOGRAM_SQL = f"""WITH {_COHORTS}
SELECT nature_suit_code, count(*) AS cases FROM settlement
WHERE nature_suit_code IS NOT NULL GROUP BY nature_suit_code"""

SCOPE_CASE_TYPE_SQL = f"WITH {_GLOBAL_INDEX} SELECT ucid, case_type FROM global_index WHERE case_type = 'cr'"

SCOPE_FILING_DATES_SQL = f"""WITH {_GLOBAL_INDEX}
SELECT ucid, filing_date FROM global_index
WHERE filing_date BETWEEN DATE '2016-01-01' AND DATE '2017-12-31'"""

SCOPE_CLOSED_ONLY_SQL = f"WITH {_GLOBAL_INDEX} SELECT ucid, is_closed FROM global_index WHERE is_closed"

SCOPE_EXCLUDE_COURTS_SQL = f"""WITH {_GLOBAL_INDEX}
SELECT ucid, court FROM global_index WHERE court IS NULL OR court <> 'gxwd'"""

SCOPE_EXCLUDE_NOS_SQL = f"""WITH {_GLOBAL_INDEX}
SELECT ucid, nature_suit_code FROM global_index
WHERE nature_suit_code IS NULL OR nature_suit_code NOT IN {_NOS_PATHWAYS}"""

_SCOPE_PAIRS = f"""{_GLOBAL_INDEX},
pairs AS (
  SELECT s.scope_name, g.ucid, g.is_closed, g.nature_suit_code
  FROM study_scopes s JOIN global_index g ON
    (s.case_type IS NULL OR g.case_type = s.case_type)
    AND (s.min_date IS NULL OR g.filing_date >= TRY_CAST(s.min_date AS DATE))
    AND (s.max_date IS NULL OR g.filing_date <= TRY_CAST(s.max_date AS DATE))
    AND (NOT s.closed_only OR g.is_closed)
    AND (g.court IS NULL OR NOT COALESCE(list_contains(s.exclude_courts, g.court), FALSE))
    AND (g.nature_suit_code IS NULL
         OR NOT COALESCE(list_contains(s.exclude_nos_codes, g.nature_suit_code), FALSE))
)"""

SCOPE_PREDICATE_SQL = f"WITH {_SCOPE_PAIRS} SELECT scope_name, ucid FROM pairs"

CASE_INDEX_SQL = f"""WITH {_SCOPE_PAIRS}
SELECT g.* FROM global_index g
WHERE g.ucid IN (SELECT ucid FROM pairs WHERE scope_name = 'labor_closed_2018_2020')"""

COHORT_SIZES_BY_SCOPE_SQL = f"""WITH {_SCOPE_PAIRS}
SELECT s.scope_name, count(p.ucid) AS cases,
  count(p.ucid) FILTER (WHERE p.is_closed) AS closed_cases
FROM study_scopes s LEFT JOIN pairs p ON p.scope_name = s.scope_name GROUP BY s.scope_name"""

SCOPE_NOS_HISTOGRAM_SQL = f"""WITH {_SCOPE_PAIRS}
SELECT scope_name, nature_suit_code, count(*) AS cases FROM pairs
WHERE nature_suit_code IS NOT NULL GROUP BY ALL"""

SCOPE_CHECKS_SQL = """
WITH unknown AS (
  SELECT DISTINCT scope_name FROM (
    SELECT scope_name, unnest(exclude_courts) AS court FROM study_scopes)
  WHERE court NOT IN (SELECT abbreviation FROM court_directory)
),
checked AS (
  SELECT scope_name,
    (min_date IS NOT NULL AND NOT (regexp_full_match(min_date, '\\d{4}-\\d{2}-\\d{2}')
                                   AND TRY_CAST(min_date AS DATE) IS NOT NULL))
    OR (max_date IS NOT NULL AND NOT (regexp_full_match(max_date, '\\d{4}-\\d{2}-\\d{2}')
                                      AND TRY_CAST(max_date AS DATE) IS NOT NULL)) AS bad_date,
    COALESCE(TRY_CAST(min_date AS DATE) > TRY_CAST(max_date AS DATE)
             AND regexp_full_match(min_date, '\\d{4}-\\d{2}-\\d{2}')
             AND regexp_full_match(max_date, '\\d{4}-\\d{2}-\\d{2}'), FALSE) AS empty_range,
    scope_name IN (SELECT scope_name FROM unknown) AS unknown_court
  FROM study_scopes
)
SELECT scope_name, list_filter(['bad_date', 'empty_range', 'unknown_court'],
  lambda r, i: [bad_date, empty_range, unknown_court][i]) AS reasons
FROM checked WHERE bad_date OR empty_range OR unknown_court"""

ASSIGNED_JUDGE_MENTIONS_SQL = """
SELECT line_no, ucid, sjid, judge_label FROM judge_mentions
WHERE _entity_extraction_method = 'assigned_judge' AND docket_source = 'header_metadata'"""

COUNTABLE_JUDGE_MENTIONS_SQL = """
SELECT line_no, ucid, sjid, judge_label FROM judge_mentions
WHERE judge_label IS NULL OR judge_label NOT IN ('Ambiguous', 'Inconclusive')"""

RECODE_JUDGE_LABEL_SQL = """
SELECT line_no, CASE WHEN judge_label = 'Article III Judge' THEN 'District Judge'
  ELSE judge_label END AS judge_label FROM judge_mentions"""

FIRST_ASSIGNED_JUDGE_SQL = f"WITH {_MENTIONS} SELECT * FROM first_assigned"

DISTINCT_CASE_JUDGES_SQL = f"WITH {_MENTIONS} SELECT * FROM case_judges"

JUDGE_COUNTS_LONG_SQL = f"""WITH {_MENTIONS}
SELECT ucid, judge_label, count(*) AS counts FROM case_judges
WHERE judge_label IS NOT NULL GROUP BY ALL"""

JUDGE_COUNTS_PIVOT_SQL = f"WITH {_MENTIONS} SELECT * FROM counts_pivot"

MENTIONS_WITH_FJC_ID_SQL = f"""WITH {_MENTIONS}
SELECT m.line_no, m.ucid, m.judge_label, m._entity_extraction_method, m.docket_source, m.sjid,
  x.nid AS fjc_nid
FROM judge_mentions m LEFT JOIN xwalk x ON x.sjid = m.sjid"""

COMMISSION_ELIGIBILITY_SQL = f"""WITH {_MENTIONS}
SELECT m.line_no, m.judge_label, x.nid AS fjc_nid,
  COALESCE(m.judge_label IN ('Nondescript Judge', 'Article III Judge', 'District Judge')
           AND x.nid IS NOT NULL, FALSE) AS eligible
FROM judge_mentions m LEFT JOIN xwalk x ON x.sjid = m.sjid"""

MENTION_ORPHANS_SQL = """
SELECT line_no, ucid, sjid,
  CASE WHEN ucid NOT IN (SELECT ucid FROM case_docs) THEN 'unknown_case'
       WHEN sjid IS NULL THEN 'null_sjid'
       WHEN sjid NOT IN (SELECT sjid FROM judge_crosswalk WHERE sjid IS NOT NULL)
         THEN 'unknown_sjid' END AS problem
FROM judge_mentions
WHERE ucid NOT IN (SELECT ucid FROM case_docs) OR sjid IS NULL
  OR sjid NOT IN (SELECT sjid FROM judge_crosswalk WHERE sjid IS NOT NULL)"""

MENTIONS_IN_COHORT_SQL = f"""WITH {_COHORTS}
SELECT line_no, ucid FROM judge_mentions WHERE ucid IN (SELECT ucid FROM pathways)"""

ASSIGNED_WITH_LAST_ENTRY_SQL = f"""WITH {_GLOBAL_INDEX}, {_MENTIONS}
SELECT a.ucid, a.line_no, a.sjid, a.judge_label, g.last_entry_date
FROM first_assigned a LEFT JOIN global_index g ON g.ucid = a.ucid"""

ASSIGNED_WITH_BIOGRAPHY_SQL = f"""WITH {_MENTIONS}
SELECT a.ucid, x.nid AS fjc_nid, b.first_name AS fjc_first_name, b.last_name AS fjc_last_name,
  b.birth_year AS fjc_birth_year, b.gender AS fjc_gender
FROM first_assigned a LEFT JOIN xwalk x ON x.sjid = a.sjid
LEFT JOIN judge_bios b ON b.nid = x.nid"""

_COMMISSIONS = f"{_GLOBAL_INDEX}, {_MENTIONS}, {_COMMISSION}"

COMMISSION_AS_OF_SQL = f"""WITH {_COMMISSIONS}
SELECT ucid, fjc_position_used, fjc_commission_date FROM commission"""

COMMISSION_ATTRIBUTES_SQL = f"""WITH {_COMMISSIONS}
SELECT * EXCLUDE (judge_label, sjid, fjc_nid) FROM commission"""

ASSIGNED_WITH_COMMISSION_SQL = f"WITH {_COMMISSIONS} SELECT * FROM commission"

COUNTS_WITH_ASSIGNED_SQL = f"""WITH {_COMMISSIONS}
SELECT {_PROFILE_COLUMNS} FROM counts_pivot p LEFT JOIN commission c ON c.ucid = p.ucid"""

# A study's profile is the profile of its cases.
BUILD_ALL_STUDIES_SQL = f"""
SELECT s.scope_name, p.* FROM ({SCOPE_PREDICATE_SQL}) s JOIN ({COUNTS_WITH_ASSIGNED_SQL}) p ON p.ucid = s.ucid"""

STUDY_REGISTRY_SQL = f"""
WITH pairs AS ({SCOPE_PREDICATE_SQL}), names AS (SELECT scope_name FROM study_scopes), sizes AS (
  SELECT scope_name, 'case_index' AS table_name, ucid FROM pairs
  UNION ALL SELECT p.scope_name, 'judges', m.ucid FROM judge_mentions m JOIN pairs p ON p.ucid = m.ucid
  UNION ALL SELECT p.scope_name, 'processed_judges', c.ucid FROM ({JUDGE_COUNTS_PIVOT_SQL}) c JOIN pairs p ON p.ucid = c.ucid)
SELECT n.scope_name, t.table_name, count(s.ucid) AS rows, count(DISTINCT s.ucid) AS cases
FROM names n CROSS JOIN (VALUES ('case_index'), ('judges'), ('processed_judges')) t(table_name)
LEFT JOIN sizes s ON s.scope_name = n.scope_name AND s.table_name = t.table_name GROUP BY ALL"""

NOS_BY_APPOINTING_PARTY_SQL = f"""WITH {_COMMISSIONS}
SELECT g.nature_suit_code, c.fjc_party_of_appointing_pres, count(*) AS cases
FROM global_index g JOIN commission c ON c.ucid = g.ucid
WHERE c.fjc_party_of_appointing_pres IS NOT NULL AND g.nature_suit_code IS NOT NULL
GROUP BY ALL"""

ASSIGNED_JUDGE_CASELOAD_SQL = f"""WITH {_GLOBAL_INDEX}, {_MENTIONS}
SELECT a.sjid, count(*) AS cases, count(DISTINCT g.court) AS courts,
  min(g.filing_date) AS first_filing, max(g.filing_date) AS last_filing
FROM first_assigned a JOIN global_index g ON g.ucid = a.ucid
WHERE a.sjid IS NOT NULL GROUP BY a.sjid"""

TOP_ASSIGNED_JUDGES_BY_COURT_SQL = f"""WITH {_GLOBAL_INDEX}, {_MENTIONS},
per_judge AS (
  SELECT g.court, a.sjid, count(*) AS cases
  FROM global_index g JOIN first_assigned a ON a.ucid = g.ucid
  WHERE a.sjid IS NOT NULL GROUP BY ALL
)
SELECT court, CAST(rank AS INTEGER) AS rank, sjid, cases FROM (
  SELECT *, row_number() OVER (PARTITION BY court ORDER BY cases DESC, sjid) AS rank
  FROM per_judge) WHERE rank <= 3"""

APPROX_DISTINCT_JUDGES_BY_COURT_SQL = f"""WITH {_GLOBAL_INDEX}
SELECT g.court, count(DISTINCT g.ucid) AS cases, count(DISTINCT m.sjid) AS distinct_judges
FROM judge_mentions m JOIN global_index g ON g.ucid = m.ucid GROUP BY g.court"""

_STUDY = f"""{_COHORTS}, {_MENTIONS},
study AS (
  SELECT m.line_no, m.ucid, m.judge_label, m._entity_extraction_method, m.docket_source, m.sjid,
    x.nid AS fjc_nid
  FROM judge_mentions m LEFT JOIN xwalk x ON x.sjid = m.sjid
  WHERE m.ucid IN (SELECT ucid FROM settlement)
),
study_assigned AS (
  SELECT ucid, line_no, sjid, judge_label, fjc_nid FROM study
  WHERE _entity_extraction_method = 'assigned_judge' AND docket_source = 'header_metadata'
  QUALIFY row_number() OVER (PARTITION BY ucid ORDER BY line_no) = 1
),
study_judges AS (
  SELECT ucid, sjid,
    CASE WHEN judge_label = 'Article III Judge' THEN 'District Judge' ELSE judge_label END
      AS judge_label
  FROM study WHERE judge_label IS NULL OR judge_label NOT IN ('Ambiguous', 'Inconclusive')
  QUALIFY row_number() OVER (PARTITION BY ucid, sjid ORDER BY line_no) = 1
),
study_counts AS (
  SELECT ucid,
    CAST(count(*) FILTER (WHERE judge_label = 'Bankruptcy Judge') AS BIGINT)
      AS judge_count_bankruptcy_judge,
    CAST(count(*) FILTER (WHERE judge_label = 'District Judge') AS BIGINT)
      AS judge_count_district_judge,
    CAST(count(*) FILTER (WHERE judge_label = 'Magistrate Judge') AS BIGINT)
      AS judge_count_magistrate_judge,
    CAST(count(*) FILTER (WHERE judge_label = 'Nondescript Judge') AS BIGINT)
      AS judge_count_nondescript_judge
  FROM study_judges WHERE judge_label IS NOT NULL GROUP BY ucid
),
slots AS ({_slots_sql()}),
study_chosen AS (
  SELECT a.ucid, max(s.slot) AS slot
  FROM study_assigned a JOIN settlement c ON c.ucid = a.ucid JOIN slots s ON s.nid = a.fjc_nid
  WHERE a.judge_label IN ('Nondescript Judge', 'Article III Judge', 'District Judge')
    AND s.court_type = 'U.S. District Court' AND s.commission_date <= c.last_entry_date
  GROUP BY a.ucid
),
study_commission AS (
  SELECT a.ucid, a.judge_label, a.sjid, a.fjc_nid,
    s.court_type AS fjc_court_type, s.court_name AS fjc_court_name,
    s.party AS fjc_party_of_appointing_pres, s.commission_date AS fjc_commission_date,
    CAST(c.slot AS INTEGER) AS fjc_position_used,
    CASE WHEN c.slot IS NOT NULL THEN b.first_name END AS fjc_first_name,
    CASE WHEN c.slot IS NOT NULL THEN b.middle_name END AS fjc_middle_name,
    CASE WHEN c.slot IS NOT NULL THEN b.last_name END AS fjc_last_name,
    CASE WHEN c.slot IS NOT NULL THEN b.suffix END AS fjc_suffix,
    CASE WHEN c.slot IS NOT NULL THEN b.birth_year END AS fjc_birth_year,
    CASE WHEN c.slot IS NOT NULL THEN b.gender END AS fjc_gender,
    CASE WHEN c.slot IS NOT NULL THEN b.race_or_ethnicity END AS fjc_race_or_ethnicity
  FROM study_assigned a LEFT JOIN study_chosen c ON c.ucid = a.ucid
  LEFT JOIN slots s ON s.nid = a.fjc_nid AND s.slot = c.slot
  LEFT JOIN judge_bios b ON b.nid = a.fjc_nid
)"""

STUDY_MENTIONS_SQL = f"WITH {_STUDY} SELECT * FROM study"

JUDGE_PROFILE_SQL = f"""WITH {_STUDY}
SELECT {_PROFILE_COLUMNS} FROM study_counts p LEFT JOIN study_commission c ON c.ucid = p.ucid"""

SETTLEMENT_COMMISSION_SHARE_SQL = f"""WITH {_STUDY}
SELECT s.court, count(*) AS cases, count(c.ucid) AS assigned,
  count(c.fjc_position_used) AS commissioned,
  count(c.fjc_position_used)::DOUBLE / count(*) AS commissioned_share
FROM settlement s LEFT JOIN study_commission c ON c.ucid = s.ucid GROUP BY s.court"""

DUPLICATE_CASE_VERSIONS_SQL = f"""
SELECT ucid, count(*) AS documents, count(DISTINCT c) AS versions,
  max({lenient_ts_sql('download_timestamp')}) AS latest_download
FROM (SELECT ucid, download_timestamp, c FROM case_docs c) GROUP BY ucid HAVING count(*) > 1"""

CASE_QUARANTINE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM case_docs),
r AS (
  SELECT ucid, download_timestamp, list_filter([
    CASE WHEN filing_date IS NOT NULL AND {lenient_date_sql('filing_date')} IS NULL
      THEN 'bad_filing_date' END,
    CASE WHEN terminating_date IS NOT NULL AND {lenient_date_sql('terminating_date')} IS NULL
      THEN 'bad_terminating_date' END,
    CASE WHEN {lenient_ts_sql('download_timestamp')} IS NULL THEN 'bad_download_timestamp' END,
    CASE WHEN docket IS NULL THEN 'null_docket' END,
    CASE WHEN parties IS NULL THEN 'null_parties' END], lambda x: x IS NOT NULL) AS reasons
  FROM d
)
SELECT * FROM r WHERE len(reasons) > 0"""

_SHOWN_EVENTS = "[" + ", ".join(
    f"CASE WHEN regexp_matches(docket_text, '(?i)(^|[^\\p{{L}}\\p{{Nd}}]){event}($|[^\\p{{L}}\\p{{Nd}}])') "
    f"THEN '{event}' END" for event in ("answer", "settlement", "dismissal", "judgment")) + "]"

CASE_EVENT_TIMING_SQL = f"""WITH {_GLOBAL_INDEX},
entries AS (
  SELECT ucid, filing_date, raw_docket[i].date_filed AS date_text,
    raw_docket[i].docket_text AS docket_text
  FROM latest, range(1, COALESCE(len(raw_docket), 0) + 1) AS r(i)
),
shown AS (SELECT ucid, filing_date, date_text, unnest({_SHOWN_EVENTS}) AS event FROM entries),
dated AS (
  SELECT ucid, event, filing_date, {lenient_date_sql('date_text')} AS date_filed
  FROM shown WHERE event IS NOT NULL
)
SELECT ucid, event, count(*) AS entries, min(date_filed) AS first_date,
  CAST(min(date_filed) - any_value(filing_date) AS INTEGER) AS days_from_filing
FROM dated GROUP BY ucid, event"""

JUDGE_LABEL_CONFLICTS_SQL = """
WITH counted AS (
  SELECT ucid, sjid, line_no, CASE WHEN judge_label = 'Article III Judge' THEN 'District Judge'
    ELSE judge_label END AS label
  FROM judge_mentions WHERE sjid IS NOT NULL
    AND (judge_label IS NULL OR judge_label NOT IN ('Ambiguous', 'Inconclusive'))
),
kept AS (
  SELECT ucid, sjid, label AS kept_label FROM counted
  QUALIFY row_number() OVER (PARTITION BY ucid, sjid ORDER BY line_no) = 1
)
SELECT c.ucid, c.sjid, k.kept_label, list(DISTINCT c.label ORDER BY c.label)
  FILTER (WHERE c.label IS NOT NULL AND c.label IS DISTINCT FROM k.kept_label) AS dropped_labels
FROM counted c JOIN kept k ON k.ucid = c.ucid AND k.sjid = c.sjid
GROUP BY c.ucid, c.sjid, k.kept_label HAVING count(DISTINCT c.label) > 1"""

UNLINKED_MENTION_CANDIDATES_SQL = r"""
WITH texts AS (
  SELECT line_no, ucid, trim(regexp_replace(lower(entity_text), '[ \t\r\n]+', ' ', 'g')) AS text
  FROM judge_mentions
  WHERE sjid IS NULL OR sjid NOT IN (SELECT sjid FROM judge_crosswalk WHERE sjid IS NOT NULL)
),
names AS (
  SELECT nid, trim(regexp_replace(lower(first_name || ' ' || last_name), '[ \t\r\n]+', ' ', 'g')) AS name
  FROM judge_bios
)
SELECT line_no, ucid, nid, count(*) OVER (PARTITION BY line_no) AS candidates
FROM texts JOIN names ON name <> '' AND (text = name OR ends_with(text, ' ' || name))"""

PENDING_CASELOAD_SHEET_SQL = f"""
WITH {_COURT_DIM},
lines AS (
  SELECT unnest(string_split(text, chr(13) || chr(10))[6:]) AS line FROM caseload_sheet
),
cells AS (SELECT string_split(line, ',') AS c FROM lines WHERE line <> ''),
sheet AS (
  SELECT trim(c[1], chr(32) || chr(9)) AS court, TRY_CAST(c[2] AS BIGINT) AS pending_cases_civil,
    TRY_CAST(c[3] AS BIGINT) AS pending_cases_criminal FROM cells
),
both_sides AS (
  SELECT *, 1 AS s, 0 AS t FROM sheet UNION ALL SELECT *, 0, 1 FROM pending
)
SELECT court, pending_cases_civil, pending_cases_criminal, CAST(sum(s) AS BIGINT) AS sheet_rows,
  CAST(sum(t) AS BIGINT) AS table_rows
FROM both_sides GROUP BY ALL"""

_PENDING_ON = """g.filing_date <= {day} AND (g.terminating_date > {day} OR (g.terminating_date IS NULL AND NOT g.is_closed))"""

PENDING_CASES_BY_MONTH_SQL = f"""WITH {_GLOBAL_INDEX},
moves AS (
  SELECT court, CAST(date_trunc('month', filing_date) AS DATE) AS month, 1 AS filed, 0 AS terminated
  FROM global_index WHERE filing_date IS NOT NULL
  UNION ALL SELECT court, CAST(date_trunc('month', terminating_date) AS DATE), 0, 1
  FROM global_index WHERE filing_date IS NOT NULL AND terminating_date IS NOT NULL
),
months AS (
  SELECT court, month, sum(filed)::BIGINT AS filed, sum(terminated)::BIGINT AS terminated
  FROM moves GROUP BY court, month
)
SELECT m.court, m.month, m.filed, m.terminated, count(g.ucid) AS pending
FROM months m LEFT JOIN global_index g ON g.court = m.court AND {_PENDING_ON.format(day='last_day(m.month)')}
GROUP BY m.court, m.month, m.filed, m.terminated"""

CASELOAD_COVERAGE_SQL = f"""WITH {_GLOBAL_INDEX},
counts AS (
  SELECT d.court, d.pending_cases_civil, d.pending_cases_criminal,
    count(g.ucid) FILTER (WHERE g.case_type = 'cv') AS indexed_civil,
    count(g.ucid) FILTER (WHERE g.case_type = 'cr') AS indexed_criminal
  FROM court_dim d LEFT JOIN global_index g
    ON g.court = d.court AND {_PENDING_ON.format(day="DATE '2019-09-30'")}
  GROUP BY d.court, d.pending_cases_civil, d.pending_cases_criminal
)
SELECT court, indexed_civil, indexed_criminal, pending_cases_civil, pending_cases_criminal,
  indexed_civil::DOUBLE / NULLIF(pending_cases_civil, 0) AS civil_coverage,
  indexed_criminal::DOUBLE / NULLIF(pending_cases_criminal, 0) AS criminal_coverage
FROM counts"""

CASE_PATHWAYS_SQL = f"""WITH {_COHORTS},
shown AS (
  SELECT l.ucid, r.i AS entry, unnest({_SHOWN_EVENTS.replace('docket_text', 'raw_docket[r.i].docket_text')}) AS event
  FROM latest l, range(1, COALESCE(len(raw_docket), 0) + 1) AS r(i)
),
firsts AS (SELECT ucid, event, min(entry) AS entry FROM shown WHERE event IS NOT NULL GROUP BY ALL),
paths AS (
  SELECT ucid, string_agg(event, ' > ' ORDER BY entry,
    list_position(['answer', 'settlement', 'dismissal', 'judgment'], event)) AS pathway
  FROM firsts GROUP BY ucid
)
SELECT COALESCE(p.pathway, '') AS pathway, count(*) AS cases, count(*) FILTER (WHERE c.is_closed) AS closed_cases,
  median(c.terminating_date - c.filing_date)::DOUBLE AS median_days
FROM pathways c LEFT JOIN paths p ON p.ucid = c.ucid GROUP BY ALL"""

JUDGE_DOCKET_ACTIVITY_SQL = f"""WITH entries AS ({DOCKET_ENTRIES_SQL}), {_MENTIONS},
acts AS (
  SELECT m.ucid, m.sjid, count(DISTINCT e.entry_pos) AS entries, min(e.entry_pos) AS first_pos,
    max(e.entry_pos) AS last_pos, min(e.date_filed) AS first_date, max(e.date_filed) AS last_date
  FROM judge_mentions m JOIN entries e ON e.ucid = m.ucid AND e.entry_pos = m.docket_index
  WHERE m.docket_source = 'line_entry' AND m.sjid IS NOT NULL GROUP BY ALL
)
SELECT a.*, EXISTS (SELECT 1 FROM first_assigned f WHERE f.ucid = a.ucid AND f.sjid = a.sjid) AS is_assigned,
  NOT EXISTS (SELECT 1 FROM acts o WHERE o.ucid = a.ucid AND o.last_pos > a.last_pos) AS acted_last
FROM acts a"""

REFILED_CASES_SQL = f"""WITH {_GLOBAL_INDEX},
party AS (
  SELECT DISTINCT p.ucid, g.filing_date, g.is_closed, p.party_type, trim(lower(p.name), ' ' || chr(9) || chr(13) || chr(10)) AS name
  FROM ({PARTY_ROWS_SQL}) p JOIN global_index g ON g.ucid = p.ucid
  WHERE p.party_type IN ('plaintiff', 'defendant') AND g.filing_date IS NOT NULL
),
shared AS (
  SELECT a.ucid, a.filing_date, b.ucid AS previous_ucid, b.filing_date AS previous_date, b.is_closed AS previous_closed
  FROM party a JOIN party b ON b.party_type = a.party_type AND b.name = a.name AND b.filing_date < a.filing_date
  WHERE a.name <> '' GROUP BY ALL HAVING count(DISTINCT a.party_type) = 2
)
SELECT ucid, previous_ucid, CAST(filing_date - previous_date AS INTEGER) AS days_between, previous_closed
FROM shared QUALIFY row_number() OVER (PARTITION BY ucid ORDER BY previous_date DESC, previous_ucid) = 1"""

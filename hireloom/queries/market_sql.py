"""DuckDB reference SQL for the market queries."""

from hireloom.queries.common_sql import present

_POSTED_AT = r"""
    CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
         THEN try_strptime(left(date || 'T00:00:00', 19), '%Y-%m-%dT%H:%M:%S')
              - coalesce(TRY_CAST(ltrim(regexp_extract(date, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL),
                         INTERVAL 0 SECOND) END"""


def _catalog_rows_sql(table: str, description_expr: str) -> str:
    columns = (
        "job_title",
        "company",
        "location",
        "work_type",
        "posting_date",
        description_expr,
    )
    return f"SELECT '{table}', row_no, {', '.join(map(present, columns))} FROM {table}"


REGIONAL_POSTINGS = """
    SELECT * FROM stored_postings
    WHERE contains(translate(location, 'CALIFORN', 'californ'), 'california')
       OR translate(location, 'CA', 'ca') = 'ca'"""

RECENT_POSTINGS = (
    f"SELECT * FROM ({REGIONAL_POSTINGS}) WHERE {_POSTED_AT} >= TIMESTAMP '2024-03-01'"
)

TITLE_WORD_COUNTS = f"""
    SELECT word, count(*) AS count FROM (SELECT unnest(string_split(title, ' ')) AS word FROM ({REGIONAL_POSTINGS}))
    GROUP BY word HAVING count(*) > 5 ORDER BY count DESC, word"""

JOB_TYPE_DISTRIBUTION = f"""
    SELECT type, count(*) AS count FROM ({REGIONAL_POSTINGS}) WHERE type IS DISTINCT FROM ''
    GROUP BY type ORDER BY count DESC, type NULLS LAST"""

TOP_COMPANIES = f"""
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, company NULLS LAST) AS INTEGER) AS rank, company,
           count(*) AS job_count, list_sort(list(DISTINCT title), 'ASC', 'NULLS LAST') AS titles
    FROM ({REGIONAL_POSTINGS}) GROUP BY company ORDER BY rank LIMIT 10"""

REGIONAL_MARKET_REPORT = f"""
    SELECT 'company' AS section, company AS label, job_count AS count, titles FROM ({TOP_COMPANIES})
    UNION ALL SELECT 'title_word', word, count, NULL FROM ({TITLE_WORD_COUNTS})
    UNION ALL SELECT 'job_type', type, count, NULL FROM ({JOB_TYPE_DISTRIBUTION})
    UNION ALL SELECT 'recent', 'last_30_days', count(*), NULL FROM ({RECENT_POSTINGS})"""

TOP_COMPANIES_BY_LOCATION = """
    SELECT location,
           CAST(row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, company NULLS LAST) AS INTEGER)
               AS rank,
           company, count(*) AS job_count, count(DISTINCT [title]) AS title_count
    FROM stored_postings GROUP BY location, company QUALIFY rank <= 10"""

WEEKLY_HIRING_TREND = f"""
    WITH weeks AS (
        SELECT location, CAST(date_trunc('week', {_POSTED_AT}) AS DATE) AS week_start, count(*) AS postings
        FROM stored_postings WHERE week_start IS NOT NULL GROUP BY ALL)
    SELECT weeks.*, weeks.postings - coalesce(earlier.postings, 0) AS weekly_change
    FROM weeks LEFT JOIN weeks AS earlier
      ON earlier.location IS NOT DISTINCT FROM weeks.location AND earlier.week_start = weeks.week_start - 7"""

UNIFIED_JOB_CATALOG = f"""
    SELECT 'stored_postings' AS origin, id AS origin_key, title, company, location, type, date, description
    FROM stored_postings
    UNION ALL {_catalog_rows_sql("merged_job_cells", "CAST(NULL AS VARCHAR)")}
    UNION ALL {_catalog_rows_sql("job_description_cells", "job_description")}"""

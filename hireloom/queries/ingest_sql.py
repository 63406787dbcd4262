"""DuckDB reference SQL for the ingest queries."""

from hireloom.queries.common_sql import (
    POSTING_COLUMNS_SQL,
    json_files_sql,
    json_objects_sql,
    json_records_sql,
    bigint_or_null_sql,
)
from hireloom.schemas import POSTING_FIELDS


def _job_field_sql(key: str) -> str:
    return f"CASE WHEN json_exists(job, '$.{key}') THEN job ->> '{key}' ELSE '' END"


_PAGES_CTE = f"""
    parsed_pages AS (
        SELECT *, {json_objects_sql("(document -> 'jobs')")} AS jobs
        FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM (SELECT DISTINCT * FROM api_pages))),
    counted_pages AS (
        SELECT * FROM parsed_pages WHERE page >= 1 AND status = 200 AND len(jobs) > 0
        QUALIFY page = row_number() OVER (PARTITION BY crawl_id, location_ord ORDER BY page))"""

_PAGE_HITS = f"""
    WITH {_PAGES_CTE}
    SELECT crawl_id, location_ord, page, CAST(pos AS INTEGER) AS pos, {bigint_or_null_sql("(job ->> 'id')")} AS id,
           {_job_field_sql("title")} AS title, {_job_field_sql("company")} AS company, location,
           {_job_field_sql("updated")} AS date, {_job_field_sql("link")} AS url, {_job_field_sql("snippet")} AS description,
           {_job_field_sql("salary")} AS salary, {_job_field_sql("source")} AS source, {_job_field_sql("type")} AS type
    FROM (SELECT crawl_id, location_ord, page, location, unnest(range(len(jobs))) AS pos, unnest(jobs) AS job
          FROM counted_pages)"""

_NEW_ID_PREDICATE = "id != 0 AND id NOT IN (SELECT id FROM stored_postings)"

FILE_POSTINGS = f"""
    SELECT {bigint_or_null_sql("(record ->> 'id')")} AS id,
           {", ".join(f"record ->> '{field}' AS {field}" for field in POSTING_FIELDS[1:])}, file_id, record_no
    FROM ({json_records_sql("postings_json")})"""

CRAWL_POSTINGS = f"SELECT * FROM ({_PAGE_HITS}) WHERE location_ord IN (SELECT location_ord FROM search_locations)"

CRAWL_COVERAGE = f"""
    WITH {_PAGES_CTE},
    progress AS (
        SELECT crawl_id, location_ord, places.location, count(page) AS pages_read,
               CAST(coalesce(sum(len(jobs)), 0) AS BIGINT) AS hits
        FROM (SELECT DISTINCT crawl_id FROM api_pages)
        CROSS JOIN search_locations AS places
        LEFT JOIN counted_pages USING (crawl_id, location_ord)
        GROUP BY ALL)
    SELECT progress.*,
           CASE WHEN NOT EXISTS (SELECT 1 FROM api_pages AS any_page WHERE any_page.crawl_id = progress.crawl_id
                                 AND any_page.location_ord = progress.location_ord) THEN 'not_searched'
                WHEN stop.page IS NULL THEN 'missing_page'
                WHEN stop.status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN json_type(document) = 'OBJECT'
                 AND (coalesce(json_type(document, '$.jobs'), 'NULL') = 'NULL' OR len(jobs) = 0) THEN 'exhausted'
                ELSE 'bad_body' END AS stop_reason
    FROM progress
    LEFT JOIN parsed_pages AS stop
      ON stop.crawl_id = progress.crawl_id AND stop.location_ord = progress.location_ord
     AND stop.page = pages_read + 1"""

CRAWL_REQUEST_LOG = f"""
    WITH {_PAGES_CTE},
    requests AS (
        SELECT *, CAST(unnest(range(1, pages_read + 2)) AS INTEGER) AS page FROM ({CRAWL_COVERAGE})),
    answered AS (
        SELECT crawl_id, location_ord, page, requests.location, status,
               IF(page <= pages_read, 'ok', replace(stop_reason, 'not_searched', 'missing_page')) AS outcome,
               IF(page <= pages_read, len(jobs), 0) AS hits
        FROM requests LEFT JOIN parsed_pages USING (crawl_id, location_ord, page))
    SELECT *, CAST(sum(hits) OVER (PARTITION BY crawl_id ORDER BY location_ord, page) AS BIGINT) AS hits_so_far
    FROM answered"""

INGEST_POSTINGS_STREAM = f"""
    SELECT {POSTING_COLUMNS_SQL}, crawl_id FROM ({_PAGE_HITS}) WHERE {_NEW_ID_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY crawl_id, location_ord, page, pos) = 1"""

INGEST_POSTINGS = f"""
    SELECT {POSTING_COLUMNS_SQL}, false AS is_new FROM stored_postings
    UNION ALL SELECT {POSTING_COLUMNS_SQL}, true FROM ({INGEST_POSTINGS_STREAM})"""

LOAD_POSTING_FILES = f"""
    SELECT * FROM ({FILE_POSTINGS}) WHERE {_NEW_ID_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id, record_no) = 1"""

POSTING_FILE_CHECK = f"""
    SELECT file_id, file_name,
           CASE WHEN content IS NULL THEN 'missing' WHEN objects IS NULL THEN 'malformed' ELSE 'ok' END AS status,
           coalesce(len(objects), 0) AS records, coalesce(usable, 0) AS valid_ids
    FROM ({json_files_sql("postings_json")})
    LEFT JOIN (SELECT file_id, count(*) AS usable FROM ({FILE_POSTINGS}) WHERE id != 0 GROUP BY ALL) USING (file_id)"""

LOAD_OUTCOMES_BY_BATCH = """
    SELECT batch_id, count(*) AS hits,
           count(*) FILTER (outcome = 'invalid') AS invalid_id, count(*) FILTER (outcome = 'stored') AS already_stored,
           count(*) FILTER (outcome = 'repeated') AS repeated, count(*) FILTER (outcome = 'inserted') AS inserted
    FROM (SELECT batch_id,
                 CASE WHEN coalesce(id, 0) = 0 THEN 'invalid'
                      WHEN id IN (SELECT id FROM stored_postings) THEN 'stored'
                      WHEN hit_id > min(hit_id) OVER (PARTITION BY id) THEN 'repeated'
                      ELSE 'inserted' END AS outcome
          FROM posting_hits)
    GROUP BY batch_id"""

DISTINCT_POSTINGS = (
    f"SELECT {POSTING_COLUMNS_SQL}, count(*) AS hits FROM posting_hits GROUP BY ALL"
)

_VERSIONED_FIELDS = [
    field for field in POSTING_FIELDS if field not in ("id", "location")
]
_CHANGED_FIELDS_SQL = ", ".join(
    f"IF({field} IS DISTINCT FROM lag({field}) OVER by_time, '{field}', NULL)"
    for field in _VERSIONED_FIELDS
)

POSTING_HISTORY = f"""
    WITH compared AS (
        SELECT *, row_number() OVER by_time AS place, list_filter([{_CHANGED_FIELDS_SQL}], lambda name: name IS NOT NULL) AS edits
        FROM posting_hits WHERE id != 0
        WINDOW by_time AS (PARTITION BY id ORDER BY fetched_at, hit_id)),
    numbered AS (
        SELECT *, CAST(count_if(place = 1 OR len(edits) > 0) OVER (PARTITION BY id ORDER BY place) AS INT) AS version
        FROM compared)
    SELECT id, version, {", ".join(_VERSIONED_FIELDS)}, min(fetched_at) AS valid_from,
           lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS hits,
           IF(version = 1, [], min_by(edits, place)) AS changed_fields
    FROM numbered GROUP BY id, version, {", ".join(_VERSIONED_FIELDS)}"""

CAP_POSTINGS = (
    f"SELECT hit_id, {POSTING_COLUMNS_SQL} FROM posting_hits ORDER BY hit_id LIMIT 1000"
)

DAILY_HITS_STREAM = """
    SELECT CAST(fetched_at AS DATE) AS fetch_day, location, count(*) AS hits,
           count(*) FILTER (coalesce(id, 0) = 0) AS invalid_ids
    FROM posting_hits GROUP BY ALL"""

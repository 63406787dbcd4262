"""DuckDB reference SQL for the export queries that do not parse Python literals or CSV text."""

from hireloom.queries.common_sql import json_records_sql, present
from hireloom.schemas import MERGED_JOB_FIELDS

CONVERT_MERGED_JOBS = f"""
    SELECT row_no, {", ".join(f"{present(field)} AS {field}" for field in MERGED_JOB_FIELDS)} FROM merged_job_cells"""

RESUME_JSON_SCHEMA = f"""
    WITH RECURSIVE nodes AS (
        SELECT '' AS path, record AS node FROM ({json_records_sql("resumes_json")})
        UNION ALL
        SELECT nodes.path || CASE WHEN json_type(node) = 'ARRAY' THEN '[]' ELSE '/' || child.key END, child.value
        FROM nodes, json_each(node) AS child WHERE json_type(node) IN ('ARRAY', 'OBJECT')),
    scalars AS (
        SELECT path[2:] AS path, json_type(node) AS kind, TRY_CAST(node ->> '$' AS BIGINT) IS NOT NULL AS fits
        FROM nodes WHERE json_type(node) NOT IN ('ARRAY', 'OBJECT', 'NULL'))
    SELECT path,
           CASE WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
                WHEN bool_and(kind IN ('BIGINT', 'UBIGINT') AND fits) THEN 'bigint'
                WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                ELSE 'string' END AS data_type,
           count(*) AS value_count
    FROM scalars GROUP BY path"""

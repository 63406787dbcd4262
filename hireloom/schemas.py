"""Schema definitions for postings, resumes and related tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()
VECTOR = ArrayType(FloatType())

# Field names match the posting feed and resume exports, including their misspellings.
POSTING_FIELDS = (
    "id",
    "title",
    "company",
    "location",
    "date",
    "url",
    "description",
    "salary",
    "source",
    "type",
)
RESUME_GROUPS = {
    "education": (
        "educational_institution_name",
        "degree_names",
        "passing_years",
        "educational_results",
        "result_types",
        "major_field_of_studies",
    ),
    "experience": (
        "professional_company_names",
        "company_urls",
        "start_dates",
        "end_dates",
        "related_skils_in_job",
        "positions",
        "locations",
        "responsibilities",
    ),
    "extracurriculars": (
        "extra_curricular_activity_types",
        "extra_curricular_organization_names",
        "extra_curricular_organization_links",
        "role_positions",
    ),
    "languages": ("languages", "proficiency_levels"),
    "certifications": (
        "certification_providers",
        "certification_skills",
        "online_links",
        "issue_dates",
        "expiry_dates",
    ),
}
LIST_VALUED_FIELDS = ("related_skils_in_job", "certification_skills")
POSITION_FIELDS = (
    "job_position_name",
    "educational_requirements",
    "experiencere_requirement",
    "age_requirement",
    "responsibilities_1",
    "skills_required",
)
MERGED_JOB_FIELDS = (
    "job_title",
    "company",
    "location",
    "category",
    "workplace",
    "work_type",
    "posting_date",
)
JOB_DESCRIPTION_FIELDS = (
    "job_id",
    "job_title",
    "company",
    "location",
    "work_type",
    "salary_range",
    "company_size",
    "rating",
    "posting_date",
    "job_description",
    "benefits",
    "company_profile",
)

GROUP_FIELDS = tuple(field for fields in RESUME_GROUPS.values() for field in fields)
FLAT_RESUME_FIELDS = (
    "address",
    "career_objective",
    "skills",
    *GROUP_FIELDS,
    *POSITION_FIELDS,
    "matched_score",
)


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _build_struct_array(fields: tuple[str, ...]) -> ArrayType:
    return ArrayType(
        build_struct(
            **{
                field: STRING_ARRAY if field in LIST_VALUED_FIELDS else STRING
                for field in fields
            }
        )
    )


_POSTING_TYPES = {field: LONG if field == "id" else STRING for field in POSTING_FIELDS}
_RESUME_TYPES = {
    "address": STRING,
    "career_objective": STRING,
    "skills": STRING_ARRAY,
    **{group: _build_struct_array(fields) for group, fields in RESUME_GROUPS.items()},
    **dict.fromkeys(POSITION_FIELDS, STRING),
    "matched_score": DOUBLE,
}

POSTING_SCHEMA = build_struct(**_POSTING_TYPES)
RESUME_SCHEMA = build_struct(**_RESUME_TYPES)
PAGE_SCHEMA = build_struct(
    crawl_id=LONG,
    location=STRING,
    location_ord=LONG,
    page=INT,
    status=INT,
    fetched_at=TIMESTAMP_NTZ,
    body=STRING,
)
CRAWLED_HIT_SCHEMA = build_struct(
    crawl_id=LONG, location_ord=LONG, page=INT, pos=INT, **_POSTING_TYPES
)
LOADED_RESUME_SCHEMA = build_struct(
    file_id=LONG,
    file_name=STRING,
    file_digest=STRING,
    record_no=INT,
    candidate_id=LONG,
    **_RESUME_TYPES
)
RANKED_MATCH_SCHEMA = build_struct(
    candidate_id=LONG, rank=INT, id=LONG, match_score=DOUBLE
)
RECOMMENDATION_SCHEMA = build_struct(
    candidate_id=LONG,
    rank=INT,
    id=LONG,
    title=STRING,
    company=STRING,
    match_score=DOUBLE,
)
EXPLAINED_MATCH_SCHEMA = build_struct(
    candidate_id=LONG,
    id=LONG,
    description_match=DOUBLE,
    skills_match=DOUBLE,
    responsibilities_match=DOUBLE,
    match_score=DOUBLE,
)
STORED_EMBEDDING_SCHEMA = build_struct(description=STRING, embedding=VECTOR)
MODEL_WEIGHTS_SCHEMA = build_struct(layer=INT, kind=STRING, name=STRING, weights=VECTOR)

# Raw CSV tables have no declared schema because their columns depend on the export.
TABLE_SCHEMAS = {
    "search_locations": build_struct(location_ord=LONG, location=STRING),
    "api_pages": PAGE_SCHEMA,
    "posting_hits": build_struct(
        hit_id=LONG, batch_id=LONG, fetched_at=TIMESTAMP_NTZ, **_POSTING_TYPES
    ),
    "stored_postings": POSTING_SCHEMA,
    "resumes": build_struct(
        candidate_id=LONG, submitted_at=TIMESTAMP_NTZ, **_RESUME_TYPES
    ),
    "landed_files": build_struct(
        file_id=LONG,
        kind=STRING,
        file_name=STRING,
        landed_at=TIMESTAMP_NTZ,
        content=STRING,
    ),
    "token_vectors": build_struct(token=STRING, vector=VECTOR),
    "model_weights": MODEL_WEIGHTS_SCHEMA,
}

"""Jobs that persist embeddings to tables to avoid re-encoding the same text."""

import logging

from pyspark.sql import DataFrame

from hireloom.operators.encoders import TextEncoder
from hireloom.runtime import CountedFrame
from hireloom.schemas import STORED_EMBEDDING_SCHEMA
from hireloom.sources.output import OutputTable

log = logging.getLogger(__name__)


def store_posting_embeddings(
    postings: DataFrame, encoder: TextEncoder, path: str
) -> DataFrame:
    """Overwrite the table at ``path`` with each posting's ``id`` and description ``embedding``."""
    embedded = encoder.embed(
        postings.select("id", "description"), {"embedding": "description"}
    )
    return (
        OutputTable(postings.sparkSession, path)
        .replace(embedded.select("id", "embedding"))
        .frame
    )


def append_new_embeddings(
    postings: DataFrame, encoder: TextEncoder, path: str
) -> CountedFrame:
    """Encode and append descriptions that are not yet stored at ``path``, and return the new rows."""
    store = OutputTable(postings.sparkSession, path, STORED_EMBEDDING_SCHEMA)
    descriptions = (
        postings.select("description").filter("description IS NOT NULL").distinct()
    )
    new_descriptions = descriptions.join(
        store.read().select("description"), "description", "left_anti"
    )
    appended = store.append(
        encoder.embed(new_descriptions, {"embedding": "description"})
    )
    log.info("Encoded %d new descriptions.", appended.rows)
    return appended

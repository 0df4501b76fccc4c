"""Bounded samples of documents to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_documents(docs: DataFrame, ids: DataFrame, most: int) -> DataFrame:
    """Documents of at most ``most`` doc_ids of ``ids``, the same ones at every run.

    Only the chosen ids are broadcast; texts are filtered where they are read.
    """
    chosen = ids.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.join(F.broadcast(chosen), "doc_id")

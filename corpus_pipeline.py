"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns them with its decisions applied; the last one
returns packed sequences. Between stages, documents are written as Parquet.
"""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casafeed.llm.near_duplicates import near_duplicates
from casafeed.llm.packing import pack
from casafeed.llm.personal_data import fit_tagger, redact
from casafeed.llm.quality import THRESHOLD, fit_quality, with_quality
from casafeed.llm.repeats import cut_repeats
from casafeed.llm.suffixes import WINDOW, choose
from casafeed.session import materialize


def _counted(docs: DataFrame) -> DataFrame:
    """Set n_chars to the length of the new text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def _unused(docs: DataFrame, *names: str) -> list[str]:
    """The given names, each with as many strokes behind it as tell it from all columns of docs."""
    taken = {c.lower() for c in docs.columns}
    longest = max((len(c) - len(c.rstrip("'")) for c in taken), default=0)
    return [name + "'" * (longest + 1) if name.lower() in taken else name for name in names]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality, as the table ``labels`` marks it; if it marks none of them, all are kept.

    Null and empty texts are scored too. Each repeated row is kept or dropped like the others.
    """
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if not model.fitted:
        return docs
    (score,) = _unused(docs, "quality score")
    return with_quality(docs, model, score).where(F.col(score) >= THRESHOLD).drop(score)


def _with_text_id(docs: DataFrame, text_id: str) -> DataFrame:
    """Add an id for each text: its doc_id, or a number from 2**62 on for further texts under the same doc_id."""
    doc, text = F.col("doc_id").cast("long"), F.xxhash64("text")
    shared_id, first = _unused(docs, "shared id", "first text")
    found = docs.where("doc_id is not null").groupBy(doc.alias(shared_id)).agg(F.min(text).alias(first), F.max(text).alias("last"))
    shared = materialize(found.where(F.col(first) != F.col("last")).select(shared_id, first), "shared-ids")
    if shared.isEmpty():  # the usual case, which needs no join
        return docs.withColumn(text_id, doc)
    own = F.xxhash64("doc_id", "text").bitwiseAND((1 << 62) - 1) + F.lit(1 << 62)
    joined = docs.join(shared.hint("merge"), doc == F.col(shared_id), "left")
    return joined.withColumn(text_id, F.when(text != F.col(first), own).otherwise(doc)).drop(shared_id, first)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of rows that repeat both doc_id and text.

    Different texts under one doc_id are different documents. Rows without an id stay, as do texts without words.
    """
    text_id, keep, nth = _unused(docs, "text id", "kept row", "nth row")
    named = _with_text_id(docs, text_id)
    found = materialize(near_duplicates(named.select(F.col(text_id).alias("doc_id"), "text"), Fraction(4, 5)), "duplicates")
    kept = found.where("doc_id is not null").groupBy(F.col("doc_id").alias(text_id)).agg(F.max("kept").alias(keep))
    nameless = F.col("doc_id").isNull()
    left = named.join(kept.hint("merge"), text_id, "left").where(F.col(keep) | nameless)
    left = left.withColumn(nth, F.row_number().over(Window.partitionBy(text_id).orderBy(F.xxhash64("text"))))
    return left.where((F.col(nth) == 1) | nameless).select(docs.columns)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of at least 50 words that occur earlier; null and short texts stay as they are."""
    return _counted(cut_repeats(docs, WINDOW, choose))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in its place; a null text stays null."""
    return _counted(redact(docs, fit_tagger(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens; the vocabulary lies in $TOKENIZER_DIR.

    Null and empty texts give a closing token only.
    """
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_passages),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

"""A training corpus from raw documents, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, personal
data is replaced, sources are mixed to target weights and the texts are encoded
as tokens.  Every stage but the last returns the columns of its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.llm.mixing import mix_sources
from tonetide.llm.near_duplicates import near_duplicates
from tonetide.llm.personal_data import redact
from tonetide.llm.tokenizer import encode_column, rank_file_path
from tonetide.llm.toxicity import TOXIC, fit_toxicity_model, held_out, toxicity_scores
from tonetide.operators.joins import broadcast_if_small
from tonetide.shared import job_dir

#: Weights that the sources take in turn.
SOURCE_WEIGHTS = [1, 2, 3]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text doesn't count as toxic, null texts included."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    model = fit_toxicity_model(docs, labels)
    score = "_".join(["score", *docs.columns])  # longer than any column's name
    return toxicity_scores(docs, model, score_col=score).where(F.col(score) < TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.  Rows
    without an id stay."""
    copies = near_duplicates(docs).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(broadcast_if_small(copies.checkpoint()), "doc_id", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced and ``n_chars`` counted anew."""
    return redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``token_ids`` and ``n_tokens`` in place of the text."""
    return encode_column(docs, rank_file_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_to_weights),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each one's result is
    stored in the shared folder and read again by the next."""
    path = job_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs

"""From raw documents to training sequences.

Each stage takes (spark, docs, folder of tables) and returns what it keeps.
`run` writes every stage's result to the cluster's shared folder and goes on from
there, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from countvault.llm.decontaminate import benchmark_hits
from countvault.llm.exact_dedup import drop_exact_duplicates
from countvault.llm.language import UNDETERMINED, predict_language, train_language_model
from countvault.llm.packing import pack_documents
from countvault.llm.queries import tokenizer_file
from countvault.llm.simhash import drop_near_duplicates
from countvault.session import new_job_folder

# Below this share of the evidence, a text fits none of the learned languages.
LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters and those that fit no language of the labelled ones.

    Without a single labelled document there is nothing to judge by; only
    documents without letters go then.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = docs.withColumn("text language", predict_language(model, F.col("text")))
    known = (F.col("text language.lang") != UNDETERMINED) & (F.col("text language.score") >= LEAST_LANGUAGE_SCORE)
    return judged.where(known).select(docs.columns)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs, shingle=3, distance=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold ten words in a row of a benchmark item, or all of a shorter one."""
    hits = benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), window=10, keep=True)
    return hits.where(F.col(f"`{hits.columns[-1]}`.n_hit") == 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact de-duplication", keep_one_of_equal_texts),
    ("near de-duplication", keep_one_of_similar_texts),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = new_job_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{results}/{number}"
        kept = stage(spark, docs, folder)
        kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
    return docs

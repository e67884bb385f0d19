import os

import pytest
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, or from (key, text) pairs, with further columns named like results."""

    def make(rows):
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        docs = spark.createDataFrame([(k, t, None, "made up", None) for k, t in pairs], DOCS)
        return docs.withColumns({c: F.lit("?") for c in ("fingerprint", "keep_id", "kept", "ids", "hits", "start", "key", "code")})

    return make


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def documents(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/documents.parquet")

"""Token counts through a cache keyed by content and tokenizer.

Counting tokens is the costly step of most corpus reports, and most of a corpus is the same
from one run to the next. Counts are stored under the SHA-256 digests of the text and of the
tokenizer file; a run encodes each text that the cache lacks once, appends those counts and
then joins all documents to them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from stratus.llm.tokens import encoder, tokenizer_version
from stratus.llm.words import chunks
from stratus.plans.warehouse import Warehouse

CACHE_SCHEMA = StructType([StructField("digest", BinaryType()), StructField("tokenizer", StringType()), StructField("n_tokens", LongType())])


def _first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose digest the task has not met before."""
    met: set[bytes] = set()
    for batch in batches:
        new = [len(met) < (met.add(d) or len(met)) for d in batch.column("digest").to_pylist()]
        yield batch.filter(pa.array(new))


def _counter(tokenizer: str, version: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _first_of_each(batches):
            for part in chunks(batch, "content"):
                _, first = encoder(tokenizer).encode(part.column("content"))
                yield pa.RecordBatch.from_arrays([part.column("digest").cast(pa.binary()), pa.array([version] * len(part), pa.string()), pa.array(np.diff(first))], ["digest", "tokenizer", "n_tokens"])

    return count


def token_counts(docs: DataFrame, tokenizer: str, cache: str, limit: int = 1024) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_bytes (UTF-8), n_tokens and
    over_limit (n_tokens > limit). A null text counts as empty: no bytes, no tokens.

    `tokenizer` is the path of a tokenizer file that every worker can read; no begin, end or
    other special tokens are added. `cache` is a folder that all executors share; it is made
    on the first run, and a repeated run encodes only texts it has not seen."""
    version = tokenizer_version(tokenizer)
    store = Warehouse(docs.sparkSession, cache)
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("content")).withColumn("digest", F.unhex(F.sha2("content", 256)))
    counts = lambda: store.read("counts", CACHE_SCHEMA).filter(F.col("tokenizer") == version)
    # Copies are dropped in each task before the shuffle, so a text that fills a third of the
    # corpus reaches the task that encodes it only once per task. The cache is matched after
    # it, by the same partitions, so that texts move once.
    contents = keyed.select("digest", "content")
    distinct = contents.mapInArrow(_first_of_each, contents.schema).repartition("digest")
    misses = distinct.join(counts().select("digest").hint("shuffle_hash"), "digest", "left_anti")
    store.append("counts", misses.mapInArrow(_counter(tokenizer, version), CACHE_SCHEMA))
    known = counts().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    sized = keyed.select("doc_id", F.octet_length("content").cast("long").alias("n_bytes"), "digest")
    return sized.join(known, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

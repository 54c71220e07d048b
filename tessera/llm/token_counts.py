"""Token counts of texts, kept in a cache so that no text is encoded twice.

A count belongs to two digests: one of the text's content in normal form and one of the
tokenizer's version. The cache is a table of counts by content digest with a folder for
each tokenizer version. A run takes the digests of all texts, finds those that the cache
lacks, encodes one text for each and appends the counts; every document then gets its
count by its digest. Texts themselves move only where a digest is missing, and copies
are put together before they move.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import runtime
from tessera.llm import vocabularies
from tessera.llm.vectors import stored
from tessera.operators.joins import bounded_broadcast

LIMIT = 512
KEPT_CHUNKS = 1_000_000
BROADCAST_DIGESTS = 200_000
COUNTS = "digest binary, n_tokens long"


def normal_form(text: Column) -> Column:
    """What tokenizers see of a text: null is empty, bytes that are not UTF-8 become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


class Counter:
    """Counts tokens; the counts of chunks between safe cuts are remembered, up to a bounded number."""

    def __init__(self, data: bytes):
        self.cut = vocabularies.cut_pattern(data)
        if data[:1] == b"{":
            tokenizer = vocabularies.byte_tokenizer(data, False)
            self.sizes = lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        else:
            # A piece tokenizer puts a space before each text, so only whole texts give its counts.
            self.cut = vocabularies.WHOLE
            model = vocabularies.piece_tokenizer(data)
            self.sizes = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
        self.known: dict[str, int] = {}

    def counts(self, texts: list[str]) -> list[int]:
        parts = [self.cut.split(text) for text in texts]
        totals = self.sizes([p[0] for p in parts])
        rests = [p[1:] for p in parts]
        new = list(set().union(*rests).difference(self.known))
        if len(self.known) + len(new) > KEPT_CHUNKS:
            self.known = {}
            new = list(set().union(*rests))
        self.known.update(zip(new, self.sizes([f" {chunk}" for chunk in new]), strict=True))
        return [n + sum(map(self.known.__getitem__, rest)) for n, rest in zip(totals, rests, strict=True)]


@lru_cache(maxsize=1)
def _counter(data: bytes) -> Counter:
    """Tasks that run one after the other in a process share what they have met."""
    return Counter(data)


def _encoded(texts: DataFrame, data: bytes) -> DataFrame:
    """(digest, n_tokens) of (digest, content)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(data)
        for batch in batches:
            sizes = []
            for _, part in vocabularies.text_batches(batch.column(1).to_pylist()):
                sizes += counter.counts(part)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], names=["digest", "n_tokens"])

    return texts.mapInArrow(run, COUNTS)


def _known(spark: SparkSession, path: str) -> DataFrame:
    """The cached counts; runs that wrote at the same time may both have stored a digest."""
    try:
        table = spark.read.schema(COUNTS).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        table = spark.createDataFrame([], COUNTS)
    return table.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    cache: str | None = None,
    limit: int = LIMIT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    ``tokenizer`` is a .json or .model file and ``cache`` the folder of the stored counts;
    without it, counts are kept for this run only. Counts are those of the whole text
    without added tokens. Null and empty texts have 0 bytes and tokens. Repeated rows and
    rows with a null id each get their row. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = runtime.work_folder(spark, "token-counts")
    data = vocabularies.token_file(tokenizer)
    counts = f"{cache or folder}/version={vocabularies.version_digest(data)}"
    content = normal_form(F.col(text_col))
    digest = F.unhex(F.sha2(content, 256)).alias("digest")
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    keyed = stored(docs.select(F.col(id_col).alias("id"), size.alias("n_bytes"), digest), f"{folder}/digests")
    missing = stored(keyed.select("digest").distinct().join(_known(spark, counts), "digest", "left_anti"), f"{folder}/missing")
    # Copies have one content, so the largest is any of them; the join moves below the grouping when it is a broadcast.
    texts = docs.select(digest, content.alias("content")).groupBy("digest").agg(F.max("content").alias("content"))
    texts = texts.join(bounded_broadcast(missing, BROADCAST_DIGESTS), "digest", "left_semi")
    _encoded(texts, data).write.mode("append").parquet(counts)
    return keyed.join(_known(spark, counts), "digest").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every text of the documents table in the byte-level vocabulary of 50,000 entries."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

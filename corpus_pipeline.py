"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root), where ``root`` is the folder of the tables, and
works on the documents its predecessor kept. ``run`` writes every stage's result to the
shared folder and reads it back as the next one's input.

Every row is a document of its own, also when ids repeat or are null. Null, empty and blank
texts pass all stages: they resemble and repeat nothing, and end as one end mark each. They go
only where the classifier rejects them, or in the mix, which takes words. Documents may have
further columns of any name, which are kept as they are; tables may be empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import runtime
from tessera.llm import mixing, near_duplicates, packing, quality, repeats
from tessera.llm.vectors import stored

# Whole UTF-8 characters, or else one byte, of a text read byte by byte.
CHARACTER = (
    r"([\x00-\x7F]+|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2})|[\x80-\xFF]"
)


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of the documents has it."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def _identified(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents, and a column that tells them apart: their id, or a row number where ids repeat or are null."""
    rows, ids = docs.agg(F.count("*"), F.countDistinct("doc_id")).first()
    if rows == ids:
        return docs, "doc_id"
    key = _unused(docs, "row_number")
    # Written once, since a lost executor may change how the rows are numbered.
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), runtime.work_folder(spark, "rows")), key


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The documents' columns with a new text and its number of characters."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")) if "n_chars" in docs.columns else changed


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that look more like those labelled as poor than like the others."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    columns = [(F.col(f"`{c}`"), f"c{k}", c) for k, c in enumerate(docs.columns)]
    rows = docs.select(*[value.alias(short) for value, short, _ in columns], F.col("text").alias("content"))
    scored = quality.score_quality(rows, quality.fit_quality(docs, labels), "content")
    return scored.where(F.col("score") >= quality.CUT).select(*[F.col(short).alias(name) for _, short, name in columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    rows, key = _identified(spark, docs)
    kept = near_duplicates.near_duplicates(rows, id_col=key).where("kept").select(key)
    return rows.join(kept, key, "left_semi").select(*[f"`{c}`" for c in docs.columns])


def drop_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages of 200 bytes and more that occur elsewhere; documents without a rest go."""
    rows, key = _identified(spark, docs)
    its_key, its_rest = _unused(rows, "rest_key"), _unused(rows, "rest")
    rest = repeats.without_repeats(rows, key).where("n_removed = 0 OR length(kept) > 0")
    rest = rest.select(F.col(key).alias(its_key), F.when(F.col("n_removed") > 0, F.col("kept")).alias(its_rest))
    # A passage may end inside a character; what is left of such characters goes too.
    whole = F.encode(F.regexp_replace(F.decode(its_rest, "ISO-8859-1"), CHARACTER, "$1"), "ISO-8859-1").cast("string")
    text = F.when(F.col(its_rest).isNull(), F.col("text")).otherwise(whole)
    return _with_text(rows.join(rest, F.col(key) == F.col(its_key)), text).select(*[f"`{c}`" for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source in proportion to its weight; documents may stand there up to three times."""
    rows, key = _identified(spark, docs)
    return _with_text(mixing.mixed(rows, id_col=key), F.col("text")).select(*[f"`{c}`" for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into training sequences of 512 to 8192 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passage removal", drop_repeats),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; returns the packed sequences."""
    folder = runtime.work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, root), f"{folder}/{number}")
    return docs

"""Mixing sources to target weights by Sainte-Lague apportionment.

Every source has a weight, and the mix has as many words as the input. A source's
target is its share by weight, but at most ``most`` times its own words; what it
cannot use goes to the others by weight. Sources are cut into shards of bounded size
by a hash of the document, so a source that holds most of the rows is spread over many
tasks. The words of the mix are dealt out one by one, so that the smallest source gets its
share too: a shard's target divided by 1, 3, 5, ... gives its quotients, and the highest
quotients of all shards win the words. That is the same as rounding target / divisor for
the one divisor at which the quotas add up to all words, which is found with a few
aggregations.

Inside a shard the documents stand in a seeded order. A quota beyond the shard's own
words takes all documents again; the rest is a run of words from a seeded start, so
that nearly all documents are taken whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import runtime
from tessera.llm.packing import word_counts
from tessera.llm.vectors import stored
from tessera.operators.keys import assign_identity

WEIGHTS = (5, 2, 1)
SHARD_WORDS = 65_536
PROBES = 32


def _targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Adds each source's target to (source, source_size), by weights repeating in source order."""
    ranked = assign_identity(sources, "place", ["source"])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight)
    limit, full = F.col("source_size") * most, -1
    share = 0.0
    while True:
        above = limit < F.col("weight") * share
        total, held, count, free = ranked.agg(
            F.sum("source_size"),
            F.coalesce(F.sum(F.when(above, limit)), F.lit(0)),
            F.count(F.when(above, 1)),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)),
        ).first()
        if count == full or not free:
            return ranked.withColumn("target", F.least(limit.cast("double"), F.col("weight") * share)).drop("place", "weight")
        full, share = count, ((total or 0) - held) / free


def _quotas(cells: DataFrame, total: int) -> DataFrame:
    """Adds to each cell its words by highest quotients of ``cell_target``; the sum is ``total``, but for ties."""
    top = cells.agg(F.max("cell_target")).first()[0] or 0.0

    def won(divisor: float):
        return F.floor(F.col("cell_target") / divisor + 0.5)

    low, high = 0.0, 2 * top + 1
    while high - low > 1e-12 * high:
        steps = [low + (high - low) * k / PROBES for k in range(1, PROBES)]
        sums = cells.agg(*[F.sum(won(s)).alias(f"s{k}") for k, s in enumerate(steps)]).first()
        enough = [s for s, n in zip(steps, sums, strict=True) if (n or 0) >= total]
        low = enough[-1] if enough else low
        high = min((s for s in steps if s > low), default=high)
        if total in sums:
            low = high = steps[list(sums).index(total)]
    return cells.withColumn("quota", won(high))


def plan_mix(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    most: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: id, size, source_size, target, taken, and ``spans``.

    ``size`` is the document's words, ``target`` the words its source should give and
    ``taken`` the words the mix takes of the document, repeats counted. ``spans`` lists
    the taken ranges (from, to) of its words. Null, empty and blank texts have size 0 and
    are never taken; a null source is a source of its own. Reruns give the same mix.
    Repeated ids are told apart by nothing but their order. Other columns are ignored.
    """
    folder = runtime.work_folder(docs.sparkSession, "mix")
    texts = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    sized = stored(word_counts(texts, "text", "size"), f"{folder}/sizes")
    sources = stored(_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), f"{folder}/sources")
    shards = F.ceil(F.col("source_size") / SHARD_WORDS)
    rows = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    filled = rows.where("size > 0").withColumn("shard", F.pmod(F.xxhash64("id", F.lit(seed)), shards))
    cells = filled.groupBy("source", "shard").agg(
        F.sum("size").alias("words"), (F.sum("size") / F.first("source_size") * F.first("target")).alias("cell_target")
    )
    cells = stored(cells, f"{folder}/cells")
    total = cells.agg(F.sum("words")).first()[0] or 0
    cells = _quotas(cells, total)

    words = F.col("words")
    given = F.least(F.col("quota"), words * most)
    start = F.pmod(F.xxhash64("source", "shard", F.lit(seed + 1)), words)
    cells = cells.select(
        F.col("source").alias("s"), F.col("shard").alias("k"), "words", F.floor(given / words).alias("passes"), (given % words).alias("rest"), start.alias("start")
    )
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("id", F.lit(seed + 2)), "id").rowsBetween(Window.unboundedPreceding, 0)
    placed = filled.withColumn("end", F.sum("size").over(order)).join(cells, F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("k")))
    begin, size = F.col("end") - F.col("size"), F.col("size")

    def part(shift):
        """The document's words inside the run of chosen words, moved by ``shift``."""
        first = F.greatest(F.lit(0).cast("long"), F.col("start") - shift - begin)
        last = F.least(size, F.col("start") + F.col("rest") - shift - begin)
        return F.struct(first.cast("long").alias("from"), last.cast("long").alias("to"))

    whole = F.array_repeat(F.struct(F.lit(0).cast("long").alias("from"), size.alias("to")), F.col("passes").cast("int"))
    spans = F.filter(F.concat(whole, F.array(part(F.lit(0)), part(F.col("words")))), lambda s: s["to"] > s["from"])
    taken = F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["to"] - s["from"])
    kept = ["id", "size", "source_size", "target"]
    none = F.array().cast("array<struct<from:bigint,to:bigint>>")
    return (
        placed.select(*kept, spans.alias("spans"))
        .union(rows.where("size = 0").select(*kept, none))
        .select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"), "spans")
    )


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix itself: the input's columns, one row for each taken range of a document.

    A document taken several times stands there several times, and one taken in part
    with the taken words only, as they are written in its text.
    """
    spans = plan_mix(docs, id_col=id_col, text_col=text_col, **options).select(
        F.col(id_col).alias("_mix_id"), F.col("size").alias("_mix_size"), F.explode("spans").alias("_mix_span")
    )
    text, span = F.regexp_replace(text_col, r"^[\x20\x09-\x0D]+", ""), F.col("_mix_span")
    words = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    part = F.array_join(F.slice(words, (span["from"] + 1).cast("int"), (span["to"] - span["from"]).cast("int")), "")
    whole = (span["from"] == 0) & (span["to"] == F.col("_mix_size"))
    return docs.join(spans, F.col(id_col) == F.col("_mix_id")).select(
        *[F.when(whole, F.col(text_col)).otherwise(part).alias(c) if c == text_col else F.col(c) for c in docs.columns]
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document of the documents table the mix takes."""
    return plan_mix(spark.read.parquet(f"{root}/documents.parquet")).drop("spans")
